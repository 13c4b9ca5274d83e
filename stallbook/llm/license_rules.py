"""Licence detection rules, in descending order of priority.

A signature is a regular expression over normalized text (lower-case words separated by single
spaces), so "Apache-2.0" becomes `apache 2 0`. Its keyword is enclosed in angle brackets, with `|`
between alternative spellings. A match can extend up to `CONTEXT_WORDS` words on either side of it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

CONTEXT_WORDS = 24


@dataclass(frozen=True)
class LicenseRule:
    """A detection rule. `confidence` is how likely a matching text is licensed under `label`."""

    label: str
    signature: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        """The keywords that trigger evaluation of this rule."""
        return re.search(r"<(.+?)>", self.signature)[1].split("|")

    @property
    def pattern(self) -> str:
        """The regex that matches whole words in a context with its keyword in angle brackets."""
        grouped = re.sub(r"<(.+?)>", r"<(?:\1)>", self.signature)
        return f"(?<![^ ])(?:{grouped})(?![^ ])"


# Regex fragments shared by multiple signatures.
_PATTERN_FRAGMENTS = {
    "L": "<license|licence>",
    "l": "licen[cs]e",
    "v": "(version |ver |v |v)?",
    "gpl": "(gnu )?general public <license|licence>",
    "lgpl": "(gnu )?(lesser|library) general public <license|licence>",
    "agpl": "(gnu )?affero general public <license|licence>",
    "fsf": "as published by the free software foundation( either)?",
    "later": "( of the licen[cs]e)? or (at your option )?(any )?later( version)?",
    "cc": "creative <commons> attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(s|atives|ative works)",
    "spdx": "<spdx> license identifier",
}


def _parse_rules(confidence: float, table: str) -> list[LicenseRule]:
    lines = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [
        LicenseRule(label, signature.format(**_PATTERN_FRAGMENTS), confidence)
        for label, signature in lines
    ]


# Machine-readable SPDX tags.
_TAG_RULES = _parse_rules(
    1.0,
    """
    agpl-3.0            {spdx} agpl 3 0( only| or later)?
    apache-2.0          {spdx} apache 2 0
    bsd-2-clause        {spdx} bsd 2 clause
    bsd-3-clause        {spdx} bsd 3 clause
    bsl-1.0             {spdx} bsl 1 0
    cc-by-4.0           {spdx} cc by 4 0
    cc-by-sa-4.0        {spdx} cc by sa 4 0
    cc0-1.0             {spdx} cc0 1 0
    epl-2.0             {spdx} epl 2 0
    gpl-2.0-or-later    {spdx} gpl 2 0 or later
    gpl-2.0             {spdx} gpl 2 0( only)?
    gpl-3.0-or-later    {spdx} gpl 3 0 or later
    gpl-3.0             {spdx} gpl 3 0( only)?
    isc                 {spdx} isc
    lgpl-2.1            {spdx} lgpl 2 1( only| or later)?
    lgpl-3.0            {spdx} lgpl 3 0( only| or later)?
    mit-0               {spdx} mit 0
    mit                 {spdx} mit
    mpl-2.0             {spdx} mpl 2 0
    unlicense           {spdx} unlicense
    zlib                {spdx} zlib
    """,
)

# Phrases from the licence texts and their standard headers.
_LICENSE_TEXT_RULES = _parse_rules(
    0.97,
    """
    agpl-3.0-or-later   {agpl} {fsf} version 3{later}
    lgpl-2.0-or-later   {lgpl} {fsf} version 2{later}
    lgpl-2.1-or-later   {lgpl} {fsf} version 2 1{later}
    lgpl-3.0-or-later   {lgpl} {fsf} version 3{later}
    gpl-2.0-or-later    {gpl} {fsf} version 2{later}
    gpl-3.0-or-later    {gpl} {fsf} version 3{later}
    apache-2.0          licensed to the <apache> software foundation asf under one or more
    artistic-1.0-perl   under the same terms as <perl> itself
    beerware            you think this stuff is worth it you can buy me a <beer> in return
    bsd-4-clause        all <advertising> materials mentioning features or use of this software
    bsd-3-clause        be used to <endorse> or promote products derived from this software
    bsd                 <redistribution> and use in source and binary forms with or without
    bsl-1.0             permission is <hereby> granted free of charge to any person or organization
    cc0-1.0             has <waived> all copyright and related or neighbou?ring rights
    fsfap               copying and distribution of this file with or without <modification> are
    gfdl                with no <invariant> sections no front cover texts
    isc                 this software for any purpose with or without fee is <hereby> granted
    json                the software shall be used for good not <evil>
    mit                 permission is <hereby> granted free of charge to any person obtaining a copy
    mpl-2.0             if a copy of the <mpl> was not distributed with this file
    postgresql          without fee and without a written agreement is <hereby> granted
    sqlite-blessing     in place of a legal notice here is a <blessing>
    unlicense           this is free and <unencumbered> software released into the public domain
    zlib                the origin of this software must not be <misrepresented>
    """,
)

# Licence URLs.
_URL_RULES = _parse_rules(
    0.93,
    """
    agpl                <gnu> org licenses agpl
    apache-2.0          <apache> org licenses license 2 0
    bsd-2-clause        <opensource> org licenses? bsd 2 clause
    bsd-3-clause        <opensource> org licenses? bsd 3 clause
    bsl-1.0             boost org <license> 1 0
    cc-by-nc-nd         <creativecommons> org licenses by nc nd
    cc-by-nc-sa         <creativecommons> org licenses by nc sa
    cc-by-nc            <creativecommons> org licenses by nc
    cc-by-nd            <creativecommons> org licenses by nd
    cc-by-sa            <creativecommons> org licenses by sa
    cc-by               <creativecommons> org licenses by
    cc-pdm-1.0          <creativecommons> org publicdomain mark
    cc0-1.0             <creativecommons> org publicdomain zero
    epl-1.0             eclipse org legal <epl> v10
    gfdl                <gnu> org (licenses|copyleft) fdl
    gpl                 <gnu> org (licenses|copyleft) gpl
    lgpl                <gnu> org (licenses lgpl|copyleft lesser)
    mit                 <opensource> org licenses? mit
    odbl-1.0            <opendatacommons> org licenses odbl
    odc-by-1.0          <opendatacommons> org licenses by
    ofl                 scripts sil org <ofl>
    """,
)

# Licence names with a version.
_VERSIONED_NAME_RULES = _parse_rules(
    0.9,
    """
    afl-2.1             academic free {L} {v}2 1
    afl-3.0             academic free {L} {v}3( 0)?
    agpl-3.0            {agpl} (agpl )?{v}3( 0)?
    agpl-3.0            (gnu )?<agpl> {v}3( 0)?
    agpl-3.0            <agplv3|agpl3>
    apache-1.1          <apache> (software )?({l} )?{v}1 1
    apache-2.0          <apache> (software )?{l} {v}2( 0)?
    apache-2.0          <apache> {v}2( 0)? {l}
    apsl-2.0            apple public source {L} {v}2( 0)?
    artistic-1.0        artistic {L} {v}1( 0)?
    artistic-2.0        artistic {L} {v}2( 0)?
    blueoak-1.0.0       blue oak model {L}( 1 0 0)?
    0bsd                <0bsd>
    0bsd                (zero|0) clause <bsd>( {l})?
    bsd-2-clause        <bsd> (2|two) clause( simplified)?( {l})?
    bsd-2-clause        (2 clause|two clause|simplified) <bsd>( {l})?
    bsd-3-clause        <bsd> (3|three) clause( new or revised)?( {l})?
    bsd-3-clause        (3 clause|three clause|new|modified|revised) <bsd>( {l})?
    bsd-4-clause        <bsd> (4|four) clause( {l})?
    bsd-4-clause        (4 clause|four clause|original) <bsd> {l}
    bsl-1.0             boost software {L}( {v}1 0)?
    busl-1.1            business source {L}( {v}1 1)?
    cc-by-nc-nd-3.0     <cc> by nc nd 3 0
    cc-by-nc-nd-4.0     <cc> by nc nd 4 0
    cc-by-nc-sa-2.0     <cc> by nc sa 2 0
    cc-by-nc-sa-3.0     <cc> by nc sa 3 0
    cc-by-nc-sa-4.0     <cc> by nc sa 4 0
    cc-by-nc-2.0        <cc> by nc 2 0
    cc-by-nc-3.0        <cc> by nc 3 0
    cc-by-nc-4.0        <cc> by nc 4 0
    cc-by-nd-3.0        <cc> by nd 3 0
    cc-by-nd-4.0        <cc> by nd 4 0
    cc-by-sa-2.0        <cc> by sa 2 0
    cc-by-sa-2.5        <cc> by sa 2 5
    cc-by-sa-3.0        <cc> by sa 3 0
    cc-by-sa-4.0        <cc> by sa 4 0
    cc-by-2.0           <cc> by 2 0
    cc-by-2.5           <cc> by 2 5
    cc-by-3.0           <cc> by 3 0
    cc-by-4.0           <cc> by 4 0
    cc-by-nc-nd-3.0     {cc} {nc} {nd} ({l} )?3 0
    cc-by-nc-nd-4.0     {cc} {nc} {nd} ({l} )?4 0
    cc-by-nc-sa-3.0     {cc} {nc} {sa} ({l} )?3 0
    cc-by-nc-sa-4.0     {cc} {nc} {sa} ({l} )?4 0
    cc-by-nc-3.0        {cc} {nc} ({l} )?3 0
    cc-by-nc-4.0        {cc} {nc} ({l} )?4 0
    cc-by-nd-3.0        {cc} {nd} ({l} )?3 0
    cc-by-nd-4.0        {cc} {nd} ({l} )?4 0
    cc-by-sa-3.0        {cc} {sa} ({l} )?3 0
    cc-by-sa-4.0        {cc} {sa} ({l} )?4 0
    cc-by-3.0           {cc} ({l} )?3 0
    cc-by-4.0           {cc} ({l} )?4 0
    cc0-1.0             <cc0> 1 0( universal)?
    cddl-1.0            common development and distribution {L} (cddl )?{v}1 0
    cddl-1.1            common development and distribution {L} (cddl )?{v}1 1
    cdla-permissive-2.0 <cdla> permissive 2 0
    cdla-sharing-1.0    <cdla> sharing 1 0
    cecill-2.1          <cecill> ({l} )?{v}2 1
    cpl-1.0             common public {L} {v}1 0
    ecl-2.0             educational community {L} {v}2( 0)?
    elastic-2.0         elastic {L} {v}2( 0)?
    epl-1.0             eclipse public {L} {v}1( 0)?
    epl-2.0             eclipse public {L} {v}2( 0)?
    epl-2.0             <epl> {v}2 0
    etalab-2.0          <licence> ouverte (open licence )?{v}2 0
    eupl-1.1            <eupl> {v}1 1
    eupl-1.2            <eupl> {v}1 2
    eupl-1.2            european union public {L} (eupl )?{v}1 2
    gfdl-1.2            (gnu )?free documentation {L} {v}1 2
    gfdl-1.3            (gnu )?free documentation {L} {v}1 3
    lgpl-2.1            {lgpl} (lgpl )?{v}2 1
    lgpl-2.0            {lgpl} (lgpl )?{v}2( 0)?
    lgpl-3.0            {lgpl} (lgpl )?{v}3( 0)?
    lgpl-2.1            (gnu )?<lgpl> {v}2 1
    lgpl-2.1            <lgplv2|lgpl2> 1
    lgpl-3.0            (gnu )?<lgpl> {v}3( 0)?
    lgpl-3.0            <lgplv3|lgpl3>
    gpl-2.0-or-later    {gpl} (gpl )?{v}2( 0)?{later}
    gpl-3.0-or-later    {gpl} (gpl )?{v}3( 0)?{later}
    gpl-2.0-or-later    (gnu )?<gpl> {v}2( 0)?{later}
    gpl-3.0-or-later    (gnu )?<gpl> {v}3( 0)?{later}
    gpl-1.0             {gpl} (gpl )?{v}1( 0)?
    gpl-2.0             {gpl} (gpl )?{v}2( 0)?
    gpl-3.0             {gpl} (gpl )?{v}3( 0)?
    gpl-2.0             version 2 of the {gpl}
    gpl-3.0             version 3 of the {gpl}
    gpl-2.0             (gnu )?<gpl> {v}2( 0)?
    gpl-3.0             (gnu )?<gpl> {v}3( 0)?
    gpl-2.0             <gplv2|gpl2>
    gpl-3.0             <gplv3|gpl3>
    lppl-1.3            latex project public {L} (either )?{v}1 3[a-c]?
    mpl-1.1             mozilla public {L} {v}1 1
    mpl-2.0             mozilla public {L} {v}2( 0)?
    mpl-2.0             <mpl> {v}2 0
    odbl-1.0            open database {L} (odbl )?{v}1 0
    ofl-1.1             (sil )?open font {L} {v}1 1
    ogl-uk-3.0          open government {L} {v}3( 0)?
    osl-3.0             open software {L} {v}3( 0)?
    php-3.01            php {L} {v}3 01
    sspl-1.0            server side public {L}( {v}1)?
    upl-1.0             universal permissive {L}( upl)?( {v}1 0)?
    zpl-2.1             zope public {L} (zpl )?{v}2 1
    """,
)

# Licence names without a version.
_NAME_RULES = _parse_rules(
    0.75,
    """
    agpl                {agpl}
    agpl                (gnu )?<agpl>
    apache              <apache> (software )?{l}
    bsd                 <bsd> (style )?{l}
    cc-by-nc-nd         <cc> by nc nd
    cc-by-nc-sa         <cc> by nc sa
    cc-by-nc            <cc> by nc
    cc-by-nd            <cc> by nd
    cc-by-sa            <cc> by sa
    cc-by-nc-nd         {cc} {nc} {nd}
    cc-by-nc-sa         {cc} {nc} {sa}
    cc-by-nc            {cc} {nc}
    cc-by-nd            {cc} {nd}
    cc-by-sa            {cc} {sa}
    cc-by               {cc}
    cc-by               creative <commons> (namensnennung|paternité|atribución|reconocimiento)
    cc0-1.0             <cc0>
    cc0-1.0             creative <commons> zero
    cddl                common development and distribution {L}
    cecill              <cecill>
    epl                 eclipse public {L}
    eupl                european union public {L}
    gfdl                (gnu )?free documentation {L}
    gfdl                <gfdl>
    lgpl                {lgpl}
    lgpl                (gnu )?<lgpl>
    gpl                 (gnu|under the) <gpl>
    isc                 isc {L}
    mit-0               mit no <attribution>( {l})?
    mit                 (mit|expat) (style )?{L}
    mit                 <licence|licencia> mit
    mit                 mit <lizenz>
    mpl                 mozilla public {L}
    ms-pl               microsoft public {L}
    ms-rl               microsoft reciprocal {L}
    ncsa                <ncsa> open source {l}
    odbl                open database {L}
    ofl                 (sil )?open font {L}
    openrail            (creativeml |bigscience )?<openrail>( m)?
    openssl             openssl {L}
    pddl                public domain dedication and {L}
    postgresql          postgresql {L}
    psf                 python software foundation {L}
    unlicense           the <unlicense>
    w3c                 <w3c> software (and document )?(notice and )?{l}
    wtfpl               <wtfpl>
    zlib                <zlib> (libpng )?{l}
    """,
)

# Rights reservations and public-domain dedications that do not name a licence.
_NOTICE_RULES = _parse_rules(
    0.6,
    """
    no-reproduction     no part of this (publication|book|work|document) may be <reproduced>
    no-reproduction     may not be (published broadcast rewritten|copied) or <redistributed>
    no-reproduction     <unauthorized|unauthorised> (copying|reproduction) is (strictly )?prohibited
    no-text-mining      (reserved including those|not be used) for text and data <mining>
    non-commercial      for (personal (and )?)?non <commercial> (use|purposes) only
    proprietary         <proprietary> and confidential
    proprietary         confidential and <proprietary>
    proprietary         end user {L} agreement
    public-domain       (released|placed|dedicated) (in|into|to) the public <domain>
    public-domain       this (work|file|code|image) is in the public <domain>
    reserved            alle rechte <vorbehalten>
    reserved            tous droits <réservés|reserves>
    reserved            todos (los derechos|os direitos) <reservados>
    reserved            tutti i diritti (sono )?<riservati>
    some-reserved       some rights <reserved>
    """,
)

# Generic fallback phrases for when no more specific rule matches.
BASE_RULES = _parse_rules(
    0.5,
    """
    cc-by               <cc> by
    gpl                 general public <license>
    reserved            all rights <reserved>
    """,
)

RULES = (
    *_TAG_RULES,
    *_LICENSE_TEXT_RULES,
    *_URL_RULES,
    *_VERSIONED_NAME_RULES,
    *_NAME_RULES,
    *_NOTICE_RULES,
    *BASE_RULES,
)
