"""Test license detection on synthetic notices against a naive search of the full text."""

import random
import re

from stallbook.llm.license_rules import RULES, LicenseRule
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.queries import license_notices
from stallbook.llm.statements import BASE_PHRASES_SQL
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    random_text,
    run_sql,
    drop_null_ids,
)
from tests.support import assert_same_result, final_plan, values

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation, either version 3 "
    "of the License, or (at your option) any later version.": ["gpl-3.0-or-later"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either "
    "version 2.1 of the License, or (at your option) any later version": [
        "lgpl-2.1-or-later"
    ],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Released under the MIT Licence. ALL\nRIGHTS -- reserved": ["mit", "reserved"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": ["cc-by-nc-sa-3.0"],
    "Tous droits réservés": ["reserved"],
    "a driving license, mit Apache helicopters, acc by, general public licenses": [],
}


def reference_detections(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    words = [word.decode() for word in words]
    for rule_index, rule in enumerate(RULES):
        keywords = rule.keywords
        for pos in (pos for pos, word in enumerate(words) if word in keywords):
            marked_text = " ".join([*words[:pos], f"<{words[pos]}>", *words[pos + 1 :]])
            if match := re.search(rule.pattern, marked_text):
                start = marked_text.count(" ", 0, match.start())
                yield start, start + match[0].count(" ") + 1, rule_index


def test_assigns_most_specific_label_to_each_notice(spark):
    result_df = scan_licenses(make_documents_df(spark, enumerate(NOTICES)))
    assert values(result_df, "doc_id", "labels") == list(enumerate(NOTICES.values()))


def test_keyword_prefilter_has_no_false_negatives(spark):
    rng = random.Random(0)
    fragments = [*NOTICES, "cc", "by", "cc by", random_text(1, 3), random_text(2, 30)]
    texts = [" ".join(rng.choices(fragments, k=8)) for _ in range(25)]
    rows = make_edge_case_rows([*texts, f"{random_text(3, 50_000)} cc-by"])
    expected = {
        doc_id: sorted(reference_detections(text))
        for doc_id, text in drop_null_ids(rows)
    }
    result_rows = scan_licenses(make_documents_df(spark, rows)).collect()
    assert len(result_rows) == len(expected)
    assert {
        row.doc_id: [tuple(d[:3]) for d in row.detections] for row in result_rows
    } == expected
    assert all((row.score > 0) == bool(row.detections) for row in result_rows)


def test_containment_takes_precedence_over_rule_priority(spark):
    signatures = {"inner": "<b>", "left": "a <b>", "twin": "<a> b", "right": "<b> c"}
    rules = [
        LicenseRule(label, signature, 0.5) for label, signature in signatures.items()
    ]
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(["b", "a b c", "b c", "a b b c"])), rules
    )
    expected = [["inner"], ["left"], ["right"], ["left", "right"]]
    assert values(result_df, "doc_id", "labels") == list(enumerate(expected))


def test_query_matches_reference_sql_without_python_udfs(spark, sample_snapshot):
    result_df = license_notices(spark, sample_snapshot)
    assert_same_result(
        result_df.drop("labels", "score"), run_sql(sample_snapshot, BASE_PHRASES_SQL)
    )
    plan = final_plan(result_df)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|NestedLoop", plan)
    assert plan.count("translate(") == 1
