"""Normalize and tokenize free text, such as titles and brands, in any script."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.basics import ColumnOrName

_UNSPACED_SCRIPTS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text to lowercase words separated by single spaces, without punctuation."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def terms(text: ColumnOrName) -> Column:
    """Return the distinct words, plus character bigrams for scripts written without spaces."""
    bigrams = F.regexp_extract_all(text, F.lit(f"(?=({_UNSPACED_SCRIPTS}{{2}}))"))
    return F.array_remove(
        F.array_union(F.split(normalize_text(text), " "), bigrams), ""
    )
