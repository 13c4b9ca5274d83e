"""Detect licence notices with prioritized signature rules, using only Spark's built-in functions.

Each rule is a regular expression anchored on a keyword. Texts are first scanned for keywords, and
a rule is evaluated only on the context window around its own keywords. Overlapping detections are
then resolved: one nested in another is suppressed, and otherwise the lower-priority one is.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.llm.license_rules import CONTEXT_WORDS, RULES, LicenseRule

# A word is a run of ASCII letters, digits or non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections`, `labels` and `score` for each document.

    A detection holds zero-based `start` and `stop` word offsets, the `rule` index, its `label` and
    a `suppressed` flag. Earlier rules take priority. `labels` and `score` (the maximum confidence,
    or 0) use only unsuppressed detections. Matching ignores ASCII case and punctuation. Null text
    is treated as empty, duplicate rows count once, and rows with a null id are dropped.
    """
    occurrences = _find_keyword_occurrences(
        docs, sorted({keyword for rule in rules for keyword in rule.keywords})
    )
    join_condition = (F.col("word") == F.col("keyword")) & F.regexp_like(
        "context", F.col("pattern")
    )
    match = F.regexp_substr("context", F.col("pattern"))
    start = F.col("place") - F.regexp_count(
        F.substring_index(match, "<", 1), F.lit(" ")
    )
    stop = start + F.regexp_count(match, F.lit(" ")) + 1
    detection_struct = F.struct(
        start.alias("start"), stop.alias("stop"), "rule", "label", "confidence"
    )

    doc_keys = ["doc_id", "digest", "n_words"]
    current = F.col("found")
    overlap_window = (
        Window.partitionBy(doc_keys)
        .orderBy("found.start")
        .rangeBetween(-2 * CONTEXT_WORDS, 2 * CONTEXT_WORDS)
    )
    is_suppressed = F.exists("rivals", lambda other: _suppresses(other, current))
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return (
        occurrences.join(
            F.broadcast(_build_rule_table(docs.sparkSession, rules)),
            join_condition,
            "left",
        )
        .select(*doc_keys, F.when(F.isnotnull("rule"), detection_struct).alias("found"))
        .distinct()
        .withColumn("rivals", F.collect_list(current).over(overlap_window))
        .groupBy(doc_keys)
        .agg(
            F.collect_list(current.withField("suppressed", is_suppressed)).alias(
                "detections"
            )
        )
        .select(
            "doc_id",
            "n_words",
            F.sort_array("detections").alias("detections"),
            F.sort_array(F.array_distinct(unsuppressed["label"])).alias("labels"),
            F.zeroifnull(F.array_max(unsuppressed["confidence"])).alias("score"),
        )
    )


def _find_keyword_occurrences(docs: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return one row per keyword occurrence, with its `word`, position (`place`) and `context`.

    A document with no keywords yields a single row with nulls in these columns.
    """
    words = F.col("words")

    def build_occurrence(position: Column) -> Column:
        context_start = F.greatest(position - CONTEXT_WORDS, F.lit(0))
        before = F.slice(words, context_start + 1, position - context_start)
        after = F.slice(words, position + 2, CONTEXT_WORDS)
        context = F.concat_ws(
            " ", before, F.format_string("<%s>", words[position]), after
        )
        fields = {
            "place": position.cast("bigint"),
            "word": words[position],
            "context": context,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    occurrences = F.transform(
        words,
        lambda word, position: F.when(word.isin(keywords), build_occurrence(position)),
    )
    return (
        docs.filter(F.isnotnull("doc_id"))
        .select(
            "doc_id",
            F.xxhash64("text").alias("digest"),
            F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        .select(
            "doc_id",
            "digest",
            F.size(words).cast("bigint").alias("n_words"),
            F.array_compact(occurrences).alias("spots"),
        )
        .select("doc_id", "digest", "n_words", F.inline_outer("spots"))
    )


def _build_rule_table(spark: SparkSession, rules: Sequence[LicenseRule]) -> DataFrame:
    """Build a lookup table with one row per (rule, keyword) pair."""
    rows = [
        vars(rule) | {"rule": index, "keyword": keyword, "pattern": rule.pattern}
        for index, rule in enumerate(rules)
        for keyword in rule.keywords
    ]
    schema = "rule int, keyword string, pattern string, label string, confidence double"
    return spark.tvf.inline(
        F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    )


def _suppresses(other: Column, current: Column) -> Column:
    def contains(outer: Column, inner: Column) -> Column:
        return (outer["start"] <= inner["start"]) & (inner["stop"] <= outer["stop"])

    overlaps = (other["start"] < current["stop"]) & (current["start"] < other["stop"])
    is_nested = contains(other, current) != contains(current, other)
    return F.when(is_nested, contains(other, current)).otherwise(
        overlaps & (other["rule"] < current["rule"])
    )
