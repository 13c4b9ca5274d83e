"""Audit reports on vendor file deliveries and their ingestion."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog import LOAD_LEDGER, TableSpec
from stallbook.functions.basics import (
    all_not_null,
    first_matching_label,
    string_array_literal,
)
from stallbook.functions.coercion import coercion_warning
from stallbook.functions.paths import partition_items
from stallbook.operators.columns import coerce_types
from stallbook.operators.joins import lookup_join
from stallbook.plans.ledger import with_ledger_key


def header_drift(header_checks: DataFrame) -> DataFrame:
    """Summarize each feed's header layouts and when they were first and last seen.

    `header_checks` is the output of `validate_headers` and must include `arrived_at`. A 'reordered'
    layout is dangerous: it passes validation, but positional mapping then fills the wrong columns.
    """
    verdicts = {
        "exact": F.col("header") == F.col("expected"),
        "reordered": F.col("passed"),
    }
    by_layout = header_checks.groupBy(
        "table_name",
        F.array_join(partition_items("path_pairs", "key"), "/").alias("path_keys"),
        F.array_join("header", "|").alias("header"),
        first_matching_label(verdicts, otherwise="invalid").alias("verdict"),
    )
    return by_layout.agg(
        F.count("*").alias("file_count"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def misbound_columns(header_checks: DataFrame) -> DataFrame:
    """Return one row per file and column that positional mapping fills from the wrong source column.

    `header_checks` is the output of `validate_headers` for a manifest. Stored rows are immutable,
    so for files already loaded this identifies the unreliable columns.
    """
    column_pairs = F.inline(F.arrays_zip("expected", "header")).alias(
        "column_name", "filled_from"
    )
    mappings = header_checks.filter("passed AND loadable").select(
        "path", "table_name", column_pairs
    )
    return mappings.filter("column_name != filled_from")


def ledger_reconciliation(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the load status of every ledger key found in the manifest or the ledger.

    The status is 'loaded', 'cleared' (no longer in the landing folder), 'pending' or 'shadowed' (its
    base name was recorded under another folder, so the standard rules will never load it).
    """
    ledger_key = list(LOAD_LEDGER.key)
    file_name_key = ["table_name", "file_name"]
    key_summary = (
        with_ledger_key(manifest)
        .select("ledger_key.*", "path")
        .unionByName(
            ledger.select(*ledger_key, "created_datetime"), allowMissingColumns=True
        )
        .groupBy(ledger_key)
        .agg(
            F.count("path").alias("file_count"),
            F.min("created_datetime").alias("loaded_at"),
        )
    )
    used_names = ledger.select(
        *file_name_key, F.lit(True).alias("name_is_used")
    ).distinct()
    statuses = {
        "cleared": F.col("file_count") == 0,
        "loaded": F.isnotnull("loaded_at"),
        "shadowed": F.col("name_is_used"),
    }
    return lookup_join(key_summary, used_names, file_name_key, "left").select(
        *ledger_key,
        first_matching_label(statuses, otherwise="pending").alias("status"),
        "file_count",
        "loaded_at",
    )


def audit_records(
    files: DataFrame, raw_records: DataFrame, target: DataFrame, feed: TableSpec
) -> DataFrame:
    """Count each file's records as `rejected` (null key), `stored` (key in `target`) or `missing`.

    `raw_records` holds the records of `files`, with `path` and the feed's declared columns. Once the
    ledger treats a file as loaded, no run will pick up its missing records; the usual cause is a
    file name already used in another folder. Files with no records get zero counts.
    """
    key_counts = coerce_types(raw_records, feed).groupBy("path", *feed.key).count()
    stored_keys = target.select(*feed.key, F.lit(True).alias("is_stored"))
    has_key = all_not_null(feed.key)
    is_stored = F.isnotnull("is_stored")
    statuses = {
        "rejected": ~has_key,
        "stored": is_stored,
        "missing": has_key & ~is_stored,
    }
    counts = (
        F.sum(F.col("count") * condition.cast("int")).alias(name)
        for name, condition in statuses.items()
    )
    by_file = lookup_join(key_counts, stored_keys, feed.key, "left").groupBy("path")
    record_counts = by_file.agg(F.sum("count").alias("records"), *counts)
    return files.select("path").join(record_counts, "path", "left").fillna(0)


def load_warnings(raw_records: DataFrame, feed: TableSpec) -> DataFrame:
    """Count values altered by lenient type coercion per file and column, and locate the first one.

    `raw_records` holds `path`, `record_no` and the feed's declared columns as strings.
    """
    positions_by_rule = defaultdict(list)
    for position, field in enumerate(feed.fields):
        positions_by_rule[replace(field, name="value"), field.name in feed.key].append(
            position
        )
    checks = (
        F.when(F.col("place").isin(positions), coercion_warning("value", field, is_key))
        for (field, is_key), positions in positions_by_rule.items()
    )
    exploded_values = F.posexplode(F.array(*feed.declared)).alias("place", "value")
    return (
        raw_records.select("path", "record_no", exploded_values)
        .withColumn("warning", F.coalesce(*checks))
        .filter("warning IS NOT NULL")
        .groupBy(
            "path",
            F.get(string_array_literal(feed.declared), "place").alias("column_name"),
            "warning",
        )
        .agg(
            F.count("*").alias("value_count"),
            F.min("record_no").alias("first_record_no"),
        )
    )
