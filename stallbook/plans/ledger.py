"""The load ledger, which tracks loaded files to prevent duplicate loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.catalog import LOAD_LEDGER, Field, TableSpec
from stallbook.functions.coercion import coerce
from stallbook.functions.paths import partition_value
from stallbook.operators.columns import add_audit_columns
from stallbook.operators.joins import lookup_join
from stallbook.sinks.tables import Table
from stallbook.sinks.writes import append_new_keys


def scan_ledger(ledger: DataFrame, feeds: Sequence[TableSpec]) -> DataFrame:
    """Return the ledger entries for the given feeds."""
    return ledger.filter(F.col("table_name").isin([feed.name for feed in feeds]))


def with_ledger_key(files: DataFrame) -> DataFrame:
    """Add `ledger_key`: each file's table, partition values or their defaults, and base name."""

    def build_key_column(field: Field) -> Column:
        if field.default is None:
            return F.col(field.name)
        raw_value = partition_value("path_pairs", F.lit(field.name))
        return F.coalesce(coerce(raw_value, field), F.lit(field.default)).alias(
            field.name
        )

    return files.withColumn(
        "ledger_key", F.struct(*map(build_key_column, LOAD_LEDGER.fields))
    )


def build_ledger_entries(files: DataFrame) -> DataFrame:
    """Build one ledger row per file, timestamped with its `loaded_at`. Files may share a key."""
    entries = with_ledger_key(files).select("ledger_key.*", "loaded_at")
    return add_audit_columns(entries, "loaded_at").drop("loaded_at")


def pending_files(
    files: DataFrame, ledger: DataFrame, match_folder: bool = False
) -> DataFrame:
    """Return the files in the manifest that are not recorded in the ledger.

    By default, files are matched on table and base name, regardless of folder.
    With `match_folder`, the partition values in the path must also match.

    The ledger uses a sort-merge join and is never broadcast. Spark would estimate its size from the
    compressed files, and every task would hold the full history at about 20 times that size.
    """
    if not match_folder:
        join_key = ["table_name", "file_name"]
        return lookup_join(
            files,
            ledger.select(join_key).distinct().hint("merge"),
            join_key,
            "left_anti",
        )
    loaded_keys = ledger.select(F.struct(*LOAD_LEDGER.key).alias("ledger_key")).hint(
        "merge"
    )
    keyed_files = with_ledger_key(files)
    return keyed_files.join(loaded_keys, "ledger_key", "left_anti").drop("ledger_key")


def record_loads(ledger: Table, files: DataFrame) -> int:
    """Record files in the ledger, each with its `loaded_at`, and return the number of new entries.

    Call this only after their rows have been written. Existing entries are never updated.
    """
    return append_new_keys(
        ledger, build_ledger_entries(files), order=["created_datetime"]
    )
