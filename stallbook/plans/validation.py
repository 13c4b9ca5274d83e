"""Validate file headers against the declared columns and summarize the results per feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.catalog import TableSpec
from stallbook.functions.basics import string_array_literal
from stallbook.plans.ledger import scan_ledger
from stallbook.sources.csv_files import read_headers

HEADER_ERROR_COLUMNS = ("missing_names", "extra_names", "repeated_names")


def header_diff(files: DataFrame) -> DataFrame:
    """Compare `header` with `expected`, adding sorted `HEADER_ERROR_COLUMNS` arrays and `passed`.

    The comparison is case- and whitespace-sensitive but ignores column order.
    """
    duplicates = F.filter(
        "header", lambda name, index: F.array_position("header", name) <= index
    )
    errors = {
        "missing_names": F.sort_array(F.array_except("expected", "header")),
        "extra_names": F.sort_array(F.array_except("header", "expected")),
        "repeated_names": F.sort_array(F.array_distinct(duplicates)),
    }
    return files.withColumns(errors).withColumn(
        "passed", F.size(F.concat(*HEADER_ERROR_COLUMNS)) == 0
    )


def validate_headers(files: DataFrame, landing: str) -> DataFrame:
    """Read and validate the header of each manifest file. Unreadable files fail validation."""
    return header_diff(read_headers(files, landing))


def failure_reason() -> Column:
    """Build a one-line error message explaining why a file failed `validate_headers`."""
    messages = (
        F.when(
            F.size(column) > 0,
            F.concat(F.lit(f"{column}: "), F.array_join(column, "|")),
        )
        for column in HEADER_ERROR_COLUMNS
    )
    return F.coalesce("read_error", F.concat_ws("; ", *messages))


def summarize_feed_validation(
    feeds: Sequence[TableSpec],
    manifest: DataFrame,
    ledger: DataFrame,
    header_results: DataFrame,
) -> DataFrame:
    """Return file counts and validation status per feed. A feed with no pending files passes.

    `header_results` is the output of `validate_headers` for the pending files. The ledger also
    lists files no longer in the landing directory, so the counts may not add up.
    """
    feed_names = string_array_literal(feed.name for feed in feeds)
    kind = F.col("kind")
    tagged_rows = (
        manifest.select("table_name", F.lit("file").alias("kind"))
        .union(scan_ledger(ledger, feeds).select("table_name", F.lit("entry")))
        .union(
            header_results.select(
                "table_name", F.when(F.col("passed"), "passed").otherwise("failed")
            )
        )
        .union(
            manifest.sparkSession.tvf.explode(feed_names).select("col", F.lit("feed"))
        )
    )
    counts = tagged_rows.groupBy("table_name").agg(
        F.count_if(kind == "file").alias("total_files"),
        F.count_if(kind == "entry").alias("ledger_rows"),
        F.count_if(kind.isin("passed", "failed")).alias("pending_files"),
        F.count_if(kind == "failed").alias("failed_files"),
    )
    return counts.withColumn("passed", F.col("failed_files") == 0)
