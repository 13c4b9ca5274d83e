"""Enforce and validate primary key constraints, which Parquet does not support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.basics import all_not_null
from stallbook.operators.ranking import first_row_per_key


def new_keys(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by `order` for each key that is not in `stored`.

    Rows are partially deduplicated before the shuffle, the anti-join reuses that shuffle, and
    only the key columns of `stored` are read.
    """
    return first_row_per_key(rows, key, order).join(stored, list(key), "left_anti")


def get_rows_to_upsert(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], preserve: Sequence[str] = ()
) -> DataFrame:
    """Return the new and changed rows, with `is_update` true where the key exists in `stored`.

    Both sides must be unique on `key`. An update takes every column from `rows`, nulls included,
    except those in `preserve`. Unchanged rows are excluded.
    """
    update_values = F.struct(
        *(name for name in rows.columns if name not in (*key, *preserve))
    )
    existing_values = F.struct(update_values.alias("_overwritten"), *preserve).alias(
        "_before"
    )
    is_update = F.isnotnull("_before")
    preserved_cols = {
        name: F.when(is_update, F.col("_before")[name]).otherwise(F.col(name))
        for name in preserve
    }
    return (
        rows.join(stored.select(*key, existing_values), list(key), "left")
        .filter(~F.equal_null("_before._overwritten", update_values))
        .withColumns(preserved_cols)
        .select(*rows.columns, is_update.alias("is_update"))
    )


def find_primary_key_violations(
    rows: DataFrame, key: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return keys that are duplicated or contain nulls; empty if `key` is a valid primary key.

    `version_count` distinguishes exact duplicates (1) from rows that conflict in `value_cols`.
    """
    versions = rows.groupBy(*key, *value_cols).count()
    return (
        versions.groupBy(*key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .withColumn("has_null_key", ~all_not_null(key))
        .filter("row_count > 1 OR has_null_key")
    )
