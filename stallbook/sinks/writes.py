"""Key-based appends, upserts and replacements that read only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.basics import all_not_null
from stallbook.operators.joins import split_by_bloom_filter
from stallbook.operators.keys import get_rows_to_upsert, new_keys
from stallbook.operators.ranking import SortOrder, first_row_per_key
from stallbook.scratch import staged
from stallbook.sinks.tables import VersionedTable, Table


def append_new_keys(
    table: Table, rows: DataFrame, order: Sequence[str] | None = None
) -> int:
    """Append the first row by `order` for each new key and return the number of rows written.

    Keys must be non-null. Existing rows are never modified, so the call is idempotent. Omit
    `order` when rows that share a key are exact duplicates.
    """
    key_cols = table.spec.key
    # Force a sort-merge join: keys compress so well that Spark would broadcast even a large table.
    existing_df = table.read(table.partitions_touched_by(rows)).hint("merge")
    return table.append(new_keys(rows, existing_df, key_cols, order or key_cols))


def append_unique_nullable(table: Table, rows: DataFrame, order: Sequence[str]) -> int:
    """Like `append_new_keys`, but with SQL UNIQUE semantics: keys with a null never conflict."""
    key_cols = table.spec.key
    non_null_key_df = rows.filter(all_not_null(key_cols))
    null_key_df = rows.filter(~all_not_null(key_cols))
    existing_df = table.read(table.partitions_touched_by(non_null_key_df))
    return table.append(
        new_keys(non_null_key_df, existing_df, key_cols, order).unionByName(null_key_df)
    )


def upsert(
    table: VersionedTable,
    rows: DataFrame,
    *,
    preserve: Sequence[str] = ("created_datetime",),
    partitions: Collection[str] | None = None,
    rebalance: bool = True,
) -> int:
    """Insert new keys, update existing ones, and return the number of rows inserted or changed.

    `rows` must be unique on the table's key. Nulls overwrite existing values, `preserve` columns
    keep theirs, and nothing is deleted. For a `by_row` table, only changed rows are written
    (merge-on-read). Otherwise, partitions with an updated row are rewritten (copy-on-write) and
    new keys are appended to the rest. Repeating an upsert writes no rows.

    Full rows are compared only in partitions that contain an incoming key. Callers that expect
    many existing keys can pass those `partitions`, or a superset, to skip the scan that finds
    them. If there are none, the rows are simply appended; see `Table.append` for `rebalance`.
    """
    table.create_if_missing()
    matched_partitions = (
        table.partitions_holding(rows) if partitions is None else partitions
    )
    if not matched_partitions:
        return table.append(rows, rebalance)

    key_cols = list(table.spec.key)
    rows = rows.select(*table.spec.columns)
    existing_df = table.read(matched_partitions)
    if table.spec.by_row:
        return table.update(get_rows_to_upsert(rows, existing_df, key_cols, preserve))
    candidates_df, _ = split_by_bloom_filter(existing_df, rows, key_cols)
    changes_df = get_rows_to_upsert(rows, candidates_df, key_cols, preserve)
    updated_partitions = F.collect_set(F.when(F.col("is_update"), table.partition_name))
    with staged(changes_df, count=F.count("*"), updated=updated_partitions) as (
        changes_df,
        metrics,
    ):
        if metrics["count"]:
            _merge(table, changes_df.drop("is_update"), metrics["updated"])
    return metrics["count"]


def upsert_first_by_order(
    table: VersionedTable, rows: DataFrame, order: SortOrder
) -> int:
    """Upsert each key's first row by `order` if it is new or sorts before the existing row.

    Returns the number of rows written. Only the keys in `rows` are ranked and only top-ranked
    incoming rows are written, so calls are idempotent and can be applied in any order.
    """
    key_cols = list(table.spec.key)
    # Reverse the coarse-to-fine key: sorting is fastest with a high-cardinality column first.
    deduped_df = first_row_per_key(
        rows.select(*table.spec.columns), key_cols[::-1], order
    )
    if not table.partitions():
        return table.append(deduped_df)
    with staged(deduped_df, touched=F.collect_set(table.partition_name)) as (
        deduped_df,
        metrics,
    ):
        existing_df = table.read(metrics["touched"]).join(
            deduped_df, key_cols, "left_semi"
        )
        incoming_df = deduped_df.withColumn("_is_new", F.lit(True))
        combined_df = incoming_df.unionByName(
            existing_df.withColumn("_is_new", F.lit(False))
        )
        return table.update(
            first_row_per_key(combined_df, key_cols, [*order, "_is_new"]).filter(
                "_is_new"
            )
        )


def replace_rows(
    table: VersionedTable, scope: DataFrame, rows: DataFrame | None = None
) -> None:
    """Delete the rows that match `scope` and insert `rows`, if given, in a single revision.

    `scope` holds a subset of the key columns, which must include the partition column. The
    affected partitions are rewritten.
    """
    affected_partitions = table.partitions_touched_by(scope)
    retained_df = table.read(affected_partitions).join(
        scope, scope.columns, "left_anti"
    )
    if affected_partitions or rows is not None:
        table.revise(
            retained_df if rows is None else retained_df.unionByName(rows),
            replacing=affected_partitions,
        )


def _merge(
    table: VersionedTable, changes_df: DataFrame, partitions: Collection[str]
) -> None:
    """Rewrite partitions with changes applied. Rows the Bloom filter excludes skip the shuffle."""
    key_cols = list(table.spec.key)
    candidates_df, unaffected_df = split_by_bloom_filter(
        table.read(partitions), changes_df, key_cols
    )
    merged_df = candidates_df.join(changes_df, key_cols, "left_anti").unionByName(
        changes_df
    )
    rows = unaffected_df.unionByName(
        merged_df.hint("rebalance", table.spec.partition_by)
    )
    table.revise(rows, replacing=partitions, rebalance=False)
