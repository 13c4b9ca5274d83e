"""Ranks, running totals and quantiles that avoid sorting an entire large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.basics import ColumnOrName
from stallbook.scratch import checkpoint

SortOrder = Sequence[ColumnOrName]


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key by `order`, numbered from 1 in `output_col`.

    Spark applies the limit before and after the shuffle, so a skewed key shuffles only `n` rows per
    input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def first_row_per_key(df: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `order`. Nulls are not filled from other rows."""
    return top_n_per_key(df, key, order, 1, "_place").drop("_place")


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    weight: Column,
    bucket: Column,
) -> DataFrame:
    """Add `weight_before`, the total weight of the group's preceding rows, and `group_weight`.

    `bucket` splits a group into contiguous ranges and must be non-decreasing along `order`. Each
    bucket is summed independently, and only a group's bucket subtotals are combined in one task.
    """
    bucket_key = [*group_cols, "_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    group_window = Window.partitionBy(*group_cols)
    subtotal = F.col("_subtotal")
    offsets = (
        bucketed.groupBy(bucket_key)
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            *bucket_key,
            (F.sum(subtotal).over(group_window.orderBy("_bucket")) - subtotal).alias(
                "_offset"
            ),
            F.sum(subtotal).over(group_window).alias("group_weight"),
        )
    )
    bucket_window = Window.partitionBy(bucket_key).orderBy(*order)
    running_sum = F.sum(weight).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(offsets, bucket_key)
        .withColumn("weight_before", F.col("_offset") + running_sum - weight)
        .drop("_bucket", "_offset")
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, sorted ascending by the columns in `order`.

    Range boundaries are sampled, so the partitioned data is checkpointed before it is used twice.
    """
    partitioned = df.repartitionByRange(*group_cols, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    counted = running_total(
        checkpoint(partitioned), group_cols, order, F.lit(1), bucket=F.col("_range")
    )
    return counted.select(*df.columns, (F.col("weight_before") + 1).alias(output_col))


def cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a histogram for `exact_quantile`: the distinct rows, each with its `count`.

    `rows_so_far` is the group's cumulative count up to this value and `group_rows` is its total.
    Only distinct rows are sorted, so select just the columns that are needed.
    """
    group_window = Window.partitionBy(*group_cols)
    count_cols = {
        "rows_so_far": F.sum("count").over(group_window.orderBy(value_col)),
        "group_rows": F.sum("count").over(group_window),
    }
    return df.groupBy(*df.columns).count().withColumns(count_cols)


def exact_quantile(value_col: str, percent: int) -> Column:
    """Aggregate `cumulative_counts` to the smallest value whose cumulative share reaches `percent`."""
    meets_threshold = F.col("rows_so_far") * 100 >= F.col("group_rows") * percent
    return F.min(F.when(meets_threshold, F.col(value_col)))
