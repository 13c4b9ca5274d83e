"""Incrementally update tables from a stream of typed sales rows.

Rows are deduplicated against the existing keys in sales_weekly. Unlike a state store, this needs no
state expiry, and each batch reads only the weekly partitions it touches. Within those partitions,
only keys that may also be in the batch are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog import (
    CURRENT_LISTINGS,
    SALES_UNKEYED,
    SALES_WEEKLY,
    SELLER_TOTALS,
    STAGED_ORDER_COLUMNS,
)
from stallbook.functions.basics import all_not_null, descending
from stallbook.functions.money import sum_columns
from stallbook.operators.joins import split_by_bloom_filter
from stallbook.operators.keys import new_keys
from stallbook.plans.marts import build_weekly_fact, upsert_weekly
from stallbook.scratch import staged
from stallbook.session import run_concurrently
from stallbook.sinks.writes import append_new_keys, upsert_first_by_order
from stallbook.streaming.runner import process_available_batches
from stallbook.warehouse import Warehouse

# Receives the rows about to be appended to sales_weekly, their partition names and the batch key.
DownstreamHandler = Callable[[Warehouse, DataFrame, list[str], str], object]


def accept_sales(
    warehouse: Warehouse,
    stream: DataFrame,
    progress: str,
    followers: Sequence[DownstreamHandler] = (),
) -> None:
    """Append the first row for each new key to sales_weekly and pass those rows to `followers`.

    These downstream handlers run before the append. If a failed batch is retried, any rows not yet
    written are processed again, so handlers receive each row at least once.
    """
    warehouse.ensure_tables([SALES_WEEKLY])
    process_available_batches(
        stream, progress, partial(_ingest_batch, warehouse, followers)
    )


def update_weekly_fact(warehouse: Warehouse, accepted: DataFrame, *_: object) -> None:
    """Upsert the weekly fact rows for new sales. Used as a `DownstreamHandler`."""
    upsert_weekly(warehouse, accepted)


def update_seller_totals(
    warehouse: Warehouse, accepted: DataFrame, weeks: list[str], batch: str
) -> None:
    """Add new sales to the seller totals, once per batch. Used as a `DownstreamHandler`."""
    table = warehouse.table(SELLER_TOTALS)
    key_cols = list(SELLER_TOTALS.key)
    sum_exprs = sum_columns("revenue", "sales")
    batch_totals = (
        build_weekly_fact(accepted)
        .groupBy(key_cols)
        .agg(F.count("*").alias("fact_rows"), *sum_exprs)
    )
    combined = batch_totals.unionByName(
        table.read(weeks).join(batch_totals, key_cols, "left_semi")
    )
    table.update(
        combined.groupBy(key_cols).agg(
            F.sum("fact_rows").alias("fact_rows"), *sum_exprs
        ),
        batch,
    )


def keep_current_listings(
    warehouse: Warehouse, stream: DataFrame, progress: str
) -> None:
    """Upsert each product's latest week into current_listings, breaking ties by earliest report.

    The table is the only state. A row is replaced only by one that ranks ahead of it in a fixed
    sort order, so batch order and duplicate rows do not affect the result.
    """
    table = warehouse.table(CURRENT_LISTINGS)
    order_by = [*descending("end_date", "start_date"), *STAGED_ORDER_COLUMNS]
    keyed_df = stream.filter(all_not_null(SALES_WEEKLY.key))
    process_available_batches(
        keyed_df,
        progress,
        lambda batch_df, _batch_key: upsert_first_by_order(table, batch_df, order_by),
    )


def _ingest_batch(
    warehouse: Warehouse,
    followers: Sequence[DownstreamHandler],
    rows: DataFrame,
    batch: str,
) -> None:
    table = warehouse.table(SALES_WEEKLY)
    has_key = all_not_null(SALES_WEEKLY.key)
    keyed_df = rows.filter(has_key)
    unkeyed_df = rows.filter(~has_key)
    existing_df, _ = split_by_bloom_filter(
        table.read(table.partitions_touched_by(keyed_df)), keyed_df, SALES_WEEKLY.key
    )
    new_df = new_keys(
        keyed_df, existing_df, SALES_WEEKLY.key, STAGED_ORDER_COLUMNS
    ).select(*SALES_WEEKLY.columns)
    with staged(new_df, weeks=F.collect_set(table.partition_name)) as (
        accepted,
        metrics,
    ):
        weeks = metrics["weeks"]
        run_concurrently(
            warehouse.spark,
            partial(append_new_keys, warehouse.table(SALES_UNKEYED), unkeyed_df),
            *(
                partial(handler, warehouse, accepted, weeks, batch)
                for handler in followers
                if weeks
            ),
        )
        if weeks:
            table.append(accepted)
