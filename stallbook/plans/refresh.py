"""Incrementally refresh the derived tables from sales loaded since their last refresh.

Each load creates a revision of sales_weekly, and each derived table checkpoints the last processed
revision in its own directory. Refresh cost therefore scales with the new rows and the number of
products rather than the full history, and a dropped table is rebuilt from scratch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from stallbook import storage
from stallbook.catalog import (
    REPRESENTATIVE_SALES,
    PRODUCT_KEY,
    SALES_WEEKLY,
    WEEKLY_FACT,
    TableSpec,
)
from stallbook.functions.basics import descending
from stallbook.plans.marts import (
    REPRESENTATIVE_ROW_ORDER,
    upsert_chosen_rows,
    upsert_weekly,
)
from stallbook.session import run_concurrently
from stallbook.sinks.writes import upsert_first_by_order
from stallbook.warehouse import Warehouse


def refresh_derived_tables(warehouse: Warehouse) -> None:
    """Refresh the product dimension and the weekly fact table concurrently."""
    run_concurrently(
        warehouse.spark,
        partial(refresh_product_dim, warehouse),
        partial(refresh_weekly_fact, warehouse),
    )


def refresh_weekly_fact(warehouse: Warehouse) -> None:
    """Upsert fact rows for new sales.

    Both tables are partitioned by start_date, so only keys are shuffled.
    """
    _process_new_sales(
        warehouse, WEEKLY_FACT, partial(upsert_weekly, warehouse, rebalance=False)
    )


def refresh_product_dim(warehouse: Warehouse, touched_only: bool = False) -> None:
    """Upsert all products, or only those with new sales, based on their full sales history.

    A superseded row can never rank first again, so new sales only need to be compared with the
    rows in chosen_sales. Call this once loading has caught up, not after each batch: the dimension
    never deletes, so a temporarily top-ranked row would leave stale seller rows permanently.
    """
    representative_sales = warehouse.table(REPRESENTATIVE_SALES)

    def process_batch(sales: DataFrame) -> None:
        upsert_first_by_order(
            representative_sales, sales, descending(*REPRESENTATIVE_ROW_ORDER)
        )
        if touched_only:
            affected_keys = sales.select(*PRODUCT_KEY).distinct()
            upsert_chosen_rows(
                warehouse,
                representative_sales.read().join(
                    affected_keys, list(PRODUCT_KEY), "left_semi"
                ),
            )

    _process_new_sales(warehouse, REPRESENTATIVE_SALES, process_batch)
    if not touched_only:
        upsert_chosen_rows(warehouse, representative_sales.read())


def _process_new_sales(
    warehouse: Warehouse, spec: TableSpec, process_batch: Callable[[DataFrame], object]
) -> None:
    """Process sales added since the table's checkpoint. The next call retries a failed batch."""
    spark = warehouse.spark
    sales = warehouse.table(SALES_WEEKLY)
    checkpoint_dir = f"{warehouse.table(spec).location}/_progress"
    last_processed = max(
        map(int, storage.glob(spark, checkpoint_dir, "[0-9]*")), default=0
    )
    revision = sales.latest()
    if folders := revision.folders_added_after(last_processed):
        process_batch(sales.read_folders(folders))
        storage.make_marker(spark, f"{checkpoint_dir}/{revision.number}")
