"""Dry runs of the streaming jobs.

Staged sales are replayed in `deliveries` batches. The stream stops after each batch and resumes
from its checkpoint. Results do not depend on the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog import (
    CURRENT_LISTINGS,
    LANDING_FILES,
    PRODUCT_DIM,
    ROOT_KEY,
    SALES_STAGED,
    SALES_WEEKLY,
    SELLER_TOTALS,
    WEEKLY_FACT,
)
from stallbook.functions.money import sum_columns
from stallbook.plans.marts import upsert_weekly
from stallbook.plans.refresh import refresh_product_dim
from stallbook.scratch import new_location
from stallbook.session import run_concurrently
from stallbook.sources.snapshot import (
    empty_warehouse,
    read_table,
    restore_snapshot,
    restore_table,
    restore_tables,
)
from stallbook.streaming import files, sales
from stallbook.streaming.replay import replay_deliveries
from stallbook.streaming.runner import staged_sales_stream
from stallbook.warehouse import Warehouse


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files into sales_weekly, keeping the earliest-arriving row for each key."""
    landing, warehouse = restore_snapshot(spark, data_dir, [SALES_WEEKLY])
    stream = files.FeedStream(
        warehouse, landing, SALES_WEEKLY, new_location(spark, "progress")
    )
    stream.run(arrivals=read_table(spark, data_dir, LANDING_FILES))
    return warehouse.table(SALES_WEEKLY).read()


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files through to both derived tables and return their totals per root category."""
    landing, warehouse = restore_snapshot(spark, data_dir, [SALES_WEEKLY])
    arrivals = read_table(spark, data_dir, LANDING_FILES)
    files.stream_refresh(
        warehouse, landing, new_location(spark, "progress"), arrivals=arrivals
    )
    fact = warehouse.table(WEEKLY_FACT).read().groupBy(*ROOT_KEY)
    dimension = warehouse.table(PRODUCT_DIM).read().groupBy(*ROOT_KEY)
    return dimension.agg(F.count("*").alias("dimension_rows")).join(
        fact.agg(F.count("*").alias("fact_rows"), *sum_columns("revenue")),
        list(ROOT_KEY),
        "full",
    )


def stream_weekly_fact(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Incrementally update the weekly fact table as staged sales arrive."""
    warehouse = empty_warehouse(spark)
    run_concurrently(
        spark,
        partial(restore_table, warehouse, data_dir, SALES_WEEKLY),
        partial(upsert_weekly, warehouse, read_table(spark, data_dir, SALES_WEEKLY)),
    )
    job = partial(sales.accept_sales, followers=[sales.update_weekly_fact])
    _replay_staged_sales(warehouse, data_dir, deliveries, job)
    return warehouse.table(WEEKLY_FACT).read()


def stream_product_dim(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Return the product dimension after refreshing the products with newly streamed sales."""
    warehouse = restore_tables(spark, data_dir, [SALES_WEEKLY])
    refresh_product_dim(warehouse)
    _replay_staged_sales(warehouse, data_dir, deliveries, sales.accept_sales)
    refresh_product_dim(warehouse, touched_only=True)
    return warehouse.table(PRODUCT_DIM).read()


def stream_seller_totals(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Compute running weekly totals per seller from staged sales, using the first row per key."""
    warehouse = empty_warehouse(spark)
    job = partial(sales.accept_sales, followers=[sales.update_seller_totals])
    _replay_staged_sales(warehouse, data_dir, deliveries, job)
    return warehouse.table(SELLER_TOTALS).read()


def stream_current_listings(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Return each product's latest price, rank, stock status and sellers.

    Weeks may arrive out of order.
    """
    warehouse = empty_warehouse(spark)
    _replay_staged_sales(warehouse, data_dir, deliveries, sales.keep_current_listings)
    return warehouse.table(CURRENT_LISTINGS).read().drop("source_path", "line_no")


def _replay_staged_sales(
    warehouse: Warehouse,
    data_dir: str,
    deliveries: int,
    job: Callable[[Warehouse, DataFrame, str], object],
) -> None:
    spark = warehouse.spark
    input_dir = new_location(spark, "inbox")
    checkpoint_dir = new_location(spark, "progress")
    for _ in replay_deliveries(
        read_table(spark, data_dir, SALES_STAGED), input_dir, deliveries
    ):
        job(warehouse, staged_sales_stream(spark, input_dir), checkpoint_dir)
