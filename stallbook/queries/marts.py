"""Build, merge, backfill and preview the product dimension and the weekly fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog import (
    LOAD_LEDGER,
    PRODUCT_DIM,
    PRODUCT_KEY,
    SALES_STAGED,
    SALES_WEEKLY,
    WEEKLY_FACT,
    WEEKLY_FACT_LOG,
)
from stallbook.functions.money import sum_columns
from stallbook.operators.slices import SLICE_COUNT, hash_slice
from stallbook.plans import backfill, marts, rollback
from stallbook.reports import products
from stallbook.session import run_concurrently
from stallbook.sources.snapshot import empty_warehouse, read_table, restore_table

# Simulates a backfill interrupted halfway and resumed from its last completed slice.
RESUMED_BACKFILL_RUNS = (
    range(SLICE_COUNT // 2),
    range(SLICE_COUNT // 2 - 1, SLICE_COUNT),
)

# Default load date for the rollback dry run.
BAD_LOAD_DATE = date(2025, 3, 4)


def build_weekly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly fact table, allocating each product's measures equally among its sellers."""
    warehouse = empty_warehouse(spark)
    marts.upsert_weekly(warehouse, read_table(spark, data_dir, SALES_WEEKLY))
    return warehouse.table(WEEKLY_FACT).read()


def build_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per product and seller, with seven category levels."""
    warehouse = empty_warehouse(spark)
    marts.upsert_product(warehouse, read_table(spark, data_dir, SALES_WEEKLY))
    return warehouse.table(PRODUCT_DIM).read()


def chosen_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's representative sales row, for tracing dimension values to source."""
    return marts.select_representative_rows(read_table(spark, data_dir, SALES_WEEKLY))


def preview_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview product rows without writing them, with levels as strings and sellers as listed."""
    return marts.preview_products(read_table(spark, data_dir, SALES_WEEKLY))


def replay_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the dimension from all past runs, including stale rows a fresh build omits."""
    return marts.replay_product_dim(read_table(spark, data_dir, SALES_WEEKLY))


def enrich_weekly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fact rows with dimension attributes without dropping or double-counting revenue."""
    return products.enrich_weekly_fact(read_table(spark, data_dir, SALES_WEEKLY))


def append_weekly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate staged sales among their sellers and append them to an unkeyed table."""
    table = empty_warehouse(spark).table(WEEKLY_FACT_LOG)
    marts.append_weekly_fact_rows(table, read_table(spark, data_dir, SALES_STAGED))
    return table.read()


def upsert_weekly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly fact table after upserting staged sales as corrections."""
    warehouse = empty_warehouse(spark)
    marts.upsert_weekly(warehouse, read_table(spark, data_dir, SALES_WEEKLY))
    backfill.apply_corrections(warehouse, read_table(spark, data_dir, SALES_STAGED))
    return warehouse.table(WEEKLY_FACT).read()


def sliced_backfill(
    spark: SparkSession, data_dir: str, *, runs: Sequence[range] = RESUMED_BACKFILL_RUNS
) -> DataFrame:
    """Backfill the fact table in runs of product slices and return each ASIN's slice and totals."""
    warehouse = empty_warehouse(spark)
    sales = read_table(spark, data_dir, SALES_WEEKLY)
    for slices in runs:
        backfill.backfill_weekly_fact(warehouse, sales, slices)
    fact_by_asin = warehouse.table(WEEKLY_FACT).read().groupBy("asin")
    return fact_by_asin.agg(
        hash_slice("asin").alias("slice_no"),
        F.count("*").alias("fact_rows"),
        *sum_columns("sales"),
    )


def roll_back_load(
    spark: SparkSession, data_dir: str, *, day: date = BAD_LOAD_DATE
) -> DataFrame:
    """Roll back one day's weekly sales load and summarize deleted and remaining data by product."""
    warehouse = empty_warehouse(spark)
    sales = read_table(spark, data_dir, SALES_WEEKLY)
    run_concurrently(
        spark,
        *(
            partial(restore_table, warehouse, data_dir, spec)
            for spec in (SALES_WEEKLY, LOAD_LEDGER)
        ),
        partial(marts.upsert_weekly, warehouse, sales),
        partial(marts.upsert_product, warehouse, sales),
    )
    rollback.roll_back_load(warehouse, day)

    key, row_count = list(PRODUCT_KEY), F.count("*")
    remaining, fact, dimension = (
        warehouse.table(spec).read().groupBy(key)
        for spec in (SALES_WEEKLY, WEEKLY_FACT, PRODUCT_DIM)
    )
    sellers = F.array_join(F.sort_array(F.collect_list("seller_id")), "|")
    attribute_columns = ("name", "category_path", "created_datetime")
    dimension_summary = dimension.agg(
        row_count.alias("dimension_rows"),
        sellers.alias("dimension_sellers"),
        *(F.max(name).alias(name) for name in attribute_columns),
    )
    count_columns = ["remaining_rows", "fact_rows", "dimension_rows"]
    removed = (F.col("count") - F.col("remaining_rows")).alias("removed_rows")
    return (
        sales.groupBy(key)
        .count()
        .join(remaining.agg(row_count.alias("remaining_rows")), key, "left")
        .join(
            fact.agg(row_count.alias("fact_rows"), *sum_columns("revenue")), key, "left"
        )
        .join(dimension_summary, key, "left")
        .fillna(0, count_columns)
        .select(
            *key,
            removed,
            *count_columns,
            "revenue",
            "dimension_sellers",
            *attribute_columns,
        )
    )
