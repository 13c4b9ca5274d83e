"""Data profiles, fitted curves and predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog import PRODUCT_DIM, SALES_WEEKLY
from stallbook.models import demand, filing, forecast
from stallbook.plans.cleaning import unify_brands
from stallbook.plans.marts import upsert_product
from stallbook.reports import profiles
from stallbook.sources.snapshot import empty_warehouse, read_table


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and seller counts per root category and week, with totals."""
    return profiles.approx_distinct_counts(read_table(spark, data_dir, SALES_WEEKLY))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for each root category over its full history."""
    return profiles.approx_price_quantiles(read_table(spark, data_dir, SALES_WEEKLY))


def approx_frequent_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers that account for at least 0.2% of their marketplace's offers."""
    return profiles.frequent_sellers(read_table(spark, data_dir, SALES_WEEKLY))


def sales_rank_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a curve mapping sales rank to weekly units for each root category."""
    return demand.sales_rank_curve(read_table(spark, data_dir, SALES_WEEKLY))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate own-price elasticity of demand for each root category."""
    return demand.price_elasticity(read_table(spark, data_dir, SALES_WEEKLY))


def estimate_missing_sales(
    spark: SparkSession, data_dir: str, *, holdout_from: date = date(2025, 2, 3)
) -> DataFrame:
    """Estimate units from sales rank for rows with missing units and for the holdout weeks."""
    return demand.estimate_missing_sales(
        read_table(spark, data_dir, SALES_WEEKLY), holdout_from
    )


def forecast_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's units for the latest week from the preceding weeks."""
    return forecast.forecast_weekly_sales(read_table(spark, data_dir, SALES_WEEKLY))


def suggest_root_category(
    spark: SparkSession, data_dir: str, *, new_from: date = date(2025, 1, 6)
) -> DataFrame:
    """Predict the root category of each newly listed product from its title."""
    return filing.suggest_root_category(
        read_table(spark, data_dir, SALES_WEEKLY), new_from
    )


def unify_brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored dimension with normalized brands and each row's `original_brand`."""
    warehouse = empty_warehouse(spark)
    upsert_product(warehouse, read_table(spark, data_dir, SALES_WEEKLY))
    table = warehouse.table(PRODUCT_DIM)
    original_brands = table.read().select(
        *PRODUCT_DIM.key, F.col("brand").alias("original_brand")
    )
    unify_brands(warehouse)
    return table.read().join(original_brands, list(PRODUCT_DIM.key))
