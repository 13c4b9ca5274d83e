"""Reports on sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.catalog import SALES_WEEKLY
from stallbook.plans.marts import build_weekly_fact
from stallbook.reports import sellers
from stallbook.sources.snapshot import read_table


def seller_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units sold by seller, marketplace and week."""
    return sellers.seller_weekly_revenue(_derive_weekly_fact(spark, data_dir))


def seller_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seller revenue by calendar month, prorating cross-month weeks by day."""
    return sellers.seller_monthly_revenue(_derive_weekly_fact(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue in each root category."""
    return sellers.top_sellers(_derive_weekly_fact(spark, data_dir))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration among sellers per root category and week."""
    return sellers.seller_concentration(_derive_weekly_fact(spark, data_dir))


def seller_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the featured sellers added and removed per product between consecutive reports."""
    return sellers.seller_changes(read_table(spark, data_dir, SALES_WEEKLY))


def seller_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each seller offered a product with how often they were featured."""
    return sellers.seller_offers(read_table(spark, data_dir, SALES_WEEKLY))


def seller_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sellers that compete on the same products."""
    return sellers.seller_overlap(read_table(spark, data_dir, SALES_WEEKLY))


def seller_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sellers linked by offering the same product in the same week."""
    return sellers.seller_networks(read_table(spark, data_dir, SALES_WEEKLY))


def _derive_weekly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive weekly fact rows. This needs no shuffle, so reports do not rely on a stored table."""
    return build_weekly_fact(read_table(spark, data_dir, SALES_WEEKLY))
