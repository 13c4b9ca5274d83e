"""Reports on products, brands, channels and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.catalog import SALES_LATEST, SALES_WEEKLY
from stallbook.reports import market, prices, products
from stallbook.sources.snapshot import read_table


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each product across the accumulated sales snapshots."""
    return products.current_listings(read_table(spark, data_dir, SALES_LATEST))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per root category and week, with prior-week ranks."""
    return products.top_products(read_table(spark, data_dir, SALES_WEEKLY))


def product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's week-over-week changes and trailing four-week sales."""
    return products.product_trends(read_table(spark, data_dir, SALES_WEEKLY))


def product_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each product's attributes and sellers were unchanged."""
    return products.product_attribute_history(read_table(spark, data_dir, SALES_WEEKLY))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's periods of consecutive out-of-stock weeks."""
    return products.stockout_spells(read_table(spark, data_dir, SALES_WEEKLY))


def sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly sales estimates that exceed five times the product's median."""
    return products.sales_spikes(read_table(spark, data_dir, SALES_WEEKLY))


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly revenue and its share of the root category."""
    return market.brand_share(read_table(spark, data_dir, SALES_WEEKLY))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-party and third-party revenue, with subtotals."""
    return market.channel_mix(read_table(spark, data_dir, SALES_WEEKLY))


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly revenue by product launch quarter."""
    return market.launch_cohorts(read_table(spark, data_dir, SALES_WEEKLY))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split weekly revenue change per root category into price, volume and assortment effects."""
    return prices.revenue_bridge(read_table(spark, data_dir, SALES_WEEKLY))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly like-for-like price index for each root category."""
    return prices.price_index(read_table(spark, data_dir, SALES_WEEKLY))
