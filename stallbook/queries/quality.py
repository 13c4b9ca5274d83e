"""Data quality checks on the stored sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.catalog import LOAD_LEDGER, SALES_LATEST, SALES_STAGED, SALES_WEEKLY
from stallbook.reports import quality
from stallbook.sources.snapshot import read_table


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks with no rows for a root category, and the files the ledger lists for them."""
    sales = read_table(spark, data_dir, SALES_WEEKLY)
    return quality.missing_weeks(sales, read_table(spark, data_dir, LOAD_LEDGER))


def load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load latency and the number of late-arriving rows for each week."""
    return quality.load_delay(read_table(spark, data_dir, SALES_WEEKLY))


def column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly fill rates per sales column to detect columns the vendor has dropped."""
    return quality.column_fill(read_table(spark, data_dir, SALES_WEEKLY))


def dropped_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged corrections that first-write-wins loading would discard, and their changes."""
    sales = read_table(spark, data_dir, SALES_WEEKLY)
    return quality.dropped_restatements(
        sales, read_table(spark, data_dir, SALES_STAGED)
    )


def latest_against_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sales snapshot feed with the weekly feed."""
    sales = read_table(spark, data_dir, SALES_WEEKLY)
    return quality.latest_against_weekly(
        sales, read_table(spark, data_dir, SALES_LATEST)
    )


def measure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows with inconsistent values."""
    return quality.measure_consistency(read_table(spark, data_dir, SALES_WEEKLY))


def allocation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain revenue discrepancies between the weekly fact table and its source."""
    return quality.allocation_reconciliation(read_table(spark, data_dir, SALES_WEEKLY))
