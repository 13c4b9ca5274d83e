"""Reports on categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.catalog import CATEGORY_LATEST, CATEGORY_TREE, SALES_WEEKLY
from stallbook.reports import categories
from stallbook.sources.snapshot import read_table


def category_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly revenue and units by category at each of the dimension's seven levels."""
    return categories.category_level_rollup(read_table(spark, data_dir, SALES_WEEKLY))


def named_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product's category path to category names using the current tree."""
    sales = read_table(spark, data_dir, SALES_WEEKLY)
    return categories.named_category_paths(
        sales, read_table(spark, data_dir, CATEGORY_LATEST)
    )


def category_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue per leaf category with its point-in-time name and parent."""
    sales = read_table(spark, data_dir, SALES_WEEKLY)
    return categories.category_revenue_as_of(
        sales, read_table(spark, data_dir, CATEGORY_TREE)
    )


def category_tree_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive category snapshots."""
    return categories.category_tree_changes(read_table(spark, data_dir, CATEGORY_TREE))


def category_tree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies among a snapshot's parent links, levels, child counts and paths."""
    return categories.category_tree_check(read_table(spark, data_dir, CATEGORY_TREE))


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every category in the current tree with all its ancestors."""
    return categories.category_ancestors(read_table(spark, data_dir, CATEGORY_LATEST))


def category_subtree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue through the current category tree, to any depth."""
    sales = read_table(spark, data_dir, SALES_WEEKLY)
    return categories.category_subtree_revenue(
        sales, read_table(spark, data_dir, CATEGORY_LATEST)
    )
