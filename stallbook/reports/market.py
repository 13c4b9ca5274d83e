"""Revenue breakdowns by brand, channel and launch cohort.

Sales are pre-aggregated per product and week before any join. This limits skew: the number of
rows per join key is bounded by the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.catalog import PRODUCT_KEY, ROOT_KEY
from stallbook.functions.basics import first_matching_label
from stallbook.functions.money import safe_ratio, sum_columns
from stallbook.operators.joins import lookup_join
from stallbook.plans.marts import REPRESENTATIVE_ROW_ORDER
from stallbook.scratch import save

ROOT_WEEK_KEY = [*ROOT_KEY, "start_date"]


def grain() -> Column:
    """Return an aggregate expression labeling the subtotal level for grouping sets of `ROOT_WEEK_KEY`."""
    has_root = F.grouping("root_category_id") == 0
    has_week = F.grouping("start_date") == 0
    levels = {"root_week": has_root & has_week, "root": has_root, "week": has_week}
    return first_matching_label(levels, otherwise="marketplace").alias("grain")


def product_week_totals(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute unallocated revenue and unit totals, plus any `extra_aggs`, per product and start_date."""
    return sales.groupBy(*PRODUCT_KEY, "start_date").agg(
        *sum_columns("revenue", "sales"), *extra_aggs
    )


def brand_share(sales: DataFrame) -> DataFrame:
    """Compute each brand's weekly revenue and share of its root category.

    Brand spellings vary from week to week, so all of a product's weeks use the brand from its
    representative row, as in the product dimension. Unknown brands are reported as ''.
    """
    weekly_candidate = F.max(F.struct(*REPRESENTATIVE_ROW_ORDER, "brand")).alias(
        "greatest"
    )
    representative_row = F.max("greatest").over(Window.partitionBy(*PRODUCT_KEY))
    brand_totals = save(
        product_week_totals(sales, weekly_candidate)
        .withColumn("brand", F.coalesce(representative_row["brand"], F.lit("")))
        .groupBy(*ROOT_WEEK_KEY, "brand")
        .agg(F.count("*").alias("product_count"), *sum_columns("revenue", "sales"))
    )
    market_totals = brand_totals.groupBy(ROOT_WEEK_KEY).agg(
        F.sum("revenue").alias("market_revenue")
    )
    return lookup_join(brand_totals, market_totals, ROOT_WEEK_KEY, "left").select(
        *brand_totals.columns,
        safe_ratio("revenue", "market_revenue").alias("revenue_share"),
    )


def channel_mix(sales: DataFrame) -> DataFrame:
    """Compare first-party (1P) and third-party (3P) revenue by root category and week.

    Subtotals are rolled up from the finest grain, so the sales rows are aggregated only once.
    """
    revenue_sums = sum_columns("revenue", "revenue_1p", "revenue_3p")
    weekly_totals = sales.groupBy(ROOT_WEEK_KEY).agg(
        F.count("*").alias("row_count"), *revenue_sums
    )
    grouping_sets = [
        ROOT_WEEK_KEY,
        list(ROOT_KEY),
        ["marketplace", "start_date"],
        ["marketplace"],
    ]
    revenue_1p = F.zeroifnull("revenue_1p")
    revenue_3p = F.zeroifnull("revenue_3p")
    return (
        weekly_totals.groupingSets(grouping_sets, *ROOT_WEEK_KEY)
        .agg(grain(), F.sum("row_count").alias("row_count"), *revenue_sums)
        .select(
            "grain",
            *weekly_totals.columns,
            safe_ratio(revenue_1p, revenue_1p + revenue_3p).alias("share_1p"),
        )
    )


def launch_cohorts(sales: DataFrame) -> DataFrame:
    """Compute weekly revenue by product launch quarter, which is null if the launch date is unknown.

    A product's launch date is its earliest `first_date_available`. `product_count` counts the
    cohort's products in that week, and `cohort_size` its distinct products across all weeks.
    """
    product_window = Window.partitionBy(*PRODUCT_KEY)
    cohort_key = ["marketplace", "launch_quarter"]
    product_totals = product_week_totals(
        sales, F.min("first_date_available").alias("launch")
    ).select(
        "*",
        F.trunc(F.min("launch").over(product_window).cast("date"), "quarter").alias(
            "launch_quarter"
        ),
        (F.col("start_date") == F.min("start_date").over(product_window)).alias(
            "is_debut"
        ),
    )
    cohort_totals = product_totals.groupBy(*cohort_key, "start_date").agg(
        F.count("*").alias("product_count"),
        F.count_if("is_debut").alias("debuts"),
        *sum_columns("revenue", "sales"),
    )
    cohort_size = (
        F.sum("debuts").over(Window.partitionBy(cohort_key)).alias("cohort_size")
    )
    return cohort_totals.select(
        *cohort_key, "start_date", "product_count", cohort_size, "revenue", "sales"
    )
