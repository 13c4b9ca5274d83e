"""Week-over-week price and revenue changes per root category, from product-level comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.catalog import CLAMPED_PRICE, ROOT_KEY, TOTAL_TYPE
from stallbook.reports.market import ROOT_WEEK_KEY
from stallbook.reports.products import (
    value_at_day_offset,
    product_history_window,
    product_weeks,
)

_EFFECT_TYPE = "decimal(38,4)"


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose the week-over-week revenue change into five effects that sum to it exactly.

    The effects are product entry, product exit, price, volume and a residual. Price and volume cover
    products with valid prices and non-null units in both weeks. A week is omitted if the previous
    week has no data.
    """
    price, units, revenue = map(F.col, ("price", "sales", "revenue"))
    prev_price = F.col("price_before")
    prev_units = F.col("sales_before")
    is_comparable = (
        _is_valid_price(price)
        & _is_valid_price(prev_price)
        & F.isnotnull(units + prev_units)
    )
    price_impact = (price - prev_price) * units
    volume_impact = (units - prev_units) * prev_price
    prev_week_cols = {
        f"{name}_before": value_at_day_offset(name, -7)
        for name in ("price", "sales", "revenue")
    }

    def sum_or_zero(amount: Column, result_type: str) -> Column:
        return F.zeroifnull(F.sum(amount)).cast(result_type)

    weekly_totals = (
        product_weeks(sales)
        .filter(F.isnotnull(revenue))
        .withColumns(prev_week_cols)
        .groupBy(*ROOT_WEEK_KEY, "day")
        .agg(
            sum_or_zero(revenue, TOTAL_TYPE).alias("revenue"),
            sum_or_zero(F.col("revenue_before"), TOTAL_TYPE).alias("stayers_before"),
            sum_or_zero(F.when(F.isnull("revenue_before"), revenue), TOTAL_TYPE).alias(
                "entered"
            ),
            sum_or_zero(F.when(is_comparable, price_impact), _EFFECT_TYPE).alias(
                "dearer"
            ),
            sum_or_zero(F.when(is_comparable, volume_impact), _EFFECT_TYPE).alias(
                "more"
            ),
        )
    )
    prev_week_window = Window.partitionBy(*ROOT_KEY).orderBy("day").rangeBetween(-7, -7)
    prev_retained, entry_effect, price_effect, volume_effect = map(
        F.col, ("stayers_before", "entered", "dearer", "more")
    )
    return (
        weekly_totals.withColumn(
            "previous_revenue", F.max(revenue).over(prev_week_window)
        )
        .filter("previous_revenue IS NOT NULL")
        .select(
            *ROOT_WEEK_KEY,
            "previous_revenue",
            revenue,
            entry_effect.alias("entry_effect"),
            (prev_retained - F.col("previous_revenue"))
            .cast(TOTAL_TYPE)
            .alias("exit_effect"),
            price_effect.alias("price_effect"),
            volume_effect.alias("volume_effect"),
            (revenue - entry_effect - prev_retained - price_effect - volume_effect)
            .cast(_EFFECT_TYPE)
            .alias("other_effect"),
        )
    )


def price_index(sales: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index (base 100) per root category.

    Each week is compared with the root category's previous week with prices, regardless of gaps,
    using the geometric mean of the price ratios of products priced in both. If no products match,
    the index is carried forward.
    """
    product_window = product_history_window()
    root_window = Window.partitionBy(*ROOT_KEY).orderBy("day")
    log_price = F.ln("price")
    is_matched = F.col("last_seen") == F.col("previous_start_date")
    preceding_window = root_window.rangeBetween(Window.unboundedPreceding, -1)
    mean_log_change = F.try_divide("rise", "matched_products")
    return (
        product_weeks(sales)
        .filter(_is_valid_price(F.col("price")))
        .withColumn("last_seen", F.lag("start_date").over(product_window))
        .withColumn("rise", log_price - F.lag(log_price).over(product_window))
        .groupBy(*ROOT_WEEK_KEY, "day", "last_seen")
        .agg(F.count("*").alias("products"), F.sum("rise").alias("rise"))
        .withColumn("previous_start_date", F.max("start_date").over(preceding_window))
        .groupBy(*ROOT_WEEK_KEY, "day", "previous_start_date")
        .agg(
            F.zeroifnull(F.sum(F.when(is_matched, F.col("products")))).alias(
                "matched_products"
            ),
            F.sum(F.when(is_matched, F.col("rise"))).alias("rise"),
        )
        .select(
            *ROOT_WEEK_KEY,
            "previous_start_date",
            "matched_products",
            F.exp(mean_log_change).alias("price_ratio"),
            (100 * F.exp(F.sum(F.zeroifnull(mean_log_change)).over(root_window))).alias(
                "price_index"
            ),
        )
    )


def _is_valid_price(price: Column) -> Column:
    return (price > 0) & (price < CLAMPED_PRICE)
