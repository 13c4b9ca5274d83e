"""Demand models relating units sold to sales rank and price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.catalog import CLAMPED_PRICE, PRODUCT_KEY, ROOT_KEY, SALES_WEEKLY
from stallbook.scratch import save


def sales_rank_curve(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log units on log rank for each root category.

    Ranks are public and units are not, so the fit can estimate any listing's weekly units as
    `exp(intercept) * rank ** slope`.
    """
    regr_args = F.ln("sales"), F.ln("category_rank")
    by_root = sales.filter("category_rank > 0 AND sales > 0").groupBy(*ROOT_KEY)
    models = by_root.agg(
        F.count("*").alias("row_count"),
        F.regr_slope(*regr_args).alias("slope"),
        F.regr_intercept(*regr_args).alias("intercept"),
        F.when(_has_variance("sales"), F.regr_r2(*regr_args)).alias("r_squared"),
        _has_variance("category_rank").alias("is_determined"),
    )
    return models.filter("is_determined").drop("is_determined")


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate the within-product slope of log units on log price for each root category.

    Centering each product on its own means (product fixed effects) keeps differences between cheap
    and expensive products from biasing the slope.
    """
    regr_args = F.ln("sales"), F.ln("price")
    valid_sales = sales.filter("sales > 0 AND price > 0").filter(
        F.col("price") < CLAMPED_PRICE
    )
    product_stats = valid_sales.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("rows"),
        F.regr_sxy(*regr_args).alias("sxy"),
        F.regr_sxx(*regr_args).alias("sxx"),
        _has_variance("price").alias("was_repriced"),
    )
    by_root = product_stats.filter("was_repriced").groupBy(*ROOT_KEY)
    return by_root.agg(
        F.count("*").alias("product_count"),
        F.sum("rows").alias("row_count"),
        F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
    )


def estimate_missing_sales(
    sales: DataFrame, holdout_from: date, min_rows: int = 20
) -> DataFrame:
    """Estimate units for ranked rows with null sales, and for a holdout set from `holdout_from`.

    Log units are regressed on log rank using earlier rows, per root category and stock status.
    Groups with fewer than `min_rows` fall back to the marketplace model, then the stock status
    model. Estimates use none of the row's own measures and are capped at the training maximum.
    """
    log_units = F.log1p("sales")
    log_rank = F.ln("category_rank")
    is_holdout = F.col("start_date") >= holdout_from
    is_sold_out = F.col("is_available").eqNullSafe(0)
    ranked = sales.filter("category_rank > 0").withColumn("sold_out", is_sold_out)

    group_cols = ["sold_out", *ROOT_KEY]
    slope = F.zeroifnull(F.regr_slope(log_units, log_rank))
    model_params = F.struct(
        slope.alias("slope"),
        (F.avg(log_units) - slope * F.avg(log_rank)).alias("intercept"),
        F.max(log_units).alias("ceiling"),
    )
    models = save(
        ranked.filter((F.col("sales") >= 0) & ~is_holdout)
        .rollup(group_cols)
        .agg(
            model_params.alias("line"),
            F.count("*").alias("rows"),
            F.bit_count(F.grouping_id()).alias("rolled_up"),
        )
        .filter((F.col("rows") >= min_rows) | F.isnull("marketplace"))
    )

    to_score = ranked.filter(F.isnull("sales") | is_holdout)
    model_cols = [f"line_{level}" for level in range(len(group_cols))]
    for level, name in enumerate(model_cols):
        key = group_cols[: len(group_cols) - level]
        level_models = models.filter(F.col("rolled_up") == level)
        to_score = to_score.join(
            level_models.select(*key, F.col("line").alias(name)), key, "left"
        )
    model = F.coalesce(*model_cols)
    predicted = F.least(
        model["intercept"] + model["slope"] * log_rank, model["ceiling"]
    )
    estimate = F.expm1(F.greatest(predicted, F.lit(0)))
    return to_score.select(
        *SALES_WEEKLY.key, "sales", estimate.alias("estimated_sales")
    )


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)
