"""Forecast each product's units one week ahead."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.catalog import PRODUCT_KEY
from stallbook.reports.products import (
    value_at_day_offset,
    four_week_window,
    product_history_window,
    product_weeks,
)
from stallbook.scratch import checkpoint


def forecast_weekly_sales(
    sales: DataFrame, target_date: date | None = None
) -> DataFrame:
    """Forecast units for the week starting `target_date`, for products reported the week before.

    A single linear model is fitted across all products, using only weeks before the target. The
    target defaults to the latest week, so the forecast can be evaluated against `actual_sales`.
    """
    target_week = F.lit(target_date or sales.agg(F.max("start_date")).first()[0])
    log_units = F.col("units")
    nonzero_mean = F.avg(F.nullifzero("units"))
    weekly_sales = (
        product_weeks(sales).filter("sales >= 0").withColumn("units", F.log1p("sales"))
    )
    examples = checkpoint(
        weekly_sales.select(
            *PRODUCT_KEY,
            F.date_add("start_date", 7).alias("target_date"),
            F.col("sales").alias("previous_sales"),
            value_at_day_offset("sales", 7).alias("actual_sales"),
            log_units,
            F.zeroifnull(nonzero_mean.over(product_history_window())).alias("usual"),
            F.zeroifnull(nonzero_mean.over(four_week_window())).alias("recent"),
            F.max(log_units).over(product_history_window()).alias("peak"),
        )
    )
    train_df = examples.filter(
        (F.col("target_date") < target_week) & F.isnotnull("actual_sales")
    )
    features = _feature_columns()
    weights = fit_ridge(train_df, features, F.log1p("actual_sales") - log_units)
    predicted = log_units + sum(
        feature * weight for feature, weight in zip(features, weights)
    )
    forecast = F.expm1(F.least(F.greatest(predicted, F.lit(0)), F.col("peak") + 1))
    return examples.filter(F.col("target_date") == target_week).select(
        *PRODUCT_KEY,
        "target_date",
        "previous_sales",
        "actual_sales",
        forecast.alias("forecast_sales"),
    )


def fit_ridge(
    df: DataFrame, features: Sequence[Column], label: Column, penalty: float = 1.0
) -> list[float]:
    """Fit ridge regression: aggregate the normal equations in one pass and solve on the driver.

    The L2 penalty keeps the weights defined, and near 0, when there are few or no rows.
    """
    cross_products = (
        F.zeroifnull(F.sum(a * b)) for a in features for b in (*features, label)
    )
    sums = np.array(df.agg(*cross_products).first()).reshape(len(features), -1)
    return np.linalg.solve(
        sums[:, :-1] + penalty * np.eye(len(features)), sums[:, -1]
    ).tolist()


def _feature_columns() -> list[Column]:
    """Return the features used to predict next week's change in log units.

    They capture reversion to the historical and recent means, and recovery from a zero-sales week.
    """
    units = F.col("units")
    hist_avg = F.col("usual")
    recent_avg = F.col("recent")
    sold = (units > 0).cast("double")
    unsold = 1 - sold
    return [
        F.lit(1.0),
        sold * (hist_avg - units),
        sold * (recent_avg - units),
        unsold,
        unsold * hist_avg,
    ]
