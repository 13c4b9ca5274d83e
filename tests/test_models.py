"""Validate approximations against exact results and evaluate models on held-out data."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallbook.catalog import MEASURES, PRODUCT_DIM, PRODUCT_KEY, SALES_WEEKLY
from stallbook.models.brands import build_brand_mapping
from stallbook.models.demand import estimate_missing_sales
from stallbook.models.filing import suggest_root_category
from stallbook.models.forecast import forecast_weekly_sales
from stallbook.plans.marts import build_product_dim
from stallbook.queries import estimates
from stallbook.sources.snapshot import read_table
from tests.support import MONDAY, make_df, run_sql, make_sale, values

HOLDOUT_START = date(2025, 2, 3)


@pytest.fixture(params=["sample_snapshot", "awkward_snapshot"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def rms_log_error(pairs):
    logs = np.log1p(np.array(pairs, dtype=float))
    return np.sqrt(np.mean((logs[:, 0] - logs[:, 1]) ** 2))


def test_distinct_counts_are_within_five_percent(spark, snapshot):
    rows_by_group = {}
    for row in read_table(spark, snapshot, SALES_WEEKLY).collect():
        root_key = (row.marketplace, row.root_category_id)
        group_keys = [
            ("root_week", *root_key, row.start_date),
            ("root", *root_key, None),
        ]
        for group_key in [*group_keys, ("marketplace", row.marketplace, None, None)]:
            rows_by_group.setdefault(group_key, []).append(row)
    actual = estimates.approx_distinct_counts(spark, snapshot).collect()
    assert len(actual) == len(rows_by_group)
    for *group_key, row_count, product_count, seller_count in actual:
        rows = rows_by_group[tuple(group_key)]
        seller_ids = {
            seller for row in rows for seller in (row.seller_ids or "").split("|")
        } - {""}
        assert row_count == len(rows)
        assert product_count == pytest.approx(len({row.asin for row in rows}), rel=0.05)
        assert seller_count == pytest.approx(len(seller_ids), rel=0.05)


def test_price_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, snapshot
):
    prices_by_root = {}
    for row in read_table(spark, snapshot, SALES_WEEKLY).filter("price > 0").collect():
        prices_by_root.setdefault((row.marketplace, row.root_category_id), []).append(
            row.price
        )
    actual = estimates.approx_price_quantiles(spark, snapshot).collect()
    assert len(actual) == len(prices_by_root)
    for marketplace, root_id, count, min_price, *quantiles, max_price in actual:
        prices = prices_by_root[marketplace, root_id]
        assert (count, min_price, max_price) == (len(prices), min(prices), max(prices))
        for probability, quantile in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            assert quantile in prices
            assert (
                sum(price < quantile for price in prices)
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(price <= quantile for price in prices)
                >= (probability - 0.01) * count - 1
            )


def test_predictions_are_finite_and_non_negative(spark, snapshot):
    estimated = values(
        estimates.estimate_missing_sales(spark, snapshot), "estimated_sales"
    )
    forecast = values(
        estimates.forecast_weekly_sales(spark, snapshot), "forecast_sales"
    )
    predicate = (
        f"category_rank > 0 AND (sales IS NULL OR start_date >= DATE '{HOLDOUT_START}')"
    )
    assert (
        len(estimated)
        == read_table(spark, snapshot, SALES_WEEKLY).filter(predicate).count()
    )
    assert forecast and all(0 <= units < math.inf for units in estimated + forecast)


def test_estimates_outperform_training_mean_on_holdout_weeks(spark, sample_snapshot):
    sales_df = read_table(spark, sample_snapshot, SALES_WEEKLY)
    train_df = sales_df.filter(
        f"category_rank > 0 AND sales >= 0 AND start_date < DATE '{HOLDOUT_START}'"
    )
    (baseline,) = values(train_df, "expm1(avg(log1p(sales)))")
    scored_df = estimate_missing_sales(sales_df, HOLDOUT_START).filter("sales >= 0")
    pairs = values(scored_df, "sales", "estimated_sales")
    assert rms_log_error(pairs) < 0.4 * rms_log_error(
        [(actual, baseline) for actual, _ in pairs]
    )


def test_holdout_measures_do_not_leak_into_estimates(spark, small_snapshot):
    sales_df = read_table(spark, small_snapshot, SALES_WEEKLY)
    is_holdout = F.col("start_date") >= HOLDOUT_START
    overrides = {
        name: F.when(is_holdout, 12345).otherwise(F.col(name)) for name in MEASURES
    }
    original, perturbed = (
        [row[-1] for row in values(estimate_missing_sales(df, HOLDOUT_START))]
        for df in (sales_df, sales_df.withColumns(overrides))
    )
    assert original == pytest.approx(perturbed)


def test_estimates_are_zero_without_training_data(spark):
    sales_df = make_df(spark, [make_sale(category_rank=5, sales=9)])
    assert values(estimate_missing_sales(sales_df, MONDAY), "estimated_sales") == [0]


def test_forecast_outperforms_naive_baseline_without_target_leakage(
    spark, sample_snapshot
):
    sales_df = read_table(spark, sample_snapshot, SALES_WEEKLY)
    forecast_df = forecast_weekly_sales(sales_df)
    scored_df = forecast_df.filter("actual_sales IS NOT NULL")
    naive_error = rms_log_error(values(scored_df, "actual_sales", "previous_sales"))
    assert (
        rms_log_error(values(scored_df, "actual_sales", "forecast_sales"))
        < 0.95 * naive_error
    )

    target_date = forecast_df.first().target_date
    backtest_df = forecast_weekly_sales(
        sales_df.filter(f"start_date < DATE '{target_date}'"), target_date
    )
    expected = [row[-1] for row in values(forecast_df)]
    assert [row[-1] for row in values(backtest_df)] == pytest.approx(expected)


def test_forecast_falls_back_to_previous_week_without_history(spark):
    sales_df = make_df(
        spark,
        [
            make_sale(sales=9),
            make_sale(weeks_later=1, sales=-1),
            make_sale("B", sales=None),
        ],
    )
    actual = values(
        forecast_weekly_sales(sales_df), "asin", "actual_sales", "forecast_sales"
    )
    assert actual == [("A", None, pytest.approx(9))]


def test_category_suggestions_outperform_majority_class_baseline(
    spark, sample_snapshot
):
    roots = run_sql(
        sample_snapshot,
        """SELECT marketplace, mode(root_category_id) AS root FROM (
               SELECT marketplace, root_category_id, asin FROM sales_weekly GROUP BY ALL
               HAVING min(start_date) < DATE '2025-01-06'
           ) GROUP BY ALL""",
    )
    majority_roots = {row["marketplace"]: row["root"] for row in roots.to_pylist()}
    predictions = estimates.suggest_root_category(spark, sample_snapshot).collect()
    accuracy = np.mean(
        [row.suggested_root_id == row.root_category_id for row in predictions]
    )
    baseline = np.mean(
        [majority_roots[row.marketplace] == row.root_category_id for row in predictions]
    )
    assert len(predictions) >= 50 and accuracy > baseline + 0.35


def test_category_suggestions_use_first_title_and_fall_back_to_majority_class(spark):
    rows = [
        make_sale("old 1", name="Steel kettle", root_category_id=1),
        make_sale("old 2", name="Glass teapot", root_category_id=1),
        make_sale("old 3", name="電動ドリル", root_category_id=2),
        make_sale("drill", 1, name=""),
        make_sale("drill", 2, name="新型電動ドリル"),
        make_sale("drill", 3, name="Steel kettle"),
        make_sale("unknown words", 1, name="!!!"),
        make_sale("untitled", 1),
        make_sale("untrained", 1, name="Steel kettle", marketplace="de"),
    ]
    result_df = suggest_root_category(make_df(spark, rows), new_from=date(2025, 1, 13))
    assert values(result_df, "asin", "suggested_root_id") == [
        ("drill", 2),
        ("unknown words", 1),
    ]


def test_brand_mapping_merges_variants_and_keeps_similar_brands_distinct(spark):
    # Brands and their misspellings are made up for this test.
    cases = [
        ("Norvik", "Norvik kettle", 8, "Norvik"),
        (" NORVIK", "kettle", 1, "Norvik"),
        ("Norvik®", None, 1, "Norvik"),
        ("Norvik Co., Ltd.", "kettle", 1, "Norvik"),
        ("Norvi", "Norvik kettle", 3, "Norvik"),
        ("Novrik", "kettle", 1, "Norvik"),
        ("Norvick", "kettle", 1, "Norvik"),
        ("Narvik", "A Narvik kettle", 1, "Narvik"),
        ("Norvin", "kettle", 5, "Norvin"),
        ("Store", "kettle", 1, "Store"),
    ]
    rows = [
        make_sale(f"{brand} {i}", brand=brand, name=title)
        for brand, title, product_count, _ in [
            *cases,
            ("", "x", 1, None),
            (None, "x", 1, None),
        ]
        for i in range(product_count)
    ]
    actual = dict(values(build_brand_mapping(make_df(spark, rows))))
    assert actual == {brand: canonical for brand, *_, canonical in cases}


def test_cleaning_changes_only_brand_and_status(spark, snapshot):
    cleaned_df = estimates.unify_brand_spellings(spark, snapshot)
    original_df = build_product_dim(read_table(spark, snapshot, SALES_WEEKLY))
    other_columns = [
        name for name in PRODUCT_DIM.columns if name not in ("brand", "data_type")
    ]
    assert values(cleaned_df, *other_columns, "original_brand") == values(
        original_df, *other_columns, "brand"
    )
    assert set(values(cleaned_df, "data_type")) == {1}
    assert len(set(values(cleaned_df, "brand"))) < len(
        set(values(original_df, "brand"))
    )
    product_keys = set(values(cleaned_df, *PRODUCT_KEY))
    assert len(set(values(cleaned_df, *PRODUCT_KEY, "brand"))) == len(product_keys)
