"""Data quality checks on stored sales: completeness, timeliness, consistency and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.catalog import (
    BREADCRUMB,
    CLAMPED_PRICE,
    MEASURES,
    ROOT_KEY,
    SALES_LATEST,
    SALES_WEEKLY,
    TOTAL_TYPE,
)
from stallbook.functions.basics import descending, first_matching_label, matching_labels
from stallbook.functions.coercion import blank_value
from stallbook.functions.money import allocate_equally, safe_ratio, total
from stallbook.functions.tokens import first_token
from stallbook.operators.joins import lookup_join, filter_by_groups
from stallbook.operators.ranking import (
    first_row_per_key,
    cumulative_counts,
    exact_quantile,
)
from stallbook.plans.ledger import scan_ledger
from stallbook.plans.marts import seller_count, seller_keys


def missing_weeks(sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find the weeks in which a root category has no rows, within its marketplace's date range.

    `ledger_files` above 0 means that files were recorded for the week but their rows are missing.
    Weeks are keyed by the Monday on or before start_date, as the folders' week labels are unreliable.
    """
    monday = F.unix_date("start_date") - F.weekday("start_date")
    marketplace_window = Window.partitionBy("marketplace")
    missing_mondays = F.array_except(F.sequence("first", "last", F.lit(7)), "mondays")
    week_start = F.date_from_unix_date("monday")
    gaps = (
        sales.groupBy(*ROOT_KEY)
        .agg(F.collect_set(monday).alias("mondays"))
        .withColumn("first", F.min(F.array_min("mondays")).over(marketplace_window))
        .withColumn("last", F.max(F.array_max("mondays")).over(marketplace_window))
        .select(*ROOT_KEY, F.explode(missing_mondays).alias("monday"))
        .withColumn("year", F.extract(F.lit("yearofweek"), week_start))
        .withColumn("week_no", F.weekofyear(week_start))
    )
    ledger_counts = (
        scan_ledger(ledger, [SALES_WEEKLY])
        .filter(F.col("week").rlike(r"\A[0-9]{1,2}\z"))
        .groupBy(*ROOT_KEY, "year", F.col("week").try_cast("int").alias("week_no"))
        .count()
    )
    return gaps.join(ledger_counts, [*ROOT_KEY, "year", "week_no"], "left").select(
        *ROOT_KEY,
        week_start.alias("week_start"),
        F.zeroifnull("count").alias("ledger_files"),
    )


def load_delay(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the delay in days from each week's end date to its rows' load dates, with exact quantiles."""
    week_key = ["marketplace", "start_date"]
    load_day = F.to_date("created_datetime")
    delays = sales.select(
        *week_key,
        load_day.alias("load_day"),
        F.datediff(load_day, "end_date").alias("delay"),
    )
    late_rows = F.when(F.col("delay") > late_after_days, F.col("count")).otherwise(0)
    by_week = cumulative_counts(delays, week_key, "delay").groupBy(week_key)
    return by_week.agg(
        F.sum("count").alias("row_count"),
        F.sum(late_rows).alias("late_rows"),
        F.count_distinct("load_day").alias("load_days"),
        F.min("delay").alias("min_delay"),
        exact_quantile("delay", 50).alias("median_delay"),
        exact_quantile("delay", 95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def column_fill(sales: DataFrame) -> DataFrame:
    """Compute each column's fill rate per marketplace and week.

    Header validation cannot detect a column the vendor stopped populating, and lenient type coercion
    turns its empty fields into '' or 0. Those count as blank, so affected weeks have a low `fill_rate`.
    """

    def build_column_stats(name: str) -> Column:
        is_blank = F.col(name) == blank_value(SALES_WEEKLY.field(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.count_if(is_blank).alias("blank_rows"),
        )

    filled_rows = F.col("row_count") - F.col("null_rows") - F.col("blank_rows")
    return (
        sales.groupBy("marketplace", "start_date")
        .agg(F.array(*map(build_column_stats, SALES_WEEKLY.values)).alias("columns"))
        .select("marketplace", "start_date", F.inline("columns"))
        .withColumn("fill_rate", safe_ratio(filled_rows, "row_count"))
    )


def dropped_restatements(sales: DataFrame, staged: DataFrame) -> DataFrame:
    """Return staged corrections to stored rows, which first-write-wins loading would discard."""
    key = SALES_WEEKLY.key
    values = F.struct(*SALES_WEEKLY.values)
    stored = F.col("stored")
    change_flags = {
        name: ~F.equal_null(name, stored[name]) for name in SALES_WEEKLY.values
    }
    measure_deltas = (
        (F.col(name) - stored[name]).cast(TOTAL_TYPE).alias(f"{name}_change")
        for name in ("revenue", "sales")
    )
    changed_columns = F.array_join(matching_labels(change_flags), "|").alias(
        "changed_columns"
    )
    overlapping_sales = filter_by_groups(sales, staged, [*ROOT_KEY, "start_date"])
    return (
        lookup_join(staged, overlapping_sales.select(*key, values.alias("stored")), key)
        .filter(~F.equal_null(values, stored))
        .select("source_path", "line_no", *key, changed_columns, *measure_deltas)
        .distinct()
    )


def latest_against_weekly(sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Reconcile the products in each period of the snapshot feed against the weekly feed.

    The feeds are delivered separately, so they can diverge. `revenue_gap` is snapshot revenue minus
    weekly revenue. Weekly rows are deduplicated by keeping the greatest (year, week) label.
    """
    key = list(SALES_LATEST.key)
    values = F.struct(*SALES_LATEST.values)
    period_key = [name for name in key if name != "asin"]
    weekly = first_row_per_key(
        filter_by_groups(sales, latest, period_key), key, descending("year", "week")
    )
    joined = latest.select(*key, values.alias("latest")).join(
        weekly.select(*key, values.alias("weekly")), key, "full"
    )
    values_match = F.col("latest") == F.col("weekly")
    return joined.groupBy(period_key).agg(
        F.count_if(F.isnull("weekly")).alias("only_latest"),
        F.count_if(F.isnull("latest")).alias("only_weekly"),
        F.count_if(values_match).alias("equal_rows"),
        F.count_if(~values_match).alias("differing_rows"),
        total(F.zeroifnull("latest.revenue") - F.zeroifnull("weekly.revenue")).alias(
            "revenue_gap"
        ),
    )


def measure_consistency(sales: DataFrame) -> DataFrame:
    """Return one row per stored row and failed consistency check. Null comparisons are not flagged."""
    violations = {
        "revenue_split": F.col("revenue_1p") + F.col("revenue_3p") != F.col("revenue"),
        "sales_split": F.col("sales_1p") + F.col("sales_3p") != F.col("sales"),
        "negative_measure": F.least(*MEASURES) < 0,
        "bad_price": (F.col("price") <= 0) | (F.col("price") == CLAMPED_PRICE),
        "bad_rating": ~F.col("ratings").between(0, 5),
        "bad_period": F.datediff("end_date", "start_date") != 6,
        "wrong_root": first_token(BREADCRUMB)
        != F.col("root_category_id").cast("string"),
    }
    return sales.select(
        *SALES_WEEKLY.key, F.explode(matching_labels(violations)).alias("problem")
    )


def allocation_reconciliation(sales: DataFrame) -> DataFrame:
    """Break down revenue differences between the weekly fact and its source by root category and cause.

    Revenue is allocated equally across a source row's fact rows, so they need not be materialized.
    """
    revenue = F.col("revenue")
    allocated = F.col("allocated")
    num_sellers = F.col("sellers")
    causes = {
        "null_list": F.isnull("seller_id_mode"),
        "lost_token": num_sellers < F.col("divisor"),
        "rounding": allocated != revenue,
    }
    return (
        sales.filter(revenue.isNotNull())
        .withColumns({"divisor": seller_count(), "sellers": F.size(seller_keys())})
        .withColumn(
            "allocated",
            F.zeroifnull(allocate_equally(revenue, "divisor") * num_sellers),
        )
        .groupBy(
            *ROOT_KEY, first_matching_label(causes, otherwise="none").alias("cause")
        )
        .agg(
            F.count("*").alias("source_rows"),
            F.sum(num_sellers).alias("fact_rows"),
            total(revenue).alias("source_revenue"),
            total(allocated).alias("allocated_revenue"),
            total(revenue - allocated).alias("gap"),
        )
    )
