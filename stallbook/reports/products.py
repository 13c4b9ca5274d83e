"""Product-level time series reports.

Window functions run after `product_weeks` deduplicates to one row per product and week, so
partition size is bounded by the number of weeks, however many duplicates the input has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stallbook.catalog import (
    BREADCRUMB,
    PRODUCT_KEY,
    SALES_WEEKLY,
    TOTAL_TYPE,
    WEEKLY_FACT,
)
from stallbook.functions.basics import descending
from stallbook.functions.money import safe_ratio
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import (
    first_row_per_key,
    cumulative_counts,
    exact_quantile,
    top_n_per_key,
)
from stallbook.plans.marts import (
    build_weekly_fact,
    select_representative_rows,
    with_product_attributes,
    seller_keys,
)
from stallbook.reports.market import ROOT_WEEK_KEY
from stallbook.scratch import save

# Wide enough for the difference of any two bigint values.
_COUNT_CHANGE_TYPE = "decimal(20,0)"


def product_weeks(sales: DataFrame) -> DataFrame:
    """Deduplicate by product and start_date, preferring the longest period, then the greatest week label.

    Adds `day`, the start date in days since the epoch, for range frames on `product_history_window`.
    """
    order_by = descending("end_date", "year", "week")
    deduplicated = first_row_per_key(sales, [*PRODUCT_KEY, "start_date"], order_by)
    return deduplicated.withColumn("day", F.unix_date("start_date"))


def product_history_window() -> WindowSpec:
    """Return a window over `product_weeks` rows, partitioned by product and ordered by day."""
    return Window.partitionBy(*PRODUCT_KEY).orderBy("day")


def four_week_window() -> WindowSpec:
    """Return `product_history_window` limited to the current week and the three preceding weeks."""
    return product_history_window().rangeBetween(-21, Window.currentRow)


def value_at_day_offset(column: str, days: int) -> Column:
    """Return the product's value exactly `days` later (earlier if negative), or null if no row exists."""
    return F.max(column).over(product_history_window().rangeBetween(days, days))


def current_listings(latest: DataFrame) -> DataFrame:
    """Return each product's latest row; `is_current` flags those in the marketplace's latest snapshot."""
    latest_row = F.max_by(F.struct(*latest.columns), F.struct("end_date", "start_date"))
    listings = (
        latest.groupBy(*PRODUCT_KEY)
        .agg(latest_row.alias("newest"), F.count("*").alias("snapshot_count"))
        .select("newest.*", "snapshot_count")
    )
    max_end_dates = latest.groupBy("marketplace").agg(
        F.max("end_date").alias("last_end_date")
    )
    is_current = (F.col("end_date") == F.col("last_end_date")).alias("is_current")
    return lookup_join(listings, max_end_dates, ["marketplace"]).select(
        *listings.columns, is_current
    )


def enrich_weekly_fact(sales: DataFrame) -> DataFrame:
    """Enrich each fact row with product attributes and flag whether its seller is in the dimension.

    The dimension has one row per product and seller, so joining on product would fan out revenue
    and joining on seller would drop some. A lookup with one row per product avoids both.
    """
    attribute_cols = ["brand", "name", "category_path", "category_id1"]
    products = with_product_attributes(select_representative_rows(sales)).select(
        *PRODUCT_KEY, *attribute_cols, seller_keys().alias("sellers")
    )
    return lookup_join(build_weekly_fact(sales), products, PRODUCT_KEY, "left").select(
        *WEEKLY_FACT.key,
        "price",
        "revenue",
        "sales",
        *attribute_cols,
        F.array_contains("sellers", F.col("seller_id")).alias("seller_in_dimension"),
    )


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue per root category and week, with their previous-week rank.

    To avoid a full sort of each week, the previous rank is computed by counting the products ranked
    at or above the top product in that week. Each product is compared with at most `n` top products.
    """
    product_week_key = [*ROOT_WEEK_KEY, "asin"]
    sort_key = F.struct(-F.col("revenue"), "asin")
    candidates = product_weeks(sales).filter("revenue IS NOT NULL")
    candidates = save(candidates.select(*product_week_key, "name", "revenue", "sales"))
    top_ranked = top_n_per_key(
        candidates, ROOT_WEEK_KEY, [F.desc("revenue"), "asin"], n
    )
    top_ranked = save(
        top_ranked.select(*ROOT_WEEK_KEY, "place", "asin", "name", "revenue", "sales")
    )

    prev_week_lookup = top_ranked.withColumn("start_date", F.date_sub("start_date", 7))
    prev_sort_keys = save(
        lookup_join(candidates, prev_week_lookup, product_week_key, "left_semi")
        .groupBy(ROOT_WEEK_KEY)
        .agg(F.collect_list(sort_key).alias("leaders"))
    )
    prev_ranks = (
        lookup_join(candidates, prev_sort_keys, ROOT_WEEK_KEY)
        .select(
            *ROOT_WEEK_KEY,
            sort_key.alias("rival"),
            F.explode("leaders").alias("leader"),
        )
        .filter("rival <= leader")
        .groupBy(*ROOT_WEEK_KEY, "leader.asin")
        .agg(F.count("*").cast("int").alias("previous_place"))
        .withColumn("start_date", F.date_add("start_date", 7))
    )
    return top_ranked.join(prev_ranks, product_week_key, "left").select(
        *top_ranked.columns, "previous_place"
    )


def product_trends(sales: DataFrame) -> DataFrame:
    """Compute each product's week-over-week changes and trailing four-week sales.

    If the previous week is missing, the changes are null rather than based on an older row.
    `trailing_weeks` is the number of weeks included in the trailing sum.
    """

    def compute_weekly_change(column: str, result_type: str) -> Column:
        return (F.col(column).cast(result_type) - value_at_day_offset(column, -7)).cast(
            result_type
        )

    return product_weeks(sales).select(
        *PRODUCT_KEY,
        "start_date",
        "sales",
        "price",
        "category_rank",
        compute_weekly_change("sales", TOTAL_TYPE).alias("sales_change"),
        compute_weekly_change("price", TOTAL_TYPE).alias("price_change"),
        compute_weekly_change("category_rank", _COUNT_CHANGE_TYPE).alias("rank_change"),
        compute_weekly_change("review_count", _COUNT_CHANGE_TYPE).alias(
            "review_change"
        ),
        F.sum("sales")
        .over(four_week_window())
        .cast(TOTAL_TYPE)
        .alias("trailing_sales"),
        F.count("sales").over(four_week_window()).alias("trailing_weeks"),
    )


def product_attribute_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per version of a product's attributes and sellers.

    `valid_to` is the next version's `valid_from`, or null for the current version. Missing weeks do
    not close a version; reverting to earlier values starts a new one.
    """
    product_window = product_history_window()
    tracked_attributes = F.struct(
        "brand", "name", "image_url", BREADCRUMB, "seller_id_mode"
    )
    version_starts = (
        product_weeks(sales)
        .select(*PRODUCT_KEY, "day", "start_date", tracked_attributes.alias("state"))
        .select(
            "*",
            F.equal_null("state", F.lag("state").over(product_window)).alias(
                "is_unchanged"
            ),
            F.row_number().over(product_window).alias("week_no"),
            F.count("*").over(Window.partitionBy(*PRODUCT_KEY)).alias("weeks"),
        )
        .filter("NOT is_unchanged")
    )
    next_version_week_no = F.coalesce(
        F.lead("week_no").over(product_window), F.col("weeks") + 1
    )
    return version_starts.select(
        *PRODUCT_KEY,
        F.row_number().over(product_window).alias("version_no"),
        F.col("start_date").alias("valid_from"),
        F.lead("start_date").over(product_window).alias("valid_to"),
        (next_version_week_no - F.col("week_no")).alias("week_count"),
        "state.*",
    )


def stockout_spells(sales: DataFrame) -> DataFrame:
    """Find each product's runs of consecutive out-of-stock weeks. A missing week ends a run.

    `sales_before` is the units sold in the week before the stockout, a proxy for lost sales.
    `restocked` is true only if the week after the stockout was reported as in stock.
    """
    product_window = product_history_window()
    was_out_of_stock = F.lag("is_available").over(product_window) == 0
    is_continuation = was_out_of_stock & (
        F.lag("day").over(product_window) == F.col("day") - 7
    )
    return (
        product_weeks(sales)
        .select(
            "*",
            F.when(is_continuation, False).otherwise(True).alias("opens"),
            value_at_day_offset("sales", -7).alias("sales_before"),
            (F.zeroifnull(value_at_day_offset("is_available", 7)) != 0).alias(
                "restocked"
            ),
        )
        .filter("is_available = 0")
        .withColumn("spell", F.count_if("opens").over(product_window))
        .groupBy(*PRODUCT_KEY, "spell")
        .agg(
            F.min("start_date").alias("first_start_date"),
            F.max("start_date").alias("last_start_date"),
            F.count("*").alias("week_count"),
            F.min_by("sales_before", "day").alias("sales_before"),
            F.max_by("restocked", "day").alias("restocked"),
        )
        .drop("spell")
    )


def sales_spikes(sales: DataFrame, factor: int = 5, min_rows: int = 8) -> DataFrame:
    """Return rows whose unit sales exceed `factor` times the exact median of the product's positive sales.

    These outliers may be vendor estimation errors rather than real demand. Products with fewer than
    `min_rows` rows of positive sales have no reliable baseline and are skipped.
    """
    positive_sales = sales.filter("sales > 0")
    threshold = F.col("median_sales") * factor
    products_with_spikes = (
        cumulative_counts(
            positive_sales.select(*PRODUCT_KEY, "sales"), PRODUCT_KEY, "sales"
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            exact_quantile("sales", 50).alias("median_sales"),
            F.sum("count").alias("row_count"),
            F.max("sales").alias("peak"),
        )
        .filter((F.col("row_count") >= min_rows) & (F.col("peak") > threshold))
    )
    spike_ratio = safe_ratio("sales", "median_sales").alias("spike_ratio")
    return (
        lookup_join(positive_sales, products_with_spikes, PRODUCT_KEY)
        .filter(F.col("sales") > threshold)
        .select(*SALES_WEEKLY.key, "sales", "median_sales", "row_count", spike_ratio)
    )
