"""Seller reports: revenue, market concentration and relationships between sellers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.catalog import MEASURE_TYPE, MEASURES, PRODUCT_KEY, ROOT_KEY
from stallbook.functions.money import safe_ratio, total, sum_columns
from stallbook.functions.tokens import named_tokens
from stallbook.operators.graphs import connected_components
from stallbook.operators.joins import lookup_join
from stallbook.operators.overlap import count_shared_items
from stallbook.operators.ranking import running_total, top_n_per_key
from stallbook.reports.market import ROOT_WEEK_KEY
from stallbook.reports.products import product_history_window, product_weeks
from stallbook.scratch import checkpoint

_CENT = Decimal("0.01")


def seller_weekly_revenue(fact_df: DataFrame) -> DataFrame:
    """Aggregate sales by marketplace, seller and week. An empty `seller_id` means unknown."""
    grouped = fact_df.groupBy("marketplace", "seller_id", "start_date")
    return grouped.agg(
        F.count_distinct("asin").alias("product_count"), *sum_columns(*MEASURES)
    )


def seller_monthly_revenue(fact_df: DataFrame) -> DataFrame:
    """Aggregate seller revenue by calendar month, prorating rows that span months by day count.

    The rounding remainder is allocated to the last month, so the total stays exact.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    revenue = F.col("revenue")
    first_month = F.trunc(start, "month")
    month_offset = F.col("step")
    last_offset = F.col("last_step")

    def prorate_revenue(offset: Column) -> Column:
        period_start = F.greatest(start, F.add_months(first_month, offset))
        days = F.datediff(F.add_months(first_month, offset + 1), period_start).cast(
            "decimal(2,0)"
        )
        return (revenue * days / (F.datediff(end, start) + 1)).cast(MEASURE_TYPE)

    def subtract_prorated(remainder: Column, offset: Column) -> Column:
        return (remainder - prorate_revenue(offset)).cast(MEASURE_TYPE)

    monthly_revenue = (
        F.when(last_offset == 0, revenue)
        .when(month_offset < last_offset, prorate_revenue(month_offset))
        .otherwise(
            F.aggregate(
                F.sequence(F.lit(0), last_offset - 1), revenue, subtract_prorated
            )
        )
    )
    return (
        fact_df.filter(revenue.isNotNull() & (end >= start))
        .withColumn(
            "last_step",
            12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), last_offset)))
        .groupBy(
            "marketplace",
            "seller_id",
            F.add_months(first_month, month_offset).alias("month_start"),
        )
        .agg(total(monthly_revenue).alias("revenue"), F.count("*").alias("fact_rows"))
    )


def top_sellers(fact_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N known sellers by revenue per root category, with their revenue share."""
    known_df = fact_df.filter("revenue IS NOT NULL AND seller_id != ''")
    seller_totals_df = known_df.groupBy(*ROOT_KEY, "seller_id").agg(
        *sum_columns("revenue"), F.count_distinct("asin").alias("product_count")
    )
    root_totals_df = known_df.groupBy(*ROOT_KEY).agg(
        F.sum("revenue").alias("root_revenue")
    )
    top_sellers_df = top_n_per_key(
        seller_totals_df, ROOT_KEY, [F.desc("revenue"), "seller_id"], top_n
    )
    return top_sellers_df.join(root_totals_df, list(ROOT_KEY)).select(
        *ROOT_KEY,
        "place",
        "seller_id",
        "revenue",
        "product_count",
        safe_ratio("revenue", "root_revenue").alias("revenue_share"),
    )


def seller_concentration(fact_df: DataFrame) -> DataFrame:
    """Compute weekly concentration per root category across known sellers with positive revenue.

    `hhi` is the Herfindahl-Hirschman index, and `sellers_for_half` is the minimum number of sellers
    that account for 50% of revenue. Sellers with equal revenue are grouped into tiers, and each
    tier contributes only as many sellers as are still needed to reach 50%.
    """
    revenue = F.col("earned")
    seller_count = F.col("sellers")
    preceding_revenue = F.col("weight_before")
    tiers_df = (
        fact_df.filter("seller_id != ''")
        .groupBy(*ROOT_WEEK_KEY, "seller_id")
        .agg(F.sum("revenue").alias("earned"))
        .filter(revenue > 0)
        .groupBy(*ROOT_WEEK_KEY, revenue)
        .agg(F.count("*").alias("sellers"), F.sum(revenue).alias("together"))
    )
    log_bucket = -F.floor(2 * F.log2(revenue))
    ranked_df = running_total(
        tiers_df, ROOT_WEEK_KEY, [revenue.desc()], F.col("together"), bucket=log_bucket
    )
    # Double by addition to preserve decimal scale; dividing or multiplying would round off cents.
    doubled_shortfall = F.col("group_weight") - preceding_revenue - preceding_revenue
    ceil_quotient = (
        F.call_function("div", doubled_shortfall - _CENT, revenue + revenue) + 1
    )
    sellers_needed = F.when(
        doubled_shortfall > 0, F.least(seller_count, ceil_quotient)
    ).otherwise(0)
    share = safe_ratio(revenue, "group_weight")
    return ranked_df.groupBy(ROOT_WEEK_KEY).agg(
        F.sum(seller_count).alias("seller_count"),
        total("together").alias("revenue"),
        F.max(share).alias("top_share"),
        F.sum(seller_count * share * share).alias("hhi"),
        F.sum(sellers_needed).alias("sellers_for_half"),
    )


def seller_changes(sales_df: DataFrame) -> DataFrame:
    """Return the featured sellers each product gained or lost since the last week it had any."""
    history_window = product_history_window()
    changed_sellers = F.concat(
        F.array_except("sellers", "before"), F.array_except("before", "sellers")
    )
    is_gained = F.array_contains("sellers", F.col("seller_id"))
    return (
        product_weeks(sales_df)
        .withColumn("sellers", named_tokens("seller_id_mode"))
        .filter(F.size("sellers") > 0)
        .withColumn("before", F.lag("sellers").over(history_window))
        .withColumn("previous_start_date", F.lag("start_date").over(history_window))
        .withColumn("seller_id", F.explode(changed_sellers))
        .withColumn("change_type", F.when(is_gained, "gained").otherwise("lost"))
        .select(
            *PRODUCT_KEY,
            "start_date",
            "seller_id",
            "change_type",
            "previous_start_date",
        )
    )


def seller_offers(sales_df: DataFrame) -> DataFrame:
    """Count how often each seller offered a product, was featured, and was the only seller."""
    return (
        sales_df.withColumn("featured", named_tokens("seller_id_mode"))
        .withColumn("offering", F.array_union("featured", named_tokens("seller_ids")))
        .withColumn("is_sole", F.size("offering") == 1)
        .withColumn("seller_id", F.explode_outer("offering"))
        .filter("seller_id IS NOT NULL")
        .groupBy("marketplace", "seller_id")
        .agg(
            F.count("*").alias("offered_rows"),
            F.count_if(F.array_contains("featured", F.col("seller_id"))).alias(
                "featured_rows"
            ),
            F.count_if("is_sole").alias("sole_rows"),
            F.count_distinct("asin").alias("product_count"),
        )
        .withColumn("featured_rate", safe_ratio("featured_rows", "offered_rows"))
    )


def seller_overlap(sales_df: DataFrame) -> DataFrame:
    """Return seller pairs that share a product, with the Jaccard similarity of their products."""
    offers_df = sales_df.select(
        "marketplace", "asin", F.explode(named_tokens("seller_ids"))
    )
    seller_products_df = checkpoint(
        offers_df.toDF("marketplace", "item", "owner").distinct()
    )
    counts_df = seller_products_df.groupBy("marketplace", "owner").count()
    pairs_df = count_shared_items(seller_products_df, ["marketplace"])
    for side in "ab":
        side_counts_df = counts_df.withColumnsRenamed(
            {"owner": f"owner_{side}", "count": f"products_{side}"}
        )
        pairs_df = lookup_join(
            pairs_df, side_counts_df, ["marketplace", f"owner_{side}"]
        )
    union_size = F.col("products_a") + F.col("products_b") - F.col("shared")
    return pairs_df.select(
        "marketplace",
        F.col("owner_a").alias("seller_a"),
        F.col("owner_b").alias("seller_b"),
        F.col("shared").alias("shared_products"),
        "products_a",
        "products_b",
        safe_ratio("shared", union_size).alias("jaccard"),
    )


def seller_networks(sales_df: DataFrame) -> DataFrame:
    """Find connected components of sellers linked by offering the same product in the same week.

    `network_id` is the component's minimum seller ID. Adding an edge from each seller in a list to
    the list's minimum ID yields the same components as adding an edge for every pair.
    """
    edges_df = (
        sales_df.select("seller_ids")
        .distinct()
        .withColumn("sellers", named_tokens("seller_ids"))
        .withColumn("a", F.array_min("sellers"))
        .select("a", F.explode("sellers").alias("b"))
    )
    members_df = connected_components(edges_df).toDF("seller_id", "network_id")
    sizes_df = members_df.groupBy("network_id").agg(F.count("*").alias("network_size"))
    return lookup_join(members_df, sizes_df, ["network_id"]).select(
        "seller_id", "network_id", "network_size"
    )
