"""Low-cost profiling of the full history, using mergeable aggregates to avoid shuffling raw rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog import ROOT_KEY
from stallbook.functions.tokens import named_tokens
from stallbook.operators.joins import lookup_join
from stallbook.reports.market import ROOT_WEEK_KEY, grain

_PRICE_PERCENTILES = (25, 50, 75, 95)


def approx_distinct_counts(sales: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate distinct products and sellers with offers per root category and week, and in total.

    Totals merge the weekly HyperLogLog sketches, whose standard error is 0.8% at the default size.
    ASINs are hashed first because sketches ignore empty strings.
    """
    offers = sales.select(
        "*", F.posexplode_outer(named_tokens("seller_ids")).alias("n", "seller")
    )
    first_offer_asin_hash = F.when(F.zeroifnull("n") == 0, F.xxhash64("asin"))
    sketches = offers.groupBy(ROOT_WEEK_KEY).agg(
        F.count(first_offer_asin_hash).alias("row_count"),
        F.hll_sketch_agg(first_offer_asin_hash, log2_buckets).alias("products"),
        F.hll_sketch_agg("seller", log2_buckets).alias("sellers"),
    )
    estimates = sketches.groupingSets(
        [ROOT_WEEK_KEY, list(ROOT_KEY), ["marketplace"]], *ROOT_WEEK_KEY
    ).agg(
        grain(),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("product_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("sellers")).alias("seller_estimate"),
    )
    return estimates.select(
        "grain", *ROOT_WEEK_KEY, "row_count", "product_estimate", "seller_estimate"
    )


def approx_price_quantiles(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of positive prices per root category, with a rank error of 1 / `accuracy`."""
    probabilities = [percent / 100 for percent in _PRICE_PERCENTILES]
    quantiles = F.approx_percentile("price", probabilities, accuracy)
    by_root = sales.filter("price > 0").groupBy(*ROOT_KEY)
    return by_root.agg(
        F.count("*").alias("row_count"),
        F.min("price").alias("min_price"),
        *(
            quantiles[i].alias(f"price_p{percent}")
            for i, percent in enumerate(_PRICE_PERCENTILES)
        ),
        F.max("price").alias("max_price"),
    )


def frequent_sellers(
    sales: DataFrame, min_share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Return the sellers with at least `min_share` of their marketplace's offers.

    With partial aggregation, each task shuffles one count per seller, so exact counts are cheap
    enough to use as the estimate. Marketplace totals are summed from the same counts.
    """
    offers = sales.select(
        "marketplace", F.explode(named_tokens("seller_ids")).alias("seller_id")
    )
    offer_counts = offers.groupBy("marketplace", "seller_id").agg(
        F.count("*").alias("offer_estimate")
    )
    marketplace_totals = offer_counts.groupBy("marketplace").agg(
        F.sum("offer_estimate").alias("offer_total")
    )
    is_frequent = F.col("offer_estimate") >= F.col("offer_total") * min_share
    return lookup_join(offer_counts, marketplace_totals, ["marketplace"]).filter(
        is_frequent
    )
