"""Predict root categories from titles to validate the categorization of new products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.catalog import PRODUCT_KEY, ROOT_KEY
from stallbook.functions.words import terms
from stallbook.operators.joins import lookup_join
from stallbook.scratch import save

# Use decimal weights so that sums do not depend on the order of addition.
_WEIGHT_TYPE = "decimal(8,5)"


def suggest_root_category(
    sales: DataFrame, new_from: date, smoothing: float = 2.0
) -> DataFrame:
    """Predict a root category from the title of each product first seen on or after `new_from`.

    Trains Naive Bayes per marketplace on the older products. Uses each product's earliest title,
    and falls back to the most frequent root category if all its terms are out of vocabulary.
    """
    title_order = F.when(
        F.col("name") != "", F.struct("start_date", "end_date", "year", "week")
    )
    products = sales.groupBy(*PRODUCT_KEY).agg(
        F.min_by("name", title_order).alias("name"),
        (F.min("start_date") >= new_from).alias("is_new"),
    )
    titled_df = save(products.filter("name IS NOT NULL"))
    new_df = titled_df.filter("is_new").drop("is_new")
    train_df = titled_df.filter("NOT is_new")
    share = F.col("count") / F.sum("count").over(Window.partitionBy("marketplace"))
    priors = save(
        train_df.groupBy(*ROOT_KEY).count().select(*ROOT_KEY, share.alias("prior"))
    )

    def select_best_root(log_likelihood: Column, root_col: str) -> Column:
        score = log_likelihood + F.ln("prior").cast(_WEIGHT_TYPE)
        return F.min(
            F.struct(-score, root_col).cast("struct<cost:decimal(20,5),root:bigint>")
        )

    term_predictions = (
        lookup_join(
            new_df.withColumn("term", F.explode(terms("name"))),
            fit_term_weights(train_df, priors, smoothing),
            ["marketplace", "term"],
        )
        .groupBy(*PRODUCT_KEY, "root", "prior")
        .agg(F.sum("weight").alias("evidence"))
        .groupBy(*PRODUCT_KEY)
        .agg(select_best_root(F.col("evidence"), "root").alias("by_terms"))
    )
    prior_prediction = select_best_root(F.lit(0), "root_category_id").alias("by_prior")
    return (
        lookup_join(
            new_df, priors.groupBy("marketplace").agg(prior_prediction), ["marketplace"]
        )
        .join(term_predictions, list(PRODUCT_KEY), "left")
        .select(
            *new_df.columns,
            F.least("by_terms", "by_prior")["root"].alias("suggested_root_id"),
        )
    )


def fit_term_weights(
    products: DataFrame, priors: DataFrame, smoothing: float
) -> DataFrame:
    """Compute the `weight` that each `term` adds to the log probability of a `root`.

    Each term's distribution over roots is smoothed towards the prior with `smoothing`
    pseudo-counts. Roots without the term then all get the same weight, which can be omitted to
    keep the model sparse. Weights are scaled by purity, the share of the term's most frequent root,
    so that the many generic words do not outweigh the few discriminative ones.
    """
    count = F.col("count")
    term_window = Window.partitionBy("marketplace", "term")
    purity = F.max(count).over(term_window) / F.sum(count).over(term_window)
    weight = (purity * F.log1p(count / (smoothing * F.col("prior")))).cast(_WEIGHT_TYPE)
    return (
        products.select(*ROOT_KEY, F.explode(terms("name")).alias("term"))
        .groupBy(*ROOT_KEY, "term")
        .count()
        .join(priors, list(ROOT_KEY))
        .select(*ROOT_KEY, "prior", "term", weight.alias("weight"))
        .withColumnRenamed("root_category_id", "root")
    )
