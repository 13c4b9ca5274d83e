"""Map brand spelling variants to a canonical brand name.

Case, punctuation and shop or company suffixes never distinguish brands, so they are stripped to
form a `stem`. Stems one edit apart may be different brands, so a stem is treated as misspelled only
if it is absent from its own products' titles and a more frequent stem is within one edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.catalog import PRODUCT_KEY
from stallbook.functions.basics import descending
from stallbook.functions.words import normalize_text
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import first_row_per_key
from stallbook.scratch import save

# Shop and legal entity suffixes to strip from brand names.
SUFFIXES = (
    "official",
    "store",
    "shop",
    "ltd",
    "limited",
    "inc",
    "llc",
    "gmbh",
    "co",
    "corp",
)

# Minimum stem length and correction-to-stem frequency ratio when no title confirms a correction.
MIN_LENGTH, MIN_RATIO = 5, 4


def build_brand_mapping(products: DataFrame) -> DataFrame:
    """Return one row per `brand` that contains a word, with its canonical `unified_brand`.

    The canonical name is the most frequent spelling of the brand's stem, after any correction.
    """
    usage = _count_brand_usage(products)
    spelling = F.col("unified_brand")
    spellings = usage.groupBy("stem", F.trim("brand").alias("unified_brand")).agg(
        F.sum("count").alias("products")
    )
    is_single_case = spelling.isin(F.lower(spelling), F.upper(spelling))
    order_by = [F.desc("products"), F.length(spelling), is_single_case, spelling]
    corrected = (
        usage.select("brand", "stem")
        .distinct()
        .join(_find_spelling_corrections(usage), "stem", "left")
        .select("brand", F.coalesce("correction", "stem").alias("stem"))
    )
    return lookup_join(
        corrected, first_row_per_key(spellings, ["stem"], order_by), ["stem"]
    ).select("brand", "unified_brand")


def _count_brand_usage(products: DataFrame) -> DataFrame:
    """Count products by `brand`, `stem` and the stem found in their title."""
    stem = F.col("stem")
    title = F.col("title")
    space = F.lit(" ")
    suffix_pattern = rf"(?: (?:{'|'.join(SUFFIXES)}))+\z"
    in_title = F.concat(space, title, space).contains(F.concat(space, stem, space))
    prefix = F.array_join(
        F.slice(F.split(title, " "), 1, F.size(F.split(stem, " "))), " "
    )
    title_stem = F.when(in_title, stem).when(F.levenshtein(stem, prefix, 2) > 0, prefix)
    usage = (
        products.select(*PRODUCT_KEY, "brand", "name")
        .distinct()
        .withColumn(
            "stem", F.regexp_replace(normalize_text("brand"), suffix_pattern, "")
        )
        .withColumn("title", normalize_text("name"))
        .groupBy("brand", stem, title_stem.alias("title_says"))
        .count()
    )
    return save(usage).filter(stem != "")


def _find_spelling_corrections(usage: DataFrame) -> DataFrame:
    """Return each misspelled stem with its `correction`. Corrections do not chain."""
    stems = usage.groupBy("stem").agg(
        F.sum("count").alias("products"),
        F.bool_or(F.equal_null("title_says", "stem")).alias("in_titles"),
    )
    unconfirmed_stems = stems.filter("NOT in_titles").select("stem", "products")
    targets = stems.toDF("correction", "support", "in_titles")
    title_matches = (
        usage.select("stem", F.col("title_says").alias("correction"))
        .join(unconfirmed_stems, "stem")
        .join(targets.filter("in_titles"), "correction")
        .select("stem", "correction", "support", F.lit(True).alias("by_title"))
    )
    # Two stems share a pattern if and only if they are one edit apart. Only a pattern's most
    # frequent stem can be the best correction, so keep just that one to avoid pairwise comparisons.
    patterns = _with_edit_patterns(targets, "correction")
    most_frequent = first_row_per_key(
        patterns, ["pattern"], [F.desc("support"), "correction"]
    )
    edit_matches = (
        _with_edit_patterns(
            unconfirmed_stems.filter(F.length("stem") >= MIN_LENGTH), "stem"
        )
        .join(most_frequent, "pattern")
        .filter(F.col("support") >= F.col("products") * MIN_RATIO)
        .select("stem", "correction", "support", F.lit(False))
    )
    order_by = [*descending("by_title", "support"), "correction"]
    best_matches = save(
        first_row_per_key(title_matches.union(edit_matches), ["stem"], order_by)
    )
    misspelled = best_matches.select(F.col("stem").alias("correction"))
    return best_matches.join(misspelled, "correction", "left_anti").select(
        "stem", "correction"
    )


def _with_edit_patterns(df: DataFrame, column: str) -> DataFrame:
    """Explode `column` into one pattern per substitution, insertion or adjacent transposition."""
    pos, wildcard = F.col("place"), F.lit("*")

    def splice(replacement: Column, length: int) -> Column:
        return F.concat(
            F.left(column, pos - 1), replacement, F.substr(column, pos + length)
        )

    adjacent_chars = F.substring(column, pos, 1), F.substring(column, pos + 1, 1)
    sorted_pair = F.concat(
        F.lit("<"), F.least(*adjacent_chars), F.greatest(*adjacent_chars)
    )
    patterns = F.array(splice(wildcard, 0), splice(wildcard, 1), splice(sorted_pair, 2))
    exploded = df.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length(column) + 1))
    )
    return exploded.select(*df.columns, F.explode(patterns).alias("pattern"))
