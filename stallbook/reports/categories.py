"""Category tree reports: integrity checks, change detection and revenue rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.catalog import BREADCRUMB, CATEGORY_IDS, CATEGORY_TREE, PRODUCT_KEY
from stallbook.functions.basics import descending, matching_labels
from stallbook.functions.money import total, sum_columns
from stallbook.functions.tokens import last_token, tokens
from stallbook.operators.graphs import find_ancestors
from stallbook.operators.joins import as_of_join, lookup_join, filter_by_groups
from stallbook.operators.ranking import first_row_per_key
from stallbook.plans.marts import select_representative_breadcrumbs, with_category_ids
from stallbook.reports.market import product_week_totals

_CATEGORY_KEY = ["marketplace", "category_id"]

# Maps each change type to the column it tracks, for categories present in both snapshots.
_TRACKED_COLUMNS = {
    "renamed": "category_name",
    "moved": "preceding_category_id",
    "activity": "active",
}


def current_tree(latest: DataFrame) -> DataFrame:
    """Return each marketplace's most recent snapshot from the category snapshot feed."""
    snapshot_key = ["marketplace", "end_date", "start_date"]
    snapshots = latest.select(snapshot_key).distinct()
    current_snapshots = first_row_per_key(
        snapshots, ["marketplace"], descending("end_date", "start_date")
    )
    return filter_by_groups(latest, current_snapshots, snapshot_key)


def category_ancestors(latest: DataFrame) -> DataFrame:
    """Build the current tree's closure table, pairing each category with itself and its ancestors.

    Only parent links are used: the vendor's path, level and root go stale when a category moves.
    """
    edges = current_tree(latest).select(*_CATEGORY_KEY, "preceding_category_id")
    return (
        find_ancestors(edges.toDF("marketplace", "node", "parent"), ["marketplace"])
        .withColumnsRenamed({"node": "category_id", "ancestor": "ancestor_id"})
        .select(*_CATEGORY_KEY, "ancestor_id", "distance", "is_root")
    )


def category_subtree_revenue(sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Roll up all-time revenue over the current tree, counting moved categories under their new parents.

    Each sales row is attributed to the last category in its breadcrumb. Rows whose category is no
    longer in the tree are excluded.
    """
    revenue = F.zeroifnull("revenue")
    return (
        category_ancestors(latest)
        .withColumn("leaf", _id_as_text())
        .join(_leaf_totals(sales), ["marketplace", "leaf"], "left")
        .groupBy("marketplace", F.col("ancestor_id").alias("category_id"))
        .agg(
            F.count("*").alias("subtree_categories"),
            F.sum(F.zeroifnull("row_count")).alias("subtree_rows"),
            total(F.when(F.col("distance") == 0, revenue).otherwise(0)).alias(
                "own_revenue"
            ),
            total(revenue).alias("subtree_revenue"),
        )
    )


def category_level_rollup(sales: DataFrame) -> DataFrame:
    """Compute weekly totals for every category at each level of the product dimension.

    Products are pre-aggregated by path before the levels are exploded. Only an ASIN listed under
    multiple roots can be double-counted in a category, so only those ASINs stay in the grouping key.
    """
    week_key = ["marketplace", "start_date"]
    asin_key = ["marketplace", "asin"]
    rollup_key = [*week_key, "level_no", "category_id"]
    measure_sums = sum_columns("revenue", "sales")
    products = select_representative_breadcrumbs(sales)
    paths = with_category_ids(
        lookup_join(products, products.groupBy(asin_key).count(), asin_key)
    ).select(
        *PRODUCT_KEY,
        F.array(*CATEGORY_IDS).alias("levels"),
        F.when(F.col("count") > 1, F.col("asin")).alias("shared_asin"),
    )
    distinct_asins = F.when(F.isnull("shared_asin"), F.sum("products")).otherwise(1)
    return (
        product_week_totals(sales)
        .join(paths, list(PRODUCT_KEY), "left")
        .groupBy(*week_key, "levels", "shared_asin")
        .agg(F.count("*").alias("products"), *measure_sums)
        .select("*", F.posexplode_outer("levels").alias("level_no", "category_id"))
        .filter("category_id IS NOT NULL")
        .groupBy(*rollup_key, "shared_asin")
        .agg(distinct_asins.alias("products"), *measure_sums)
        .groupBy(rollup_key)
        .agg(F.sum("products").alias("product_count"), *measure_sums)
    )


def named_category_paths(sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Resolve the IDs in each product's breadcrumb to category names from the current tree.

    The dimension stores only IDs. An ID that is missing from the tree or has no name is left as is.
    """
    category_names = current_tree(latest).select(
        *_CATEGORY_KEY, "category_name", _id_as_text().alias("token")
    )
    breadcrumb = tokens(F.nullif(BREADCRUMB, F.lit("")))
    segment = F.struct("place", F.coalesce("category_name", "token").alias("label"))
    sorted_segments = F.sort_array(
        F.collect_list(F.when(F.isnotnull("token"), segment))
    )
    paths = (
        select_representative_breadcrumbs(sales)
        .select(*PRODUCT_KEY, F.posexplode_outer(breadcrumb).alias("place", "token"))
        .join(category_names, ["marketplace", "token"], "left")
        .groupBy(*PRODUCT_KEY)
        .agg(
            sorted_segments["label"].alias("labels"),
            F.count("category_id").alias("known"),
        )
    )
    depth = F.size("labels")
    return paths.select(
        *PRODUCT_KEY,
        F.when(depth > 0, F.array_join("labels", " > ")).alias("named_path"),
        F.try_element_at("labels", F.lit(-1)).alias("leaf_name"),
        depth.alias("token_count"),
        (depth - F.col("known")).cast("int").alias("unknown_count"),
    )


def category_revenue_as_of(sales: DataFrame, tree: DataFrame) -> DataFrame:
    """Compute weekly revenue per leaf category, with its point-in-time name and parent.

    Uses the category's most recent snapshot row ending on or before the end of the sales week.
    """
    history = _deduplicate_snapshots(tree).select(
        "marketplace",
        _id_as_text().alias("leaf"),
        "end_date",
        F.col("end_date").alias("snapshot_end_date"),
        "category_name",
        "preceding_category_id",
    )
    return as_of_join(
        _leaf_totals(sales, "end_date"), history, ["marketplace", "leaf"], "end_date"
    )


def category_tree_changes(tree: DataFrame) -> DataFrame:
    """Detect categories added, removed, renamed, moved or (de)activated between consecutive snapshots.

    Each row is compared with the category's previous and next rows and with the marketplace's
    snapshot calendar, which avoids joining snapshots to each other.
    """
    snapshot_key = ["marketplace", "end_date"]
    snapshot_window = Window.partitionBy("marketplace").orderBy("end_date")
    calendar = (
        tree.select(snapshot_key)
        .distinct()
        .withColumn("prior", F.lag("end_date").over(snapshot_window))
        .withColumn("next", F.lead("end_date").over(snapshot_window))
    )
    category_window = Window.partitionBy(_CATEGORY_KEY).orderBy("end_date")
    versions = lookup_join(
        _deduplicate_snapshots(tree), calendar, snapshot_key, "left"
    ).select(
        "*",
        F.lag(F.struct("end_date", *_TRACKED_COLUMNS.values()))
        .over(category_window)
        .alias("old"),
        F.lead("end_date").over(category_window).alias("next_seen"),
    )

    def build_change(
        change_type: str, old: Column, new: Column, from_date_col: str, to_date_col: str
    ) -> Column:
        return F.struct(
            F.col(to_date_col).alias("end_date"),
            "category_id",
            F.lit(change_type).alias("change_type"),
            F.col(from_date_col).alias("previous_end_date"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )

    category_name = F.col("category_name")
    null_value = F.lit(None)
    is_added = ~F.equal_null("old.end_date", "prior")
    is_removed = ~F.equal_null("next_seen", "next")
    changes = [
        F.when(
            is_added,
            build_change("added", null_value, category_name, "prior", "end_date"),
        ),
        F.when(
            is_removed,
            build_change("removed", category_name, null_value, "end_date", "next"),
        ),
    ]
    in_previous_snapshot = F.col("old.end_date") == F.col("prior")
    for change_type, column in _TRACKED_COLUMNS.items():
        old, new = F.col("old")[column], F.col(column)
        is_changed = in_previous_snapshot & ~F.equal_null(old, new)
        changes.append(
            F.when(is_changed, build_change(change_type, old, new, "prior", "end_date"))
        )
    return versions.select("marketplace", F.inline(F.array_compact(F.array(changes))))


def category_tree_check(tree: DataFrame) -> DataFrame:
    """Validate each category's parent link, level, path and child count; return one row per violation."""
    snapshot_key = [name for name in CATEGORY_TREE.key if name != "category_id"]
    parent_id = F.col("preceding_category_id")
    parents = tree.select(
        *snapshot_key,
        F.col("category_id").alias("preceding_category_id"),
        F.struct("category_tree_level", "path_by_id").alias("parent"),
    )
    child_counts = tree.groupBy(*snapshot_key, parent_id.alias("category_id")).count()
    is_root = parent_id.isNull()
    expected_level = F.when(is_root, 0).otherwise(
        F.col("parent.category_tree_level").cast("bigint") + 1
    )
    path_prefix = F.when(is_root, "").otherwise(
        F.concat("parent.path_by_id", F.lit("|"))
    )
    violations = {
        "orphan": ~is_root & F.isnull("parent"),
        "own_parent": parent_id == F.col("category_id"),
        "wrong_level": F.col("category_tree_level") != expected_level,
        "wrong_path": F.col("path_by_id") != F.concat(path_prefix, _id_as_text()),
        "wrong_count": F.col("subcategory_count") != F.zeroifnull("count"),
    }
    return (
        tree.join(child_counts, list(CATEGORY_TREE.key), "left")
        .join(parents, [*snapshot_key, "preceding_category_id"], "left")
        .select(
            *CATEGORY_TREE.key, F.explode(matching_labels(violations)).alias("problem")
        )
    )


def _id_as_text() -> Column:
    return F.col("category_id").cast("string")


def _leaf_totals(sales: DataFrame, *period_cols: str) -> DataFrame:
    leaf = F.coalesce(last_token(BREADCRUMB), F.lit("")).alias("leaf")
    by_leaf = sales.groupBy("marketplace", *period_cols, leaf)
    return by_leaf.agg(F.count("*").alias("row_count"), *sum_columns("revenue"))


def _deduplicate_snapshots(tree: DataFrame) -> DataFrame:
    """Keep one row per category and snapshot end date, preferring the greatest (year, week) label."""
    return first_row_per_key(
        tree, [*_CATEGORY_KEY, "end_date"], descending("year", "week")
    )
