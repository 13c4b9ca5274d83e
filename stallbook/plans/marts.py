"""Build the product dimension and the weekly fact table from weekly sales."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.catalog import (
    AUDIT_COLUMNS,
    BREADCRUMB,
    CATEGORY_IDS,
    MEASURES,
    PRODUCT_DIM,
    PRODUCT_KEY,
    SELLER_ID,
    UNCLEANED,
    WEEKLY_FACT,
)
from stallbook.functions.basics import descending
from stallbook.functions.coercion import to_number
from stallbook.functions.money import allocate_equally
from stallbook.functions.tokens import (
    first_token,
    format_path,
    key_tokens,
    listed_tokens,
    path_levels,
    token_count,
)
from stallbook.operators.columns import copy_original_columns
from stallbook.operators.ranking import first_row_per_key
from stallbook.sinks.tables import Table
from stallbook.sinks.writes import upsert
from stallbook.warehouse import Warehouse

# A product's representative row is its first by these columns, descending. The three string columns
# take priority, which favours populated values over recent ones; the rest of the key breaks ties.
REPRESENTATIVE_ROW_ORDER = (
    BREADCRUMB,
    "seller_id_mode",
    "image_url",
    "start_date",
    "end_date",
    "year",
    "week",
)


def seller_count() -> Column:
    """Count the featured sellers listed in a sales row.

    Empty and duplicate tokens are counted but produce no row of their own, so their shares are
    lost; `reports.quality.allocation_reconciliation` reports the unallocated amount.
    """
    return token_count("seller_id_mode")


def seller_keys() -> Column:
    """Return a sales row's featured sellers as keys: deduplicated, truncated, and '' if unknown."""
    return key_tokens("seller_id_mode", SELLER_ID.width)


def explode_sellers(sales: DataFrame, keyed: bool = True) -> DataFrame:
    """Explode featured sellers into one row per `seller_id`; every input row yields at least one.

    With `keyed=False`, sellers are returned as listed, including duplicates and nulls.
    """
    sellers = seller_keys() if keyed else listed_tokens("seller_id_mode")
    return sales.withColumn("seller_id", F.explode_outer(sellers))


def build_weekly_fact(sales: DataFrame, keyed: bool = True) -> DataFrame:
    """Allocate each row's measures equally among its sellers and keep the originals. No shuffle."""
    with_counts = copy_original_columns(sales, MEASURES).withColumn(
        "seller_num", seller_count()
    )
    allocated = with_counts.withColumns(
        {name: allocate_equally(name, "seller_num") for name in MEASURES}
    )
    return explode_sellers(allocated, keyed).select(*WEEKLY_FACT.columns)


def select_representative_rows(sales: DataFrame) -> DataFrame:
    """Return one representative sales row per product."""
    return first_row_per_key(sales, PRODUCT_KEY, descending(*REPRESENTATIVE_ROW_ORDER))


def select_representative_breadcrumbs(sales: DataFrame) -> DataFrame:
    """Return each representative row's breadcrumb: the maximum, as it is the leading sort column."""
    return sales.groupBy(*PRODUCT_KEY).agg(F.max(BREADCRUMB).alias(BREADCRUMB))


def with_category_ids(df: DataFrame) -> DataFrame:
    """Flatten the breadcrumb into `category_id0` and up: 0 if invalid, null for missing levels."""
    with_levels = df.withColumns(
        dict(zip(CATEGORY_IDS, path_levels(BREADCRUMB, len(CATEGORY_IDS))))
    )
    return with_levels.withColumns(
        {name: to_number(name, "bigint") for name in CATEGORY_IDS}
    )


def reset_cleaning_status(products: DataFrame) -> DataFrame:
    """Mark rows as uncleaned, the initial status of every row derived from the feed."""
    return products.withColumn("data_type", F.lit(UNCLEANED))


def with_product_attributes(representative_rows: DataFrame) -> DataFrame:
    """Add the dimension's derived columns. `category_name` holds the root category ID."""
    derived_cols = {
        "category_name": first_token(BREADCRUMB),
        "category_path": format_path(BREADCRUMB),
        "seller_num": seller_count(),
    }
    return reset_cleaning_status(
        with_category_ids(representative_rows).withColumns(derived_cols)
    )


def build_dimension_rows(representative_rows: DataFrame) -> DataFrame:
    """Build one dimension row for each seller of each representative row."""
    return explode_sellers(with_product_attributes(representative_rows)).select(
        *PRODUCT_DIM.columns
    )


def build_product_dim(sales: DataFrame) -> DataFrame:
    """Build one row per product and seller of its representative row, flattening the category path."""
    return build_dimension_rows(select_representative_rows(sales))


def preview_products(sales: DataFrame) -> DataFrame:
    """Return the product rows before the dimension's type coercion and key normalization."""
    levels = path_levels(BREADCRUMB, len(CATEGORY_IDS))
    return explode_sellers(select_representative_rows(sales), keyed=False).select(
        *PRODUCT_DIM.key,
        "brand",
        "name",
        "image_url",
        format_path(BREADCRUMB).alias("category_path"),
        first_token(BREADCRUMB).alias("category"),
        *(token.alias(f"category_id_{level}") for level, token in enumerate(levels)),
        seller_count().alias("seller_num"),
        "seller_types",
        *AUDIT_COLUMNS,
    )


def replay_product_dim(sales: DataFrame) -> DataFrame:
    """Rebuild the dimension as if it had been refreshed once per load day, including former sellers.

    No refresh is actually rerun. A row was representative at some point if and only if it was loaded
    on an earlier day than every higher-ranked row, so one sort per product finds them all.
    """
    with_load_day = sales.withColumn("load_day", F.to_date("created_datetime"))
    rank_window = Window.partitionBy(*PRODUCT_KEY).orderBy(
        descending(*REPRESENTATIVE_ROW_ORDER)
    )
    representative_history = (
        first_row_per_key(
            with_load_day,
            [*PRODUCT_KEY, "load_day"],
            descending(*REPRESENTATIVE_ROW_ORDER),
        )
        .select(
            "*",
            (F.col("load_day") == F.min("load_day").over(rank_window)).alias(
                "was_chosen"
            ),
            (F.row_number().over(rank_window) == 1).alias("is_current"),
        )
        .filter("was_chosen")
    )
    version_window = Window.partitionBy(*PRODUCT_DIM.key).orderBy("load_day")
    version_cols = {
        "created_datetime": F.first("created_datetime").over(version_window),
        "is_last": F.lead("load_day").over(version_window).isNull(),
    }
    versions = explode_sellers(
        with_product_attributes(representative_history)
    ).withColumns(version_cols)
    return versions.filter("is_last").select(*PRODUCT_DIM.columns, "is_current")


def upsert_product(warehouse: Warehouse, sales: DataFrame) -> int:
    """Refresh the stored dimension from the full history of the products in `sales`.

    The cleaning status of refreshed rows is reset. Rows of former sellers are left unchanged.
    """
    return upsert_chosen_rows(warehouse, select_representative_rows(sales))


def upsert_chosen_rows(warehouse: Warehouse, representative_rows: DataFrame) -> int:
    """Refresh the dimension like `upsert_product`, using precomputed representative rows."""
    table = warehouse.table(PRODUCT_DIM)
    return upsert(
        table, build_dimension_rows(representative_rows), partitions=table.partitions()
    )


def upsert_weekly(warehouse: Warehouse, sales: DataFrame, **options: Any) -> int:
    """Upsert sales rows, unique on their key, into the fact table, passing `options` to `upsert`."""
    return upsert(warehouse.table(WEEKLY_FACT), build_weekly_fact(sales), **options)


def append_weekly_fact_rows(table: Table, sales: DataFrame) -> int:
    """Append fact rows built from `sales` to a table with no primary key, without deduplicating."""
    return table.append(build_weekly_fact(sales, keyed=False))
