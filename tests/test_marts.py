"""Tests for the product dimension and weekly fact tables against hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest

from stallbook.catalog import (
    BREADCRUMB,
    PRODUCT_DIM,
    SALES_STAGED,
    SALES_WEEKLY,
)
from stallbook.plans import marts
from stallbook.plans.cleaning import unify_brands
from stallbook.sources.snapshot import read_table
from tests.support import LOADED_AT, make_df, make_sale, values

THIRD = Decimal("33.33")


def test_revenue_is_divided_by_token_count_and_stored_per_distinct_seller(spark):
    cases = {
        "A": {"A": 100},
        "A|B|C": {"A": THIRD, "B": THIRD, "C": THIRD},
        "A|A": {"A": 50},
        "A|": {"A": 50},
        "|A": {"": 50, "A": 50},
        "A||": {"": THIRD, "A": THIRD},
        "|": {"": 50},
        "": {"": 100},
        None: {"": None},
    }
    rows = [
        make_sale(repr(sellers), revenue=100, seller_id_mode=sellers)
        for sellers in cases
    ]
    fact_df = marts.build_weekly_fact(make_df(spark, rows))
    assert values(fact_df, "asin", "seller_id", "revenue", "revenue_org") == sorted(
        (repr(sellers), seller, share, 100)
        for sellers, shares in cases.items()
        for seller, share in shares.items()
    )


def test_unkeyed_fact_preserves_duplicate_and_null_sellers(spark):
    sales_df = make_df(spark, [make_sale("A", seller_id_mode="X|X|"), make_sale("B")])
    fact_df = marts.build_weekly_fact(sales_df, keyed=False)
    assert values(fact_df, "asin", "seller_id") == [("A", "X"), ("A", "X"), ("B", None)]


def test_breadcrumbs_are_flattened_into_seven_levels(spark):
    cases = {
        "1|2|3|4|5|6|7|8": ("1", "1 > 2 > 3 > 4 > 5 > 6 > 7 > 8", 1, 2, 7),
        "10|x": ("10", "10 > x", 10, 0, None),
        "10|": ("10", "10 > ", 10, 0, None),
        "": ("", "", 0, None, None),
        None: (None,) * 5,
    }
    rows = [make_sale(repr(path), **{BREADCRUMB: path}) for path in cases]
    columns = [
        "category_name",
        "category_path",
        "category_id0",
        "category_id1",
        "category_id6",
    ]
    assert set(values(marts.build_product_dim(make_df(spark, rows)), *columns)) == set(
        cases.values()
    )


def test_representative_row_is_lexicographic_max_with_week_as_tiebreaker(spark):
    cases = {
        "breadcrumb": (BREADCRUMB, "9|1", "10|2|3"),
        "image": ("image_url", "", None),
        "sellers": ("seller_id_mode", "a", "B"),
        "tie": ("brand", "Z", "A"),
    }
    rows = [
        make_sale(asin, week, **{column: value})
        for asin, (column, *weekly_values) in cases.items()
        for week, value in enumerate(weekly_values)
    ]
    selected_weeks = dict(
        values(marts.select_representative_rows(make_df(spark, rows)), "asin", "week")
    )
    assert selected_weeks == {
        "breadcrumb": "02",
        "image": "02",
        "sellers": "02",
        "tie": "03",
    }


def test_upsert_resets_current_rows_and_retains_former_sellers(spark, warehouse):
    updated_at = datetime(2025, 2, 1)
    old_sale = make_sale(seller_id_mode="A|B", brand="Acme")
    new_sale = make_sale(
        weeks_later=1,
        seller_id_mode="B",
        created_datetime=updated_at,
        modified_datetime=updated_at,
    )
    marts.upsert_product(warehouse, make_df(spark, [old_sale]))
    unify_brands(warehouse)
    marts.upsert_product(warehouse, make_df(spark, [old_sale, new_sale]))
    columns = [
        "seller_id",
        "brand",
        "data_type",
        "created_datetime",
        "modified_datetime",
    ]
    assert values(warehouse.table(PRODUCT_DIM).read(), *columns) == [
        ("A", "Acme", 1, LOADED_AT, LOADED_AT),
        ("B", None, 0, LOADED_AT, updated_at),
    ]


def test_replay_matches_daily_upserts(spark, warehouse, awkward_snapshot):
    sales_df = read_table(spark, awkward_snapshot, SALES_WEEKLY)
    for day in sorted(set(values(sales_df, "date(created_datetime)"))):
        marts.upsert_product(
            warehouse, sales_df.filter(f"date(created_datetime) <= DATE '{day}'")
        )
    replayed_df = marts.replay_product_dim(sales_df).drop("is_current")
    assert values(replayed_df) == values(warehouse.table(PRODUCT_DIM).read())


def make_staged_df(spark, *rows):
    numbered_rows = [
        row | {"source_path": "f", "line_no": n} for n, row in enumerate(rows, start=1)
    ]
    return make_df(spark, numbered_rows, SALES_STAGED)
