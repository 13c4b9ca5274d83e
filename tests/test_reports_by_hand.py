"""Test each report against hand-computed results, covering ties, nulls, gaps and duplicates."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from stallbook.catalog import BREADCRUMB, CLAMPED_PRICE, ROOT_KEY, SALES_WEEKLY
from stallbook.queries.registry import named_queries
from tests.support import (
    LOADED_AT,
    MONDAY,
    DEFAULT_FOLDER,
    write_feed_file,
    make_sale,
    values,
    write_snapshot,
)

WEEK_STARTS = [MONDAY + timedelta(weeks=offset) for offset in range(8)]
HEADER = list(SALES_WEEKLY.declared[4:])


@pytest.fixture
def report(spark, tmp_path_factory):
    """Run a named query on the given rows, omitting marketplace and root category unless selected."""

    def run_report(name, sales=(), *columns, **tables):
        snapshot = write_snapshot(
            tmp_path_factory.mktemp(name), {"sales_weekly": sales} | tables
        )
        result_df = named_queries()[name](spark, snapshot)
        return values(result_df if columns else result_df.drop(*ROOT_KEY), *columns)

    return run_report


def make_relabeled_sale(asin="A", weeks_later=0, **overrides):
    """Build a row for the same product and dates with an unpadded week label ('2' sorts after '02')."""
    return make_sale(asin, weeks_later, week=str(2 + weeks_later), **overrides)


def make_seller_sale(sellers, revenue, asin="A", weeks_later=0, **overrides):
    return make_sale(
        asin, weeks_later, seller_id_mode=sellers, revenue=revenue, **overrides
    )


def make_category_sale(breadcrumb, revenue=None, asin="A", weeks_later=0):
    return make_sale(asin, weeks_later, revenue=revenue, **{BREADCRUMB: breadcrumb})


def make_category(category_id, parent_id=None, name=None, weeks_later=0, **overrides):
    fields = {
        "category_id": category_id,
        "preceding_category_id": parent_id,
        "category_name": name,
    }
    return make_sale("", weeks_later) | fields | overrides


def make_ledger_entry(file_name, week="02"):
    return make_sale(table_name="sales_weekly", week=week, file_name=file_name)


def make_landing_file_rows(landing_dir):
    """Build a landing_files row for each CSV file, with arrival times one day apart."""
    return [
        {
            "path": str(file.relative_to(landing_dir)),
            "content": file.read_text(),
            "arrived_at": LOADED_AT + timedelta(days=offset),
        }
        for offset, file in enumerate(sorted(landing_dir.rglob("*.csv")))
    ]


def test_missing_weeks(report):
    rows = [
        make_sale(),
        make_sale("A", 2, start_date=WEEK_STARTS[2] + timedelta(days=6)),
        make_sale(root_category_id=20),
    ]
    ledger = [
        make_ledger_entry("a.csv", "03"),
        make_ledger_entry("a.csv", "3"),
        make_ledger_entry("a.csv", "W03"),
    ]
    columns = "root_category_id", "week_start", "ledger_files"
    actual = report("missing_weeks", rows, *columns, load_ledger=ledger)
    assert actual == [
        (10, WEEK_STARTS[1], 2),
        (20, WEEK_STARTS[1], 0),
        (20, WEEK_STARTS[2], 0),
    ]


def test_load_delay(report):
    days = [11, 19, 19, 20]
    rows = [
        make_sale(str(n), created_datetime=datetime(2025, 1, day, n))
        for n, day in enumerate(days)
    ]
    assert report("load_delay", rows) == [(MONDAY, 4, 1, 3, -1, 7, 8, 8)]


def test_column_fill_rates(report):
    rows = [
        make_sale(str(n), brand=brand, price=n)
        for n, brand in enumerate([None, "", " ", "x"])
    ]
    actual = {row[1]: row[2:] for row in report("column_fill", rows)}
    assert (actual["brand"], actual["price"]) == ((4, 1, 1, 0.5), (4, 0, 1, 0.75))


def test_dropped_restatements(report):
    stored = make_sale(brand="x", revenue=10)
    changes = [
        {"created_datetime": datetime.max},
        {"name": "", "revenue": 7},
        {"week": "2"},
    ]
    staged = [
        stored | change | {"source_path": "f", "line_no": n}
        for n, change in enumerate(changes)
    ]
    columns = "line_no", "changed_columns", "revenue_change", "sales_change"
    actual = report("dropped_restatements", [stored], *columns, sales_staged=staged * 2)
    assert actual == [(1, "name|revenue", -3, None)]


def test_reconcile_latest_with_weekly(report):
    weekly = [
        make_sale(revenue=99),
        make_relabeled_sale(revenue=5),
        make_sale("B", brand=""),
        make_sale("C", revenue=3),
    ]
    latest = [make_sale(revenue=5), make_sale("B"), make_sale("c", revenue=1)]
    actual = report(
        "latest_against_weekly", [*weekly, make_sale("A", 1)], sales_latest=latest
    )
    assert actual == [(MONDAY, date(2025, 1, 12), 1, 1, 1, 1, -2)]


def test_measure_consistency(report):
    cases = {
        "bad_period": {"end_date": MONDAY},
        "bad_price": {"price": CLAMPED_PRICE},
        "bad_rating": {"ratings": "5.1"},
        "negative_measure": {"sales_3p": -1},
        "revenue_split": {"revenue": 3, "revenue_1p": 1, "revenue_3p": "2.01"},
        "sales_split": {"sales": 1, "sales_1p": 1, "sales_3p": 1},
        "wrong_root": {BREADCRUMB: "010|11"},
    }
    valid_row = make_category_sale("10|11", 3) | {"revenue_1p": 1, "ratings": 5}
    rows = [
        valid_row,
        *(make_sale(problem, **overrides) for problem, overrides in cases.items()),
    ]
    assert report("measure_consistency", rows, "asin", "problem") == list(
        zip(cases, cases)
    )


def test_allocation_reconciliation(report):
    seller_lists = [None, "X|X", "X|Y|Z", "X|Y"]
    rows = [
        make_seller_sale("X", None),
        *(
            make_seller_sale(sellers, 100, str(n))
            for n, sellers in enumerate(seller_lists)
        ),
    ]
    assert report("allocation_reconciliation", rows) == [
        ("lost_token", 1, 1, 100, 50, 50),
        ("none", 1, 2, 100, 100, 0),
        ("null_list", 1, 1, 100, 0, 100),
        ("rounding", 1, 3, 100, Decimal("99.99"), Decimal("0.01")),
    ]


def test_seller_weekly_revenue(report):
    rows = [
        make_seller_sale("X|x", 10),
        make_relabeled_sale(seller_id_mode="X", revenue=-1),
        make_seller_sale(None, 8, "B"),
    ]
    actual = report(
        "seller_weekly_revenue", rows, "seller_id", "product_count", "revenue", "sales"
    )
    assert actual == [("", 1, None, None), ("X", 1, 4, None), ("x", 1, 5, None)]


def test_top_sellers(report):
    rows = [
        make_seller_sale("|".join("aBCDEFGHIJK"), 11),
        make_seller_sale("K", 9, "B"),
        make_seller_sale("", 50, "C"),
    ]
    tied = [
        (rank, seller, 1, 1, 0.05) for rank, seller in enumerate("BCDEFGHIJ", start=2)
    ]
    assert report("top_sellers", [*rows, make_seller_sale("K", None, "D")]) == [
        (1, "K", 10, 2, 0.5),
        *tied,
    ]


def test_seller_concentration(report):
    revenue_by_seller = {"V": 3, "W": 2, "X": 2, "Y": 2, "Z": 1, "in debt": -4, "": 90}
    rows = [
        make_seller_sale(seller, revenue, seller)
        for seller, revenue in revenue_by_seller.items()
    ]
    assert report("seller_concentration", rows) == [
        (MONDAY, 5, 10, approx(0.3), approx(0.22), 2)
    ]


def test_seller_changes(report):
    seller_lists = ["X|Y", "Y|X|X|", None, "passed over"]
    rows = [
        make_seller_sale(sellers, 1, "A", week)
        for week, sellers in enumerate(seller_lists)
    ]
    assert report(
        "seller_changes", [*rows, make_relabeled_sale("A", 3, seller_id_mode="Y|Z")]
    ) == [
        ("A", WEEK_STARTS[3], "X", "lost", WEEK_STARTS[1]),
        ("A", WEEK_STARTS[3], "Z", "gained", WEEK_STARTS[1]),
    ]


def test_seller_offers(report):
    rows = [
        make_seller_sale("X", 1, seller_ids="Y||Y"),
        make_seller_sale("Y", 1, "A", 1),
        make_sale("B", seller_ids="X"),
    ]
    assert report("seller_offers", rows) == [
        ("X", 2, 1, 1, 2, 0.5),
        ("Y", 2, 1, 1, 1, 0.5),
    ]


def test_seller_overlap(report):
    rows = [
        make_sale(seller_ids="a|a|"),
        make_sale("A", 1, seller_ids="Z"),
        make_sale("B", seller_ids="Z"),
    ]
    other_marketplace_row = make_sale(marketplace="de", seller_ids="Q")
    assert report("seller_overlap", [*rows, other_marketplace_row]) == [
        ("Z", "a", 1, 2, 1, 0.5)
    ]


def test_seller_monthly_revenue(report):
    rows = [
        make_seller_sale("X", 10, "A", 3),
        make_seller_sale("X", 1),
        make_seller_sale("X", 5, "B", 1, end_date=MONDAY),
    ]
    assert report("seller_monthly_revenue", rows) == [
        ("X", date(2025, 1, 1), Decimal("8.14"), 2),
        ("X", date(2025, 2, 1), Decimal("2.86"), 1),
    ]


def test_current_listings(report):
    latest = [make_sale(brand="old"), make_sale("A", 1), make_sale("B", brand="gone")]
    columns = "asin", "start_date", "brand", "snapshot_count", "is_current"
    assert report("current_listings", [], *columns, sales_latest=latest) == [
        ("A", WEEK_STARTS[1], None, 2, True),
        ("B", MONDAY, "gone", 1, False),
    ]


def test_top_products(report):
    tied = [make_sale(asin, revenue=1) for asin in "aBCDEFGHIJKL"]
    later = [
        *(make_sale("a", week, revenue=9) for week in (1, 3)),
        make_sale("B", 1, revenue=99),
    ]
    later.append(make_relabeled_sale("B", 1))
    actual = report(
        "top_products", [*tied, *later], "start_date", "place", "asin", "previous_place"
    )
    first_week = [
        (MONDAY, rank, asin, None) for rank, asin in enumerate("BCDEFGHIJK", start=1)
    ]
    assert actual == [
        *first_week,
        (WEEK_STARTS[1], 1, "a", 12),
        (WEEK_STARTS[3], 1, "a", None),
    ]


def test_product_trends(report):
    units_by_week = {0: 1, 1: 99, 3: 4, 4: None}
    rows = [
        make_relabeled_sale("A", 1, sales=3),
        *(make_sale("A", week, sales=units) for week, units in units_by_week.items()),
    ]
    columns = "start_date", "sales_change", "trailing_sales", "trailing_weeks"
    assert report("product_trends", rows, *columns) == [
        (WEEK_STARTS[0], None, 1, 1),
        (WEEK_STARTS[1], 2, 4, 2),
        (WEEK_STARTS[3], None, 8, 3),
        (WEEK_STARTS[4], None, 7, 2),
    ]


def test_product_attribute_history(report):
    rows = [
        make_sale("A", week, brand=brand)
        for week, brand in {0: None, 2: None, 3: "", 4: None}.items()
    ]
    columns = "version_no", "valid_from", "valid_to", "week_count", "brand"
    assert report("product_attribute_history", rows, *columns) == [
        (1, WEEK_STARTS[0], WEEK_STARTS[3], 2, None),
        (2, WEEK_STARTS[3], WEEK_STARTS[4], 1, ""),
        (3, WEEK_STARTS[4], None, 1, None),
    ]


def test_stockout_spells(report):
    availability = {0: 1, 1: 0, 2: 0, 4: 0, 5: 2, 6: 0, 7: None}
    rows = [
        make_sale("A", week, is_available=status, sales=10 + week)
        for week, status in availability.items()
    ]
    assert report("stockout_spells", rows) == [
        ("A", WEEK_STARTS[1], WEEK_STARTS[2], 2, 10, False),
        ("A", WEEK_STARTS[4], WEEK_STARTS[4], 1, None, True),
        ("A", WEEK_STARTS[6], WEEK_STARTS[6], 1, 15, False),
    ]


def test_sales_spikes(report):
    units_by_asin = {
        "A": [1, 1, 2, 2, 3, 3, 10, 11, 0, None],
        "too few": [1, 1, 1, 1, 1, 1, 90, -1],
    }
    rows = [
        make_sale(asin, week, sales=units)
        for asin, series in units_by_asin.items()
        for week, units in enumerate(series)
    ]
    columns = "asin", "sales", "median_sales", "row_count", "spike_ratio"
    assert report("sales_spikes", rows, *columns) == [("A", 11, 2, 8, 5.5)]


def test_brand_share(report):
    rows = [
        make_seller_sale("X|Y", 2, brand="misspelt"),
        make_seller_sale("Z", -5, "A", 1, brand="Norvik"),
    ]
    rows += [
        make_relabeled_sale(revenue=1),
        make_sale("B", revenue=1),
        make_sale("C", brand=""),
    ]
    assert report("brand_share", rows) == [
        (MONDAY, "", 2, 1, None, 0.25),
        (MONDAY, "Norvik", 1, 3, None, 0.75),
        (WEEK_STARTS[1], "Norvik", 1, -5, None, None),
    ]


def test_channel_mix(report):
    rows = [
        make_sale(revenue=9, revenue_1p=1),
        make_sale("A", 1, revenue=3, revenue_3p=3),
    ]
    weekly_totals = [(MONDAY, 1, 9, 1, None, 1.0), (WEEK_STARTS[1], 1, 3, None, 3, 0.0)]
    assert report("channel_mix", rows) == [
        *((grain, None, 2, 12, 1, 3, 0.25) for grain in ("marketplace", "root")),
        *(
            (grain, *totals)
            for grain in ("root_week", "week")
            for totals in weekly_totals
        ),
    ]


def test_launch_cohorts(report):
    q2_end = datetime(2024, 6, 30, 23)
    q3_start = datetime(2024, 7, 1)
    rows = [
        make_sale(first_date_available=q3_start, revenue=1),
        make_relabeled_sale(first_date_available=q2_end),
    ]
    rows += [
        make_sale("B", 1, first_date_available=q2_end, revenue=2),
        make_sale("C", revenue=4),
    ]
    assert report("launch_cohorts", rows) == [
        (None, MONDAY, 1, 1, 4, None),
        (date(2024, 4, 1), MONDAY, 1, 2, 1, None),
        (date(2024, 4, 1), WEEK_STARTS[1], 1, 2, 2, None),
    ]


def test_revenue_bridge(report):
    rows = [
        make_sale(price=2, sales=10, revenue=20),
        make_sale("A", 1, price=3, sales=8, revenue=25),
    ]
    rows += [
        make_sale("free", week, price=0, sales=1, revenue=1 + 2 * week)
        for week in (0, 1)
    ]
    rows += [
        make_sale("gone", revenue=7),
        make_sale("gone", 1, revenue=7),
        make_relabeled_sale("gone", 1),
    ]
    rows += [make_sale("new", week, revenue=5) for week in (1, 3)]
    assert report("revenue_bridge", rows) == [(WEEK_STARTS[1], 28, 33, 5, -7, 8, -4, 3)]


def test_price_index(report):
    prices_by_asin = {
        "A": {0: 1, 2: 8, 4: 1},
        "B": {0: 2, 2: 1},
        "C": {0: 0, 2: 90},
        "D": {3: 5, 4: 5},
    }
    rows = [
        make_sale(asin, week, price=price)
        for asin, series in prices_by_asin.items()
        for week, price in series.items()
    ]
    assert report("price_index", [*rows, make_sale("A", 1, price=CLAMPED_PRICE)]) == [
        (WEEK_STARTS[0], None, 0, None, 100),
        (WEEK_STARTS[2], WEEK_STARTS[0], 2, approx(2), approx(200)),
        (WEEK_STARTS[3], WEEK_STARTS[2], 0, None, approx(200)),
        (WEEK_STARTS[4], WEEK_STARTS[3], 1, 1, approx(200)),
    ]


def test_category_level_rollup(report):
    rows = [
        make_category_sale("1", 1),
        make_category_sale("10|x", 2) | {"week": "2"},
        make_category_sale("10", 4, "B"),
    ]
    actual = report("category_level_rollup", [*rows, make_category_sale(None, 8, "C")])
    assert actual == [(MONDAY, 0, 10, 2, 7, None), (MONDAY, 1, 0, 1, 3, None)]


def test_named_category_paths(report):
    tree = [
        make_category(1, name="Old"),
        make_category(3, name="Gone"),
        make_category(1, None, "Home", 1),
    ]
    rows = [make_category_sale("1|2|3||01"), make_category_sale("", asin="B")]
    unnamed = make_category(2, 1, None, 1)
    assert report("named_category_paths", rows, category_latest=[*tree, unnamed]) == [
        ("A", "Home > 2 > 3 >  > 01", "01", 5, 3),
        ("B", None, None, 0, 0),
    ]


def test_category_revenue_as_of(report):
    tree = [
        make_category(2, 1, "Old", 1),
        make_category(2, 9, "Twin", 1, week="3"),
        make_category(2, 1, "New", 4),
    ]
    rows = [
        make_category_sale("1|2", 1),
        make_category_sale("2", 2, "A", 3),
        make_category_sale(None, 4, "B", 3),
    ]
    assert [
        row[1:] for row in report("category_revenue_as_of", rows, category_tree=tree)
    ] == [
        ("2", 1, 1, None, None, None),
        ("", 1, 4, None, None, None),
        ("2", 1, 2, date(2025, 1, 19), "Twin", 9),
    ]


def test_category_tree_changes(report):
    before = [
        make_category(1, None, "a", active=True),
        make_category(2, 1, "b"),
        make_category(4),
    ]
    after = [
        make_category(1, 4, "A", 3),
        make_category(3, 1, "c", 3),
        make_category(4, weeks_later=3),
    ]
    columns = "category_id", "change_type", "old_value", "new_value"
    assert report(
        "category_tree_changes", [], *columns, category_tree=before + after
    ) == [
        (1, "activity", "true", None),
        (1, "moved", None, "4"),
        (1, "renamed", "a", "A"),
        (2, "removed", "b", None),
        (3, "added", None, "c"),
    ]


def test_category_tree_check(report):
    nodes = [
        (1, None, 0, "1", 1),
        (2, 1, 2, "1|2", 1),
        (3, 9, 7, "x", None),
        (4, 4, None, "4", 1),
    ]
    tree = [
        make_category(
            category_id,
            parent_id,
            category_tree_level=level,
            path_by_id=path,
            subcategory_count=count,
        )
        for category_id, parent_id, level, path, count in nodes
    ]
    assert report(
        "category_tree_check", [], "category_id", "problem", category_tree=tree
    ) == [
        (2, "wrong_count"),
        (2, "wrong_level"),
        (3, "orphan"),
        (4, "own_parent"),
        (4, "wrong_path"),
    ]


def test_ancestors_and_subtree_revenue_handle_cycles(report):
    tree = [
        make_category(node, parent)
        for node, parent in {1: None, 2: 1, 3: 4, 4: 3, 5: 9}.items()
    ]
    self_links = [(node, node, 0, node == 1) for node in range(1, 6)]
    ancestor_links = [(2, 1, 1, True), (3, 4, 1, False), (4, 3, 1, False)]
    assert report("category_ancestors", category_latest=tree) == sorted(
        self_links + ancestor_links
    )
    rows = [
        make_category_sale("9|2", 5),
        make_category_sale("2", None, "B"),
        make_category_sale("3", 7, "C"),
        make_category_sale("03", 1, "D"),
    ]
    assert report("category_subtree_revenue", rows, category_latest=tree) == [
        (1, 2, 2, 0, 5),
        (2, 1, 2, 5, 5),
        (3, 2, 1, 7, 7),
        (4, 2, 1, 0, 7),
        (5, 1, 0, 0, 0),
    ]


def test_fit_sales_rank_curve(report):
    points = [(1, 100), (4, 50), (100, 10), (0, 7), (9, 0)]
    rows = [
        make_sale(str(rank), category_rank=rank, sales=units) for rank, units in points
    ]
    actual = report("sales_rank_curve", [*rows, rows[0] | {"root_category_id": 20}])
    assert actual == [approx((3, -0.5, math.log(100), 1))]


def test_estimate_price_elasticity(report):
    points_by_asin = {
        "A": [(1, 8), (2, 2), (0, 5)],
        "B": [(10, 900), (30, 100)],
        "C": [(5, 1), (5, 9)],
    }
    rows = [
        make_sale(asin, week, price=price, sales=units)
        for asin, points in points_by_asin.items()
        for week, (price, units) in enumerate(points)
    ]
    assert report("price_elasticity", rows) == [(2, 4, approx(-2))]


def test_load_warnings(report, landing):
    prices = ["1.005", "$5", "", "1,299", "1e9", " 2"]
    rows = [
        make_sale("A" * 41, end_date="soon"),
        *(make_sale(price=price) for price in prices),
        make_sale("NULL"),
    ]
    write_feed_file(landing, "a.csv", rows)
    assert [
        row[1:]
        for row in report(
            "load_warnings", landing_files=make_landing_file_rows(landing)
        )
    ] == [
        ("asin", "defaulted", 1, 8),
        ("asin", "truncated", 1, 1),
        ("end_date", "bad_date", 1, 1),
        ("price", "clamped", 1, 6),
        ("price", "no_number", 2, 3),
        ("price", "rounded", 1, 2),
        ("price", "trailing_text", 1, 5),
    ]


def test_header_drift_and_misbound_columns(report, landing):
    swapped_header = [HEADER[1], HEADER[0], *HEADER[2:]]
    for name, header in zip("abcd", [HEADER, swapped_header, HEADER[1:], HEADER]):
        write_feed_file(landing, f"{name}.csv", [], header=header)
    files = make_landing_file_rows(landing)
    day_exprs = ("day(first_arrived_at)", "day(last_arrived_at)")
    assert report(
        "header_drift", [], "verdict", "file_count", *day_exprs, landing_files=files
    ) == [
        ("exact", 2, 15, 18),
        ("invalid", 1, 17, 17),
        ("reordered", 1, 16, 16),
    ]
    actual = report(
        "misbound_columns", [], "column_name", "filled_from", landing_files=files
    )
    assert actual == [("end_date", "start_date"), ("start_date", "end_date")]


def test_ledger_reconciliation(report, landing):
    for name, path_suffix in [
        ("a", "=02"),
        ("a", "=02/again"),
        ("a", "=2"),
        ("b", "=2"),
    ]:
        write_feed_file(
            landing, f"{name}.csv", [], DEFAULT_FOLDER.replace("=02", path_suffix)
        )
    tables = {
        "landing_files": make_landing_file_rows(landing),
        "load_ledger": [make_ledger_entry("a.csv"), make_ledger_entry("c.csv")],
    }
    assert [row[2:] for row in report("ledger_reconciliation", **tables)] == [
        ("02", "a.csv", "loaded", 2, LOADED_AT),
        ("02", "c.csv", "cleared", 0, LOADED_AT),
        ("2", "a.csv", "shadowed", 1, None),
        ("2", "b.csv", "pending", 1, None),
    ]


def test_audit_includes_empty_and_unpartitioned_files(report, landing):
    write_feed_file(
        landing,
        "a.csv",
        [make_sale(), make_sale(), make_sale("B"), make_sale("C", end_date="soon")],
    )
    write_feed_file(landing, "b.csv", [])
    write_feed_file(landing, "c.csv", [make_sale("D")], folder="")
    write_feed_file(landing, "pending.csv", [make_sale()])
    tables = {
        "landing_files": make_landing_file_rows(landing),
        "load_ledger": [make_ledger_entry(f"{n}.csv") for n in "abc"],
    }
    columns = "right(path, 5)", "records", "rejected", "stored", "missing"
    assert report("audit_loaded_files", [make_sale()], *columns, **tables) == [
        ("a.csv", 4, 1, 2, 1),
        ("b.csv", 0, 0, 0, 0),
        ("c.csv", 1, 0, 0, 1),
    ]
