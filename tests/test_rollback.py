"""Test rolling back a load, retrying an interrupted rollback, and reloading the files."""

from datetime import date, datetime

import pytest

from stallbook.catalog import (
    CLEANED,
    LOAD_LEDGER,
    PRODUCT_DIM,
    SALES_WEEKLY,
    TABLES,
    UNCLEANED,
    WEEKLY_FACT,
)
from stallbook.plans import rollback
from stallbook.plans.cleaning import unify_brands
from stallbook.schedule import scheduled_run
from tests.support import write_feed_file, make_sale, values

GOOD_RUN = datetime(2025, 1, 16)
BAD_RUN = datetime(2025, 1, 19, 23, 59, 59)


def test_rollback_reverts_bad_load_and_allows_reloading_corrected_file(
    spark, warehouse, landing, monkeypatch
):
    def read_values(spec, *columns):
        return values(warehouse.table(spec).read(), *columns)

    def get_latest_revisions():
        return [warehouse.table(spec).latest() for spec in TABLES if spec.updatable]

    def fail_on_sales_write(table, *args, replace_rows=rollback.replace_rows):
        if table.spec == SALES_WEEKLY:
            raise OSError("storage is down")
        replace_rows(table, *args)

    write_feed_file(
        landing,
        "good.csv",
        [make_sale("A", seller_id_mode="M"), make_sale("B", seller_id_mode="M")],
    )
    scheduled_run(spark, str(landing), warehouse.location, GOOD_RUN)
    write_feed_file(
        landing, "bad.csv", [make_sale("A", 1, seller_id_mode="Z"), make_sale("C", 1)]
    )
    scheduled_run(spark, str(landing), warehouse.location, BAD_RUN)
    unify_brands(warehouse)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(rollback, "replace_rows", fail_on_sales_write)
        rollback.roll_back_load(warehouse, BAD_RUN.date())
    assert rollback.roll_back_load(warehouse, BAD_RUN.date()) == 2
    assert (
        read_values(SALES_WEEKLY, "asin")
        == read_values(WEEKLY_FACT, "asin")
        == ["A", "B"]
    )
    assert read_values(LOAD_LEDGER, "file_name") == ["good.csv"]
    assert read_values(PRODUCT_DIM, "asin", "seller_id", "data_type") == [
        ("A", "M", UNCLEANED),
        ("B", "M", CLEANED),
    ]

    revisions_before = get_latest_revisions()
    for load_date in (BAD_RUN.date(), date(2020, 1, 1)):
        assert rollback.roll_back_load(warehouse, load_date) == 0
    assert get_latest_revisions() == revisions_before

    write_feed_file(landing, "bad.csv", [make_sale("A", 1, seller_id_mode="N")])
    scheduled_run(spark, str(landing), warehouse.location, datetime(2025, 1, 22))
    assert (
        read_values(PRODUCT_DIM, "seller_id")
        == read_values(WEEKLY_FACT, "seller_id")
        == ["M", "M", "N"]
    )
