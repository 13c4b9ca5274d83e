"""Test that an incremental refresh produces the same results as a full refresh."""

import pytest

from stallbook.catalog import CLEANED, PRODUCT_DIM, SALES_WEEKLY, UNCLEANED, WEEKLY_FACT
from stallbook.plans import refresh
from stallbook.plans.cleaning import unify_brands
from stallbook.sources.snapshot import read_table
from stallbook.warehouse import Warehouse
from tests.support import MONDAY, make_df, make_sale, values


def test_refresh_does_not_reread_processed_sales(spark, warehouse, tmp_path):
    sales_table = warehouse.table(SALES_WEEKLY)
    sales_table.append(make_df(spark, [make_sale(seller_id_mode="Z")]))
    refresh.refresh_derived_tables(warehouse)
    assert sales_table.compact(max_folders=0)
    for file in (tmp_path / "warehouse" / SALES_WEEKLY.name).rglob("*.parquet"):
        file.write_text("made unreadable for this test")

    sales_table.append(make_df(spark, [make_sale(week="2", seller_id_mode="Y")]))
    refresh.refresh_derived_tables(warehouse)
    assert values(warehouse.table(WEEKLY_FACT).read(), "seller_id") == ["Y", "Z"]
    assert values(warehouse.table(PRODUCT_DIM).read(), "seller_id") == ["Z"]


def test_refresh_handles_empty_warehouse_and_special_characters_in_path(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "odd [1] %41"))
    refresh.refresh_derived_tables(warehouse)
    for asin in "AB":
        warehouse.table(SALES_WEEKLY).append(make_df(spark, [make_sale(asin)]))
        refresh.refresh_derived_tables(warehouse)
    fact_df = warehouse.table(WEEKLY_FACT).read()
    assert values(fact_df, "asin", "start_date") == [("A", MONDAY), ("B", MONDAY)]
    assert values(warehouse.table(PRODUCT_DIM).read(), "asin") == ["A", "B"]
    assert [folder.name for folder in tmp_path.iterdir()] == ["odd [1] %41"]


@pytest.mark.parametrize(
    ("touched_only", "status"), [(False, UNCLEANED), (True, CLEANED)]
)
def test_only_full_refresh_resets_products_without_new_sales(
    spark, warehouse, touched_only, status
):
    sales_table = warehouse.table(SALES_WEEKLY)
    sales_table.append(
        make_df(spark, [make_sale("sold again"), make_sale("untouched")])
    )
    refresh.refresh_product_dim(warehouse)
    unify_brands(warehouse)

    sales_table.append(make_df(spark, [make_sale("sold again", 1)]))
    refresh.refresh_product_dim(warehouse, touched_only)
    assert values(warehouse.table(PRODUCT_DIM).read(), "asin", "data_type") == [
        ("sold again", UNCLEANED),
        ("untouched", status),
    ]
