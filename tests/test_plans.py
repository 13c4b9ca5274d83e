"""Test the physical plan properties required to scale to large datasets."""

import re

import pytest

from stallbook.catalog import CATEGORY_TREE, SALES_WEEKLY
from stallbook.operators.columns import coerce_types
from stallbook.operators.joins import lookup_join
from stallbook.operators.keys import new_keys
from stallbook.plans import marts
from stallbook.queries import sellers
from stallbook.queries.registry import named_queries
from stallbook.reports.categories import category_tree_check
from stallbook.scratch import checkpoint
from stallbook.sources.csv_files import attach_partitions, read_headers, scan_csv
from stallbook.sources.listing import discover_files
from stallbook.sources.snapshot import read_table, restore_tables
from tests.support import write_feed_file, final_plan, make_sale

REPORT_MODULES = ("categories", "products", "quality", "sellers")
REPORTS = {
    name: f
    for name, f in named_queries().items()
    if f.__module__.endswith(REPORT_MODULES)
}
TINY_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def sales(spark, small_snapshot, settings):
    """Return weekly sales with automatic broadcast joins disabled to simulate large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return read_table(spark, small_snapshot, SALES_WEEKLY)


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_weekly_fact_uses_single_codegen_stage(sales):
    plan = final_plan(marts.build_weekly_fact(sales))
    assert count_shuffles(plan) == 0
    assert all(
        "*(1)" in line or "FileScan" in line for line in plan.strip().splitlines()
    )


def test_product_dim_shuffles_once_after_partial_window_group_limit(sales):
    plan = final_plan(marts.build_product_dim(sales))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_new_keys_shuffles_each_side_once(sales):
    assert (
        count_shuffles(final_plan(new_keys(sales, sales, SALES_WEEKLY.key, ["name"])))
        == 2
    )


def test_csv_scan_and_type_coercion_stay_below_jit_method_size_limit(
    spark, landing, capsys
):
    """The JVM skips JIT compilation for methods over 8000 bytes, making them several times slower."""
    write_feed_file(landing, "a.csv", [make_sale()])
    files_df = read_headers(discover_files(spark, str(landing)), str(landing))
    raw_df = attach_partitions(
        scan_csv(files_df, str(landing)), files_df, SALES_WEEKLY, file_count=1
    )
    typed_df = coerce_types(raw_df, SALES_WEEKLY)
    typed_df.collect()
    typed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, small_snapshot, capsys, name
):
    REPORTS[name](spark, small_snapshot).explain()
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python", capsys.readouterr().out
    )


def test_reports_prune_unused_columns(spark, small_snapshot, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = final_plan(sellers.top_sellers(spark, small_snapshot))
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    expected = {"marketplace", "root_category_id", "asin", "revenue", "seller_id_mode"}
    assert {
        column for schema in schemas for column in re.findall(r"(\w+):", schema)
    } == expected


def test_write_lists_only_affected_partitions(spark, small_snapshot, sales):
    table = restore_tables(spark, small_snapshot, [SALES_WEEKLY]).table(SALES_WEEKLY)
    week_start = sales.first().start_date
    affected_partitions = table.partitions_touched_by(
        sales.filter(sales.start_date == week_start)
    )
    files = table.read(affected_partitions).inputFiles()
    assert files and all(f"start_date={week_start}" in file for file in files)


def test_category_tree_check_uses_skew_join_for_hot_parent_key(spark, settings):
    settings(
        TINY_PARTITION_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    column_exprs = {
        "category_id": "id",
        "preceding_category_id": "if(id % 3 = 0, 0, id - 1)",
        "path_by_id": "md5(string(id))",
    }
    select_exprs = (
        f"{column_exprs.get(name, 1)} AS {name}" for name in CATEGORY_TREE.declared
    )
    tree_df = checkpoint(spark.range(0, 30_000, 1, 8).selectExpr(*select_exprs))
    assert "skew=true" in final_plan(category_tree_check(tree_df))


def test_lookup_join_splits_skewed_partition(spark, settings):
    settings(TINY_PARTITION_SETTINGS)
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id))"
    )
    counts_df = skewed_df.groupBy("k").count()
    assert "skew=true" not in final_plan(skewed_df.join(counts_df, "k"))
    assert "skew=true" in final_plan(lookup_join(skewed_df, counts_df, ["k"]))
