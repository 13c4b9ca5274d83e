"""Tests that streaming matches batch results across micro-batch splits, restarts and failures."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from stallbook.catalog import (
    CURRENT_LISTINGS,
    LOAD_LEDGER,
    SALES_STAGED,
    SALES_WEEKLY,
    SELLER_TOTALS,
)
from stallbook.plans import loading
from stallbook.plans.ingest import ingest_all
from stallbook.plans.marts import upsert_weekly
from stallbook.plans.refresh import refresh_product_dim
from stallbook.queries.statements import duckdb_sql
from stallbook.sinks.tables import Table
from stallbook.sources.snapshot import read_table
from stallbook.streaming import sales
from stallbook.streaming.files import FeedStream
from stallbook.streaming.replay import replay_deliveries
from stallbook.streaming.runner import staged_sales_stream
from tests.support import (
    LOADED_AT,
    MONDAY,
    DEFAULT_FOLDER,
    assert_same_result,
    write_feed_file,
    make_df,
    run_sql,
    make_sale,
    values,
)


def inject_append_failures(monkeypatch, table_name):
    """Fail the table's next two appends: the first before writing, the second after writing."""
    original_append = Table.append
    failure_points = ["after", "before"]

    def flaky_append(table, *args):
        if table.spec.name != table_name or not failure_points:
            return original_append(table, *args)
        if failure_points.pop() == "after":
            original_append(table, *args)
        raise OSError("storage is down")

    monkeypatch.setattr(Table, "append", flaky_append)


def run_with_expected_failures(run, num_failures):
    for _ in range(num_failures):
        with pytest.raises(StreamingQueryException, match="storage is down"):
            run()
    run()


def replay(warehouse, snapshot, tmp_path, job, num_failures=0, **options):
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "progress")

    def run():
        job(
            warehouse,
            staged_sales_stream(warehouse.spark, input_dir),
            checkpoint_dir,
            **options
        )

    for index in replay_deliveries(
        read_table(warehouse.spark, snapshot, SALES_STAGED), input_dir, 3
    ):
        run_with_expected_failures(run, num_failures if index == 1 else 0)


def assert_table_matches_query(warehouse, spec, snapshot, query_name):
    actual_df = warehouse.table(spec).read().drop("source_path", "line_no")
    assert_same_result(actual_df, run_sql(snapshot, duckdb_sql(query_name)))


def test_seller_totals_count_retried_batch_once(
    warehouse, awkward_snapshot, tmp_path, monkeypatch
):
    inject_append_failures(monkeypatch, SALES_WEEKLY.name)
    callbacks = [sales.update_seller_totals]
    replay(
        warehouse,
        awkward_snapshot,
        tmp_path,
        sales.accept_sales,
        2,
        followers=callbacks,
    )
    assert_table_matches_query(
        warehouse, SELLER_TOTALS, awkward_snapshot, "stream_seller_totals"
    )


def test_seller_totals_update_incrementally(spark, warehouse):
    for batch_id, sellers in [("1", "X|Y"), ("2", "X"), ("2", "X")]:
        accepted_df = make_df(spark, [make_sale(seller_id_mode=sellers, revenue=10)])
        sales.update_seller_totals(warehouse, accepted_df, [str(MONDAY)], batch_id)
    assert not warehouse.table(SALES_WEEKLY).partitions()
    totals_df = warehouse.table(SELLER_TOTALS).read()
    assert values(totals_df, "seller_id", "fact_rows", "revenue") == [
        ("X", 2, 15),
        ("Y", 1, 5),
    ]


def test_current_listings_handle_out_of_order_and_duplicate_deliveries(
    spark, warehouse, awkward_snapshot, tmp_path
):
    staged_df = read_table(spark, awkward_snapshot, SALES_STAGED)
    input_dir = str(tmp_path / "inbox")
    for predicate in ("year(created_datetime) = 2025", "line_no < 100", "true"):
        staged_df.filter(predicate).write.mode("append").parquet(input_dir)
        stream_df = staged_sales_stream(spark, input_dir)
        sales.keep_current_listings(warehouse, stream_df, str(tmp_path / "progress"))
    assert_table_matches_query(
        warehouse, CURRENT_LISTINGS, awkward_snapshot, "stream_current_listings"
    )


def test_stream_processes_all_pending_files_and_skips_loaded_files(
    warehouse, landing, tmp_path, monkeypatch, settings
):
    write_feed_file(landing, "loaded.csv", [make_sale("loaded")])
    ingest_all(warehouse, str(landing), LOADED_AT, [SALES_WEEKLY])
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    write_feed_file(
        landing, "large.csv", [make_sale(str(index)) for index in range(1000)]
    )
    write_feed_file(landing, "shallow.csv", [make_sale("shallow")], "marketplace=us")
    write_feed_file(landing, "_12:00.csv", [make_sale("hidden")])

    streamed = []
    parsed = []
    original_load_batch = FeedStream._load_batch
    original_scan_csv = loading.scan_csv

    def spy_load_batch(stream, admitted, files_df):
        streamed.extend(values(files_df, "file_name"))
        return original_load_batch(stream, admitted, files_df)

    def spy_scan_csv(files_df, *args):
        parsed.extend(values(files_df, "file_name"))
        return original_scan_csv(files_df, *args)

    monkeypatch.setattr(FeedStream, "_load_batch", spy_load_batch)
    monkeypatch.setattr(loading, "scan_csv", spy_scan_csv)
    assert FeedStream(
        warehouse, str(landing), SALES_WEEKLY, str(tmp_path / "progress")
    ).run()
    assert streamed == parsed == ["_12:00.csv", "large.csv", "shallow.csv"]
    assert warehouse.table(SALES_WEEKLY).read().count() == 1003


def test_resumed_stream_loads_late_files_and_reused_names_once_unblocked(
    warehouse, landing, tmp_path
):
    def run():
        return FeedStream(
            warehouse, str(landing), SALES_WEEKLY, str(tmp_path / "progress")
        ).run()

    assert run()
    write_feed_file(landing, "data.csv", [make_sale("A")])
    assert run()

    old_mtime = datetime(2020, 1, 1)
    late_file = write_feed_file(
        landing, "data.csv", [make_sale("B")], DEFAULT_FOLDER.replace("=02", "=01")
    )
    os.utime(late_file, (0, old_mtime.replace(tzinfo=timezone.utc).timestamp()))
    write_feed_file(landing, "bad.csv", [], header=["asin"])
    assert not run()
    assert values(warehouse.table(SALES_WEEKLY).read(), "asin") == ["A"]

    write_feed_file(landing, "bad.csv", [])
    assert run()
    created_by_asin = dict(
        values(warehouse.table(SALES_WEEKLY).read(), "asin", "created_datetime")
    )
    assert created_by_asin.keys() == {"A", "B"} and created_by_asin["B"] == old_mtime
    assert warehouse.table(LOAD_LEDGER).read().count() == 3
