"""Scaling tests that bound the scans, shuffles and memory use of large loads and writes."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallbook.catalog import (
    LOAD_LEDGER,
    SALES_STAGED,
    SALES_WEEKLY,
    WEEKLY_FACT,
    Field,
    TableSpec,
    failures_table_spec,
    rejects_of,
)
from stallbook.operators import joins
from stallbook.plans import ingest, loading
from stallbook.plans.ledger import pending_files, record_loads
from stallbook.plans.loading import LoadRules
from stallbook.plans.marts import upsert_weekly
from stallbook.schedule import finish_run, rows_added_by_file
from stallbook.sinks.tables import Table
from stallbook.sinks.writes import append_new_keys, upsert
from stallbook.sources import csv_files
from stallbook.sources.csv_files import scan_csv
from stallbook.sources.listing import discover_files
from stallbook.sources.snapshot import restore_table
from stallbook.streaming.files import stream_refresh
from stallbook.streaming.runner import staged_sales_stream
from stallbook.streaming.sales import accept_sales
from stallbook.warehouse import Warehouse
from tests.support import (
    write_feed_file,
    final_plan,
    make_df,
    make_sale,
    values,
    write_file,
)

RUN_AT = datetime(2025, 1, 16)
COUNT_RECORDS_RULES = LoadRules(count_records=True)
ITEMS_SPEC = TableSpec(
    "items",
    (Field("shop", "bigint"), Field("item", "bigint"), Field("note", "string")),
    key=("shop", "item"),
    partition_by="shop",
    folder="items/",
    updatable=True,
    audited=False,
)


def items(spark, count, shops=4, note="old"):
    return spark.range(count).selectExpr(
        f"id % {shops} AS shop", "id AS item", f"'{note}' AS note"
    )


def generate_sales(spark, count, weeks_later=0):
    asins = F.expr(f"explode(cast(sequence(1, {count}) AS array<string>))")
    return make_df(spark, [make_sale(weeks_later=weeks_later)]).withColumn(
        "asin", asins
    )


def collect_stage_metrics(spark, job_group, action):
    """Run `action` in `job_group` and return Spark's metrics for every stage in that group."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return list(map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids))


def test_partitioned_append_without_rebalance_does_not_buffer_rows(
    spark, warehouse, tmp_path
):
    df = items(spark, 1000)
    table = warehouse.table(ITEMS_SPEC)
    stages = collect_stage_metrics(
        spark, str(tmp_path), lambda: table.append(df, rebalance=False)
    )
    assert [stage.peakExecutionMemory() for stage in stages] == [0]
    assert values(table.read()) == values(df)


def test_restore_with_many_partitions_writes_one_file_per_partition(
    spark, warehouse, tmp_path
):
    df = items(spark, 2000, shops=70).repartition(spark.sparkContext.defaultParallelism)
    df.write.parquet(str(tmp_path / "items.parquet"))
    restore_table(warehouse, str(tmp_path), ITEMS_SPEC)
    restored_df = warehouse.table(ITEMS_SPEC).read()
    assert len(restored_df.inputFiles()) == 70
    assert values(restored_df) == values(df)


@pytest.mark.parametrize(("words", "most_passed"), [(1, 5000), (1 << 20, 510)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys_df = spark.range(0, 5000, 10).select(F.col("id").cast("int"))
    passed, excluded = (
        values(df, "id")
        for df in joins.split_by_bloom_filter(spark.range(5000), keys_df, ["id"])
    )
    assert set(range(0, 5000, 10)) <= set(passed) and len(passed) <= most_passed
    assert sorted(passed + excluded) == list(range(5000))


def test_upsert_does_not_shuffle_untouched_rows(spark, warehouse, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = warehouse.table(ITEMS_SPEC)
    updates_df = items(spark, 8, note="new")
    table.append(items(spark, 5000))
    stages = collect_stage_metrics(
        spark, str(tmp_path), lambda: upsert(table, updates_df, preserve=())
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert values(table.read().groupBy("note").count()) == [("new", 8), ("old", 4992)]


def test_only_key_columns_are_dictionary_encoded(spark, warehouse):
    table = warehouse.table(ITEMS_SPEC)
    table.append(items(spark, 1000, shops=1).withColumn("item", F.col("item") % 2))
    (file,) = Path(table.location.removeprefix("file:")).rglob("*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(index).has_dictionary_page for index in range(2)] == [
        True,
        False,
    ]


def test_many_small_files_are_opened_once(spark, landing):
    paths = [f"items/shop=1/{index:03}.csv" for index in range(500)]
    for path in paths:
        write_file(landing, path, f'item,note\n1,"two\nlines"\n\n2,{path}')
    records_df = scan_csv(
        discover_files(spark, str(landing), [ITEMS_SPEC]), str(landing)
    )
    assert not any(name.endswith(".csv") for name in records_df.inputFiles())
    first_records = [(path, 1, ["1", "two\nlines"]) for path in paths]
    assert values(records_df) == sorted(
        first_records + [(path, 2, ["2", path]) for path in paths]
    )


def test_multi_batch_load_scans_existing_keys_once(warehouse, landing, monkeypatch):
    for week in range(3):
        write_feed_file(
            landing,
            f"{week}.csv",
            [make_sale("A", price=week), make_sale("B", week, price=week)],
        )
    specs_read, original_read = [], Table.read

    def spy_read(table, *args):
        specs_read.append(table.spec)
        return original_read(table, *args)

    monkeypatch.setattr(Table, "read", spy_read)
    ingest.ingest_all(
        warehouse, str(landing), RUN_AT, [SALES_WEEKLY], LoadRules(files_per_batch=1)
    )
    assert specs_read.count(SALES_WEEKLY) == 1
    stored_rows = values(warehouse.table(SALES_WEEKLY).read(), "asin", "price")
    assert stored_rows == [("A", 0), ("B", 0), ("B", 1), ("B", 2)]


def test_single_scan_reports_all_truncated_files(warehouse, landing, monkeypatch):
    files = {
        name: write_feed_file(landing, f"{name}.csv", [make_sale(name)] * 1200)
        for name in "abc"
    }
    plan = ingest.plan_run(warehouse, str(landing), RUN_AT, [SALES_WEEKLY])
    # Simulate files being truncated after planning.
    files["a"].write_text("")
    files["b"].write_text(files["b"].read_text()[:-20])
    monkeypatch.setattr(
        loading, "unreadable_files", lambda *_: pytest.fail("searched again")
    )
    ingest.execute_plan(warehouse, str(landing), plan)
    failures_df = warehouse.table(failures_table_spec(SALES_WEEKLY)).read()
    assert values(failures_df, "right(path, 5)") == ["a.csv", "b.csv"]
    assert values(warehouse.table(SALES_WEEKLY).read(), "asin") == ["c"]


@pytest.mark.parametrize(("keeps_changing", "scans"), [(False, 1), (True, 2)])
def test_truncated_file_triggers_rescan_only_if_it_keeps_changing(
    warehouse, landing, monkeypatch, keeps_changing, scans
):
    # The edge-case records and the truncation are synthetic.
    edge_cases = [
        make_sale("A", name="two\nlines"),
        make_sale("A"),
        make_sale("\\N"),
        make_sale("B", end_date="soon"),
    ]
    truncated = write_feed_file(
        landing,
        "a.csv",
        [make_sale("A", name="lost"), *edge_cases, make_sale("C", name="cut\noff")],
    )
    write_feed_file(landing, "b.csv", edge_cases)
    write_feed_file(landing, "c.csv", [])
    plan = ingest.plan_run(warehouse, str(landing), RUN_AT, [SALES_WEEKLY])
    truncated.write_text(truncated.read_text().partition("off")[0])
    scan_calls = []

    def spy_scan_csv(files_df, *args):
        scan_calls.append(files_df)
        try:
            return scan_csv(files_df, *args)
        finally:
            if keeps_changing:
                truncated.write_text("other\n" * 100)

    monkeypatch.setattr(loading, "scan_csv", spy_scan_csv)
    ingest.execute_plan(warehouse, str(landing), plan)
    stored_rows = values(warehouse.table(SALES_WEEKLY).read(), "asin", "name")
    assert stored_rows == [("", None), ("A", "two\nlines")]
    rejects_df = warehouse.table(rejects_of(SALES_WEEKLY)).read()
    assert values(rejects_df, "right(path, 5)", "record_no") == [("b.csv", 4)]
    assert values(
        warehouse.table(failures_table_spec(SALES_WEEKLY)).read(), "right(path, 5)"
    ) == ["a.csv"]
    assert values(warehouse.table(LOAD_LEDGER).read(), "file_name") == [
        "b.csv",
        "c.csv",
    ]
    assert len(scan_calls) == scans


@pytest.mark.parametrize(
    ("per_scan", "emptied", "kept"), [(2, "a", ["b", "c"]), (3, "abc", [])]
)
def test_intact_files_load_regardless_of_where_scan_fails(
    warehouse, landing, monkeypatch, per_scan, emptied, kept
):
    monkeypatch.setattr(csv_files, "BROADCAST_FILES", per_scan)
    files = {
        name: write_feed_file(landing, f"{name}.csv", [make_sale(name)])
        for name in "abc"
    }
    plan = ingest.plan_run(warehouse, str(landing), RUN_AT, [SALES_WEEKLY])
    # Simulate files being truncated after planning.
    for name in emptied:
        files[name].write_text("")
    ingest.execute_plan(warehouse, str(landing), plan)
    assert values(warehouse.table(SALES_WEEKLY).read(), "asin") == kept
    assert values(warehouse.table(LOAD_LEDGER).read(), "left(file_name, 1)") == kept


def test_micro_batch_count_does_not_grow_with_backlog(warehouse, landing, tmp_path):
    for name in "ABC":
        write_feed_file(landing, f"{name}.csv", [make_sale(name)])
    rules = LoadRules(files_per_batch=1)
    stream_refresh(warehouse, str(landing), str(tmp_path / "progress"), rules)
    assert warehouse.table(SALES_WEEKLY).latest().number == 2
    assert values(warehouse.table(WEEKLY_FACT).read(), "asin") == list("ABC")


@pytest.mark.parametrize("match_folder", [False, True])
def test_find_pending_files_does_not_broadcast_ledger(
    spark, warehouse, landing, match_folder
):
    for name in ("old.csv", "new.csv"):
        write_feed_file(landing, name, [make_sale()])
    files_df = discover_files(spark, str(landing))
    ledger = warehouse.table(LOAD_LEDGER)
    loaded_df = files_df.filter("file_name = 'old.csv'").withColumn(
        "loaded_at", F.col("modified_at")
    )
    record_loads(ledger, loaded_df)
    pending_df = pending_files(files_df, ledger.read(), match_folder)
    assert "Broadcast" not in final_plan(pending_df)
    assert values(pending_df, "file_name") == ["new.csv"]


def test_append_does_not_broadcast_existing_keys(spark, warehouse, monkeypatch):
    table = warehouse.table(ITEMS_SPEC)
    table.append(items(spark, 1000))
    monkeypatch.setattr(table, "append", lambda df: df)
    added_df = append_new_keys(table, items(spark, 1002))
    assert "Broadcast" not in final_plan(added_df)
    assert values(added_df, "item") == [1000, 1001]


def test_restore_respects_session_limit_on_concurrent_writers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", 0)
    df = items(spark, 2000).repartition(spark.sparkContext.defaultParallelism)
    df.write.parquet(str(tmp_path / "items.parquet"))
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    restore_table(warehouse, str(tmp_path), ITEMS_SPEC)
    restored_df = warehouse.table(ITEMS_SPEC).read()
    assert len(restored_df.inputFiles()) == 4
    assert values(restored_df) == values(df)


def test_micro_batch_does_not_shuffle_unrelated_keys(
    spark, warehouse, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = warehouse.table(SALES_WEEKLY)
    input_dir = str(tmp_path / "inbox")
    asins = F.expr("explode(cast(sequence(1, 5000) AS array<string>))")
    table.append(make_df(spark, [make_sale(price=1)]).withColumn("asin", asins))
    make_df(
        spark, [make_sale("7", price=2), make_sale("new", price=2)], SALES_STAGED
    ).write.parquet(input_dir)
    job_groups = []

    def capture_job_group(*_):
        job_groups.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))

    stream_df = staged_sales_stream(spark, input_dir)
    accept_sales(warehouse, stream_df, str(tmp_path / "progress"), [capture_job_group])
    stages = collect_stage_metrics(spark, *job_groups, lambda: None)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert values(table.read().groupBy("price").count()) == [(1, 5000), (2, 1)]
    assert values(table.read().filter("price = 2"), "asin") == ["new"]


def test_rows_added_by_file_does_not_scan_historical_data(
    spark, warehouse, landing, tmp_path
):
    upsert_weekly(warehouse, generate_sales(spark, 5000))
    warehouse.table(SALES_WEEKLY).append(generate_sales(spark, 5000, weeks_later=-1))
    # The run overwrites this backfilled row, so its week is rewritten instead of appended to.
    upsert_weekly(
        warehouse, make_df(spark, [make_sale("B", 1, week="02", seller_id_mode="X")])
    )
    write_feed_file(
        landing,
        "a.csv",
        [make_sale("A", seller_id_mode="X|Y|X"), make_sale("A"), make_sale("\\N")],
    )
    write_feed_file(
        landing, "b.csv", [make_sale("A"), make_sale("B", 1, seller_id_mode="X|Y")]
    )
    write_feed_file(landing, "c.csv", [])
    plan = ingest.plan_run(warehouse, str(landing), RUN_AT, rules=COUNT_RECORDS_RULES)
    counts_df = rows_added_by_file(
        warehouse, finish_run(warehouse, str(landing), plan, COUNT_RECORDS_RULES)
    )
    assert values(
        counts_df, "run_at", "right(path, 5)", "rows_added", "fact_rows_added"
    ) == [
        (RUN_AT, "a.csv", 2, 3),
        (RUN_AT, "b.csv", 1, 2),
        (RUN_AT, "c.csv", 0, 0),
    ]
    stages = collect_stage_metrics(spark, str(tmp_path), counts_df.collect)
    assert sum(stage.inputRecords() for stage in stages) < 100


def test_counting_records_does_not_rescan_existing_keys(
    spark, warehouse, landing, tmp_path
):
    # The duplicate rows and null keys are synthetic.
    table = warehouse.table(SALES_WEEKLY)
    table.append(
        generate_sales(spark, 5000).union(
            make_df(spark, [make_sale("7"), make_sale(None)])
        )
    )
    write_feed_file(
        landing,
        "a.csv",
        [make_sale("7"), make_sale("A"), make_sale("A"), make_sale("\\N")],
    )
    write_feed_file(landing, "b.csv", [make_sale("A"), make_sale("8")])
    write_feed_file(landing, "c.csv", [make_sale("B", end_date="soon")])
    write_feed_file(landing, "d.csv", [])
    plan = ingest.plan_run(warehouse, str(landing), RUN_AT, [SALES_WEEKLY])
    reports = []

    def load():
        reports.append(
            ingest.execute_plan(warehouse, str(landing), plan, COUNT_RECORDS_RULES)
        )

    stages = collect_stage_metrics(spark, str(tmp_path), load)
    columns = "right(path, 5)", "records", "rejected", "duplicates", "added"
    assert values(reports[0].by_file(), *columns) == [
        ("a.csv", 4, 0, 2, 2),
        ("b.csv", 2, 0, 2, 0),
        ("c.csv", 1, 1, 0, 0),
        ("d.csv", 0, 0, 0, 0),
    ]
    assert table.read().count() == 5004
    assert 5000 < sum(stage.inputRecords() for stage in stages) < 6000


def test_per_file_counts_use_one_shuffle_and_no_join(warehouse, landing, monkeypatch):
    write_feed_file(
        landing,
        "a.csv",
        [make_sale("A"), make_sale("A"), make_sale("B", end_date="soon")],
    )
    plans = []
    original_checkpoint = loading.checkpoint

    def spy_checkpoint(df):
        if "duplicates" in df.columns:
            plans.append(final_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(loading, "checkpoint", spy_checkpoint)
    report = ingest.ingest_all(
        warehouse, str(landing), RUN_AT, [SALES_WEEKLY], COUNT_RECORDS_RULES
    )
    assert values(report.by_file().drop("path", "table_name")) == [
        ("loaded", 3, 1, 1, 1)
    ]
    assert [(plan.count("Exchange"), plan.count("Join")) for plan in plans] == [(1, 0)]
