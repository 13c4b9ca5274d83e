"""Tests for feed ingestion and scheduled runs: deduplication, validation and failure recovery."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext

from stallbook import schedule
from stallbook.catalog import (
    LOAD_LEDGER,
    PRODUCT_DIM,
    QUARANTINE,
    SALES_LATEST,
    SALES_WEEKLY,
    TABLES,
    WEEKLY_FACT,
    Field,
    TableSpec,
    failures_table_spec,
    rejects_of,
)
from stallbook.plans import ingest, loading, refresh
from stallbook.plans.loading import SAFE_RULES, STANDARD_RULES, LoadRules
from tests.support import DEFAULT_FOLDER, write_feed_file, make_sale, values, write_file

FIRST_RUN = datetime(2025, 1, 16)
SECOND_RUN = datetime(2025, 1, 19)
NEXT_FOLDER = DEFAULT_FOLDER.replace("week=02", "week=03")
LATEST_FOLDER = "marketplace=us/root_category_id=10"
HEADER = list(SALES_WEEKLY.declared[4:])


def load(
    warehouse, landing, run_at=FIRST_RUN, rules=STANDARD_RULES, feeds=(SALES_WEEKLY,)
):
    return ingest.ingest_all(warehouse, str(landing), run_at, feeds, rules)


def stored(warehouse, spec, *columns):
    return values(warehouse.table(spec).read(), *columns)


def data_files(warehouse):
    return set(Path(warehouse.location.removeprefix("file:")).rglob("*.parquet"))


def fail(*_args, **_options):
    raise OSError("storage is down")


@pytest.mark.parametrize("files_per_batch", [100, 1])
def test_deduplication_keeps_first_record_per_coerced_key(
    warehouse, landing, files_per_batch
):
    write_feed_file(
        landing, "a.csv", [make_sale("A", price=3), make_sale("C", price=4)]
    )
    write_feed_file(
        landing,
        "B.csv",
        [make_sale("A", price=1), make_sale("A", start_date="2025-01-06 10:00:00")],
    )
    load(warehouse, landing, rules=LoadRules(files_per_batch=files_per_batch))
    assert stored(
        warehouse, SALES_WEEKLY, "asin", "week", "price", "created_datetime"
    ) == [
        ("A", "02", 1, FIRST_RUN),
        ("C", "02", 4, FIRST_RUN),
    ]


def test_invalid_header_blocks_only_its_own_feed(warehouse, landing):
    write_feed_file(landing, "good.csv", [make_sale()])
    write_feed_file(landing, "bad.csv", [make_sale()], header=HEADER[1:])
    write_feed_file(landing, "good.csv", [make_sale()], LATEST_FOLDER, SALES_LATEST)
    write_feed_file(landing, "no rows.csv", [], LATEST_FOLDER, SALES_LATEST)
    write_feed_file(
        landing, "stray.csv", [make_sale("B")], f"{LATEST_FOLDER}/batch=2", SALES_LATEST
    )
    report = load(warehouse, landing, feeds=(SALES_WEEKLY, SALES_LATEST))
    assert values(report.by_feed()) == [
        ("sales_latest", 3, 0, 3, 0, True, 2, 1, 1),
        ("sales_weekly", 2, 0, 2, 1, False, 0, 0, 0),
    ]
    assert stored(warehouse, LOAD_LEDGER, *LOAD_LEDGER.key) == [
        ("sales_latest", "us", 10, 0, "0", "good.csv"),
        ("sales_latest", "us", 10, 0, "0", "no rows.csv"),
    ]


def test_safe_rules_load_files_skipped_by_standard_rules(warehouse, landing):
    write_feed_file(landing, "data.csv", [make_sale("A")])
    load(warehouse, landing)
    write_feed_file(
        landing,
        "data.csv",
        [make_sale("reused", 1, price=7)],
        NEXT_FOLDER,
        header=HEADER[::-1],
    )
    write_feed_file(landing, "bare.csv", [make_sale("bare", price=8)], folder="")
    assert values(
        load(warehouse, landing).by_feed(), "pending_files", "rows_added"
    ) == [(1, 0)]
    load(warehouse, landing, rules=SAFE_RULES)
    assert stored(warehouse, SALES_WEEKLY, "asin", "price") == [
        ("A", None),
        ("bare", 8),
        ("reused", 7),
    ]


def test_quarantine_reconciles_record_counts_and_loads_corrected_file(
    warehouse, landing
):
    rules = LoadRules(quarantine=True, count_records=True)
    write_feed_file(
        landing,
        "good.csv",
        [make_sale("A"), make_sale("A"), make_sale("B", end_date="soon")],
    )
    invalid_file = write_feed_file(
        landing, "bad.csv", [make_sale("C")], header=[*HEADER[1:], "asin", "extra"]
    )
    report = load(warehouse, landing, rules=rules)
    assert values(report.by_file().drop("path", "table_name")) == [
        ("loaded", 3, 1, 1, 1),
        ("quarantined", None, None, None, None),
    ]
    assert stored(warehouse, QUARANTINE, "reason") == [
        "missing_names: start_date; extra_names: extra; repeated_names: asin"
    ]
    quarantined_file = (
        landing.parent
        / "warehouse"
        / ingest.QUARANTINE_FOLDER
        / invalid_file.relative_to(landing)
    )
    assert quarantined_file.read_bytes() == invalid_file.read_bytes()

    write_feed_file(landing, "bad.csv", [make_sale("C")])
    load(warehouse, landing, SECOND_RUN, replace(rules, count_records=False))
    assert stored(warehouse, SALES_WEEKLY, "asin") == ["A", "C"]


def test_task_retries_do_not_duplicate_rows_or_counts(warehouse, landing, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def inject_task_failure(step):
        def wrapper(*args, **kwargs):
            df = step(*args, **kwargs)
            return df.mapInArrow(fail_first_attempt, df.schema)

        return wrapper

    monkeypatch.setattr(
        ingest, "validate_headers", inject_task_failure(ingest.validate_headers)
    )
    monkeypatch.setattr(loading, "scan_csv", inject_task_failure(loading.scan_csv))
    monkeypatch.setattr(loading, "new_keys", inject_task_failure(loading.new_keys))
    write_feed_file(
        landing,
        "a.csv",
        [
            make_sale("A", price=1),
            make_sale("A", price=2),
            make_sale("B", end_date="soon"),
        ],
    )
    report = load(warehouse, landing, rules=LoadRules(count_records=True))
    assert values(report.by_file().drop("path", "table_name")) == [
        ("loaded", 3, 1, 1, 1)
    ]
    assert values(report.by_feed(), "rows_added") == [1]
    assert stored(warehouse, SALES_WEEKLY, "asin", "price") == [("A", 1)]
    assert stored(warehouse, rejects_of(SALES_WEEKLY), "record_no") == [3]


def test_failed_feed_stays_pending_while_others_complete(
    warehouse, landing, monkeypatch
):
    write_feed_file(landing, "a.csv", [make_sale()])
    write_feed_file(landing, "a.csv", [make_sale()], LATEST_FOLDER, SALES_LATEST)
    load_table = ingest.load_table
    monkeypatch.setattr(
        ingest,
        "load_table",
        lambda *args: fail() if SALES_WEEKLY in args else load_table(*args),
    )
    with pytest.raises(OSError):
        load(warehouse, landing, feeds=(SALES_WEEKLY, SALES_LATEST))
    assert stored(warehouse, LOAD_LEDGER, "table_name") == ["sales_latest"]


def corrupt_checksum(path):
    """Write an invalid checksum so that Hadoop reads fail while the header remains readable."""
    path.with_name(f".{path.name}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4, "big") + bytes(4)
    )


def test_corrupt_file_is_reported_and_retried_without_blocking_others(
    spark, warehouse, landing
):
    def run_pipeline(run_at):
        summary_df = schedule.scheduled_run(
            spark, str(landing), warehouse.location, run_at
        )
        return values(summary_df.filter("status != 'ok'"), "table_name", "status")

    rows = [make_sale("A"), make_sale("B", price=1), make_sale("C", end_date="soon")]
    corrupt_file = write_feed_file(landing, "a.csv", rows)
    corrupt_checksum(corrupt_file)
    write_feed_file(landing, "b.csv", [make_sale("B", price=2)])
    assert run_pipeline(FIRST_RUN) == [("sales_weekly", "incomplete")]
    assert stored(warehouse, LOAD_LEDGER, "file_name") == ["b.csv"]
    assert (
        stored(warehouse, WEEKLY_FACT, "asin")
        == stored(warehouse, PRODUCT_DIM, "asin")
        == ["B"]
    )
    assert stored(warehouse, rejects_of(SALES_WEEKLY)) == []
    assert stored(
        warehouse, failures_table_spec(SALES_WEEKLY), "path", "left(error, 9)"
    ) == [(str(corrupt_file.relative_to(landing)), "read 0 of")]

    corrupt_file.with_name(".a.csv.crc").unlink()
    assert run_pipeline(SECOND_RUN) == []
    assert stored(warehouse, WEEKLY_FACT, "asin", "price") == [("A", None), ("B", 2)]


def test_files_deleted_or_truncated_after_validation_fail_in_isolation(
    warehouse, landing
):
    files = {
        name: write_feed_file(landing, f"{name}.csv", [make_sale(name)])
        for name in ("a", "b", "_c", "d")
    }
    plan = ingest.plan_run(warehouse, str(landing), FIRST_RUN, [SALES_WEEKLY])
    files["a"].unlink()
    files["b"].write_text("")
    files["_c"].write_text(files["_c"].read_text()[:-20])
    report = ingest.execute_plan(warehouse, str(landing), plan)
    outcomes = values(report.triage.files, "file_name", "outcome", "error IS NOT NULL")
    expected_failures = [(f"{name}.csv", "failed", True) for name in ("_c", "a", "b")]
    assert outcomes == [*expected_failures, ("d.csv", "loaded", False)]
    assert stored(warehouse, SALES_WEEKLY, "asin") == ["d"]


def test_new_feed_requires_only_a_table_spec(warehouse, landing):
    fields = (
        Field("shop", "string", 3),
        Field("item", "int"),
        Field("stocked", "boolean"),
    )
    stock_spec = TableSpec("stock", fields, key=("shop", "item"), folder="stock/")
    write_file(landing, "stock/shop=north/a.csv", "item,stocked\n1,true\n1.4,0\n\\N,\n")
    load(warehouse, landing, feeds=[stock_spec])
    assert stored(warehouse, stock_spec, *stock_spec.declared) == [
        ("nor", 0, False),
        ("nor", 1, True),
    ]


def test_scheduled_runs_write_incrementally(spark, warehouse, landing, monkeypatch):
    def run_pipeline():
        return schedule.scheduled_run(
            spark, str(landing), warehouse.location, FIRST_RUN
        )

    write_feed_file(
        landing, "a.csv", [make_sale("A", revenue="100", seller_id_mode="X|Y|Z")]
    )
    summary = {row.table_name: tuple(row)[1:] for row in run_pipeline().collect()}
    assert set(summary) == {spec.name for spec in TABLES}
    assert summary["weekly_fact"] == ("ok", 0, 3, Decimal("99.99"))
    assert summary["sales_latest"] == ("ok", 0, 0, None)

    initial_files = data_files(warehouse)
    run_pipeline()
    assert data_files(warehouse) == initial_files

    write_feed_file(
        landing,
        "b.csv",
        [make_sale("A", 1, revenue="5", seller_id_mode="Z")],
        NEXT_FOLDER,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="is down"):
        patch.setattr(refresh, "upsert_weekly", fail)
        run_pipeline()
    run_pipeline()
    assert stored(warehouse, WEEKLY_FACT, "week") == ["02", "02", "02", "03"]
    sellers = stored(warehouse, PRODUCT_DIM, "seller_id", "seller_num")
    assert sellers == [("X", 3), ("Y", 3), ("Z", 1)]
    new_files = data_files(warehouse) - initial_files
    assert not any(
        {"weekly_fact", "start_date=2025-01-06"} <= set(f.parts) for f in new_files
    )
