"""Tests for listing and reading landing files. Records must round-trip exactly."""

import random
import re

import pytest
from pyspark import TaskContext

from stallbook.catalog import LANDING_FILES, Field, TableSpec
from stallbook.scratch import checkpoint
from stallbook.sources import csv_files, file_tasks
from stallbook.sources.csv_files import attach_partitions, read_headers, scan_csv
from stallbook.sources.listing import discover_files, load_order
from stallbook.sources.snapshot import unpack_files
from tests.awkward import as_csv
from tests.support import final_plan, make_df, values, write_file

NOTES_SPEC = TableSpec(
    "notes",
    tuple(Field(name, "string") for name in "kabc"),
    key=("k", "a"),
    folder="notes/",
)
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def load_manifest(spark, landing):
    return checkpoint(
        read_headers(discover_files(spark, str(landing), [NOTES_SPEC]), str(landing))
    )


def scan_landing_records(spark, landing):
    return scan_csv(load_manifest(spark, landing), str(landing))


def test_missing_landing_folder_returns_no_records(spark, landing):
    assert scan_landing_records(spark, landing).isEmpty()


def test_lists_csv_files_recursively(spark, landing):
    expected_paths = [
        "B.csv",
        "_a.csv",
        "k=1/.b.csv",
        "k=1/x/y/z/a.csv",
        "Ｚ.csv",
        "🎁.csv",
    ]
    for path in [
        *expected_paths,
        "a.CSV",
        "a.csv.gz",
        "_SUCCESS",
        "d.csv/part",
        "../notes_old/a.csv",
    ]:
        write_file(landing, f"notes/{path}", "")
    files_df = load_order(discover_files(spark, str(landing), [NOTES_SPEC]))
    assert values(files_df, "load_order", "path") == [
        (position, f"notes/{path}")
        for position, path in enumerate(expected_paths, start=1)
    ]


def test_only_valid_partition_paths_are_loadable(spark, landing):
    cases = {
        "k=1": True,
        "k=1/retry": True,
        "x": False,
        "k=1=2": False,
        "k=1/k=2": False,
    }
    cases |= {"K=1": False, "k=1/batch=2": False}
    for folder in cases:
        write_file(landing, f"notes/{folder}/f.csv", "")
    actual = dict(
        values(discover_files(spark, str(landing), [NOTES_SPEC]), "path", "loadable")
    )
    assert actual == {
        f"notes/{folder}/f.csv": loadable for folder, loadable in cases.items()
    }


def test_header_is_read_from_first_record(spark, landing):
    cases = {
        "": [],
        "\n\r\n": [],
        '\ufeff"a", b,\r\n1': ["a", " b", ""],
        '\n"x\n""y"': ['x\n"y'],
    }
    for file_index, content in enumerate(cases):
        write_file(landing, f"notes/{file_index}.csv", content)
    headers = [
        header for _, header in values(load_manifest(spark, landing), "path", "header")
    ]
    assert headers == list(cases.values())


@pytest.mark.parametrize(
    "split_bytes", [1 << 20, 100, 7], ids=["whole", "ranges", "tiny ranges"]
)
def test_records_round_trip_across_csv_format_variants(
    spark, tmp_path, settings, split_bytes
):
    settings({MAX_PARTITION_BYTES_KEY: split_bytes})
    rng = random.Random(3)
    landing = tmp_path / "a b+%41[c]é"
    expected = []
    fragments = ["x", "é🎁", " ", ",", '"', "\n", "\r\n", "\rx", "\\", "#", '","', "\0"]
    for file_index in range(min(60, split_bytes)):
        prefix = rng.choice(["", "_", "{a,b} %20+", "_spark_metadata/"])
        path = f"notes/k=1/{prefix}{file_index:02}.csv"
        records = [
            [
                "".join(rng.choices(fragments, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 5))
            ]
            for _ in range(rng.randrange(25))
        ]
        content = "\ufeff" * rng.randrange(2) + as_csv(rng, [list("abc"), *records])
        write_file(landing, path, content)
        expected += [
            (path, record_no, record[:3])
            for record_no, record in enumerate(records, start=1)
        ]
    records_df = scan_landing_records(spark, landing)
    assert values(records_df, "path", "record_no", "fields") == sorted(expected)


@pytest.mark.parametrize("split_bytes", [1 << 20, 16])
def test_quote_inside_unquoted_field_is_literal(spark, landing, settings, split_bytes):
    settings({MAX_PARTITION_BYTES_KEY: split_bytes})
    write_file(
        landing, "notes/k=1/f.csv", 'a,b,c\n1,12" nail,x\n2,"two\nlines",y\n3,z,z\n'
    )
    assert values(scan_landing_records(spark, landing), "fields") == [
        ["1", '12" nail', "x"],
        ["2", "two\nlines", "y"],
        ["3", "z", "z"],
    ]


@pytest.mark.parametrize("more_rows", [0, 500_000], ids=["small", "large"])
def test_parses_quoted_carriage_returns_and_wide_records_at_any_file_size(
    spark, landing, more_rows
):
    wide_record = ",".join(['"w"'] * 70_003)
    content = (
        f'a,b,c\n1,2,"end\r"\n"\r"\n{wide_record}\n' + "some,more,text\n" * more_rows
    )
    write_file(landing, "notes/k=1/f.csv", content + "3,4,5")
    records_df = scan_landing_records(spark, landing).filter("fields[0] != 'some'")
    assert values(records_df, "record_no", "fields") == [
        (1, ["1", "2", "end\r"]),
        (2, ["\r"]),
        (3, list("www")),
        (4 + more_rows, list("345")),
    ]
    assert not re.search("Python|Arrow|ShuffleQueryStage", final_plan(records_df))


def test_scan_fails_instead_of_misnumbering_when_splits_change(
    spark, landing, settings
):
    write_file(landing, "notes/k=1/f.csv", "a,b,c\n" + "1,2,3\n" * 2000)
    files_df = load_manifest(spark, landing)
    raw_df = attach_partitions(
        scan_csv(files_df, str(landing)), files_df, NOTES_SPEC, file_count=1
    )
    settings({MAX_PARTITION_BYTES_KEY: 5000})
    with pytest.raises(Exception, match="split anew"):
        raw_df.collect()


def test_subtree_listing_is_distributed_across_tasks(spark, landing, monkeypatch):
    list_entries = file_tasks.list_entries

    def list_with_partition_id_as_size(*args):
        for batch in list_entries(*args):
            partition_id_column = [TaskContext.get().partitionId()] * len(batch)
            yield batch.set_column(2, "size_bytes", partition_id_column).cast(
                batch.schema
            )

    monkeypatch.setattr(file_tasks, "list_entries", list_with_partition_id_as_size)
    for week in range(400):
        write_file(landing, f"notes/us/root/2025/{week}/f.csv", "")
    partition_ids = values(
        discover_files(spark, str(landing), [NOTES_SPEC]), "size_bytes"
    )
    assert len(partition_ids) == 400
    assert len(set(partition_ids)) > 1 or spark.sparkContext.defaultParallelism == 1


def test_scan_tolerates_concatenated_lines(spark, landing):
    write_file(landing, "notes/k=1/f.csv", "a,b,c\n" + "1,2,3," * 30_000 + "\n4,5,6\n")
    assert values(scan_landing_records(spark, landing), "fields") == [
        list("123"),
        list("456"),
    ]


def test_large_file_is_split_across_tasks(spark, landing, settings):
    settings(
        {
            MAX_PARTITION_BYTES_KEY: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    write_file(landing, "notes/k=1/f.csv", "a,b,c\n" + '1,"x\ny",z\n' * 5000)
    records_df = scan_csv(load_manifest(spark, landing), str(landing))
    rows_per_task = values(
        records_df.selectExpr("spark_partition_id() AS t").groupBy("t").count(), "count"
    )
    assert sum(rows_per_task) == 5000
    assert len(rows_per_task) > 1 or spark.sparkContext.defaultParallelism == 1


def test_reads_files_and_attaches_partitions_above_broadcast_limit(
    spark, landing, monkeypatch
):
    monkeypatch.setattr(csv_files, "BROADCAST_FILES", 2)
    for key in "123":
        write_file(landing, f"notes/k={key}/f.csv", "a,b,c\nx,y,z\n")
    files_df = load_manifest(spark, landing)
    raw_df = attach_partitions(
        scan_csv(files_df, str(landing)), files_df, NOTES_SPEC, file_count=3
    )
    assert values(raw_df, *NOTES_SPEC.declared) == [
        (key, "x", "y", "z") for key in "123"
    ]
    assert not any(name.endswith(".csv") for name in raw_df.inputFiles())


@pytest.mark.parametrize(
    ("by_name", "expected"),
    [
        (False, [("NULL", "", None, None), ("NULL", "1", "2", None)]),
        (True, [("NULL", None, None, ""), ("NULL", None, "2", "1")]),
    ],
)
def test_columns_are_mapped_from_partition_path_and_csv_fields(
    spark, landing, by_name, expected
):
    write_file(landing, "notes/k=NULL/f.csv", 'c,b,a\n1,2\n,\\N,"NULL",spare\n')
    files_df = load_manifest(spark, landing)
    raw_df = attach_partitions(
        scan_csv(files_df, str(landing)), files_df, NOTES_SPEC, by_name=by_name
    )
    assert values(raw_df, *NOTES_SPEC.declared) == expected


def test_unpack_rejects_path_traversal(spark, landing):
    packed_df = make_df(
        spark, [{"path": "notes/../../out.csv", "content": "x"}], LANDING_FILES
    )
    with pytest.raises(Exception, match="not a plain relative path"):
        unpack_files(packed_df, str(landing), [NOTES_SPEC])
    assert not (landing.parent / "out.csv").exists()
