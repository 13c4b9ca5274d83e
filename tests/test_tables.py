"""Tests for table storage and key-based writes (append, upsert and replace)."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stallbook import scratch, storage
from stallbook.catalog import PRODUCT_DIM, Field, TableSpec
from stallbook.operators.columns import apply_defaults
from stallbook.sinks import tables
from stallbook.sinks.writes import (
    append_new_keys,
    append_unique_nullable,
    replace_rows,
    upsert,
)
from stallbook.warehouse import Warehouse
from tests.support import values

ITEMS_SPEC = TableSpec(
    "items",
    (
        Field("shop", "string"),
        Field("item", "int"),
        Field("note", "string"),
        Field("since", "int"),
    ),
    key=("shop", "item"),
    partition_by="shop",
    audited=False,
)
VERSIONED_SPEC = replace(ITEMS_SPEC, updatable=True)
ROW_LEVEL_SPEC = replace(VERSIONED_SPEC, by_row=True)
BOTH_UPDATE_MODES = pytest.mark.parametrize(
    "spec", [VERSIONED_SPEC, ROW_LEVEL_SPEC], ids=["by partition", "by row"]
)


def items(spark, *rows):
    return spark.createDataFrame(list(rows), ITEMS_SPEC.schema)


def upsert_items(table, *rows):
    return upsert(table, items(table.spark, *rows), preserve=["since"])


def test_table_spec_rejects_invalid_key_and_partition_columns():
    with pytest.raises(ValueError, match="not declared"):
        replace(ITEMS_SPEC, key=("shop", "colour"))
    with pytest.raises(ValueError, match="cannot partition"):
        replace(ITEMS_SPEC, partition_by="note")
    with pytest.raises(ValueError, match="folder keys"):
        replace(ITEMS_SPEC, folder_keys=("note",))


@pytest.mark.parametrize("spec", [ITEMS_SPEC, VERSIONED_SPEC], ids=["plain", "revised"])
def test_arbitrary_strings_round_trip_as_partition_values(spark, tmp_path, spec):
    shops = ["", " ", "07", "7", "a/b=c", "%41", "[x]*", "US", "us", "_", "é🎁"]
    table = Warehouse(spark, str(tmp_path / "odd [1] %41")).table(spec)
    assert table.read().isEmpty()
    df = items(spark, *((shop, 1, None, None) for shop in shops))
    assert append_new_keys(table, df) == len(shops)
    assert append_new_keys(table, df) == 0
    assert values(table.read(), "shop") == sorted(table.partitions()) == sorted(shops)


def test_append_keeps_existing_rows_and_entire_first_row_per_new_key(spark, warehouse):
    table = warehouse.table(ITEMS_SPEC)
    table.append(items(spark, ("a", 1, "stored", 9)))
    warehouse.ensure_tables([ITEMS_SPEC])
    df = items(spark, ("a", 1, "restated", 1), ("a", 2, "second", 2), ("a", 2, None, 1))
    assert append_new_keys(table, df, order=["since"]) == 1
    warehouse.create_views([ITEMS_SPEC])
    assert values(spark.table("items")) == [("a", 1, "stored", 9), ("a", 2, None, 1)]


def test_append_unique_nullable_does_not_deduplicate_null_keys(spark, warehouse):
    table = warehouse.table(replace(ITEMS_SPEC, partition_by="item"))
    df = items(spark, ("", 1, None, 1), (None, 1, None, 2), ("a", None, None, 3))
    for _ in range(2):
        append_unique_nullable(table, df, order=["since"])
    assert values(table.read(), "since") == [1, 2, 2, 3, 3]


@BOTH_UPDATE_MODES
def test_upsert_overwrites_with_null_and_keeps_preserved_columns_and_unmatched_rows(
    warehouse, spec
):
    table = warehouse.table(spec)
    upsert_items(table, ("a", 1, "old", 1), ("a", 2, "left alone", 1))
    snapshot_df = table.read()
    assert upsert_items(table, ("a", 1, None, 2), ("a", 3, None, 2)) == 2
    assert values(table.read()) == [
        ("a", 1, None, 1),
        ("a", 2, "left alone", 1),
        ("a", 3, None, 2),
    ]
    assert values(snapshot_df, "note") == ["left alone", "old"]


def test_upsert_rewrites_only_partitions_with_updated_rows(warehouse):
    table = warehouse.table(VERSIONED_SPEC)
    upsert_items(
        table,
        *((shop, 1, "old", 1) for shop in ("changed", "grown", "same", "untouched"))
    )
    updates = [("changed", 1, "new", 2), ("grown", 2, "new", 2), ("same", 1, "old", 2)]
    upsert_items(table, *updates)
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "shop=changed"
    ]
    files_before = set(table.read().inputFiles())
    assert upsert_items(table, *updates) == 0
    assert set(table.read().inputFiles()) == files_before


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(warehouse):
    table = warehouse.table(VERSIONED_SPEC)
    upsert_items(table, ("scattered", 1, None, 1), ("whole", 1, None, 1))
    upsert_items(table, ("scattered", 2, None, 2))
    rows_before = values(table.read())
    assert [table.compact(max_folders=1) for _ in range(2)] == [["scattered"], []]
    assert values(table.read()) == rows_before
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "shop=scattered"
    ] * 2


def test_row_level_upsert_writes_only_changed_row_until_max_updates_exceeded(
    warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UPDATES", 2)
    table = warehouse.table(ROW_LEVEL_SPEC)
    upsert_items(table, *(("a", item, "old", 1) for item in range(100)))
    for note, expected_superseded in [("z", 0), ("y", 0), ("x", 3)]:
        version_before = table.latest().number
        assert upsert_items(table, ("a", 7, note, 2), ("a", 8, "old", 2)) == 1
        written_df = table.read_folders(
            table.latest().folders_added_after(version_before)
        )
        assert (
            values(written_df)
            == values(table.read().filter("item = 7"))
            == [("a", 7, note, 1)]
        )
        assert len(table.superseded_folders()) == expected_superseded
    assert table.read().count() == 100


def test_reading_plain_partitions_as_versioned_table_raises(spark, warehouse):
    warehouse.table(ITEMS_SPEC).append(items(spark, ("a", 1, None, 1)))
    with pytest.raises(ValueError, match="plain partitions"):
        warehouse.table(VERSIONED_SPEC).read()


def test_deleting_all_rows_in_partition_drops_partition(spark, warehouse):
    table = warehouse.table(VERSIONED_SPEC)
    upsert_items(table, ("a", 1, None, 1), ("b", 1, None, 1))
    replace_rows(table, items(spark, ("a", 1, None, 1)).select("shop"))
    assert table.partitions() == values(table.read(), "shop") == ["b"]


@BOTH_UPDATE_MODES
def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    warehouse, monkeypatch, spec
):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    table = warehouse.table(spec)
    upsert_items(table, ("a", 1, "old", 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "make_marker", raise_storage_error)
        upsert_items(table, ("a", 1, "lost", 2), ("b", 1, "lost", 2))
    assert values(table.read()) == [("a", 1, "old", 1)]
    upsert_items(table, ("a", 1, "new", 3))
    assert values(table.read()) == [("a", 1, "new", 1)]


def test_defaults_fill_only_missing_columns_and_null_keys(spark):
    df = spark.sql("SELECT string(NULL) AS asin, int(NULL) AS seller_num")
    filled_df = apply_defaults(df, PRODUCT_DIM)
    columns = [
        "asin",
        "root_category_id",
        "seller_id",
        "seller_num",
        "data_type",
        "brand",
    ]
    assert values(filled_df, *columns) == [("", 0, "", None, 0, None)]


def test_staged_copy_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(3), total=F.sum("id")) as (staged_df, metrics):
        assert metrics == {"total": 3}
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.parent.exists()
