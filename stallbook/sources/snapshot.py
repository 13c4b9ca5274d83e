"""Read and restore snapshots, which store each table and the landing folder as `<name>.parquet`.

Snapshots are read-only. Jobs that write run on isolated copies in the shared scratch folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import storage
from stallbook.catalog import FEEDS, LANDING_FILES, LOAD_LEDGER, TableSpec
from stallbook.functions.basics import timestamp_ntz_literal
from stallbook.scratch import new_location
from stallbook.session import run_concurrently
from stallbook.sinks.tables import open_file_limit
from stallbook.sources import file_tasks
from stallbook.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from the snapshot or live warehouse at `data_dir`."""
    table_path = f"{data_dir}/{spec.name}"
    if storage.exists(spark, table_path) and not storage.exists(
        spark, f"{table_path}.parquet"
    ):
        return Warehouse(spark, data_dir).table(spec).read()
    return spark.read.schema(spec.schema).parquet(
        storage.escape_glob(f"{table_path}.parquet")
    )


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse with no tables."""
    return Warehouse(spark, new_location(spark, "warehouse"))


def restore_table(warehouse: Warehouse, data_dir: str, spec: TableSpec) -> None:
    """Copy a table into a warehouse.

    The data is shuffled only if there are too few input files to use all cores, or too many
    partitions for a task's open file limit.
    """
    table = warehouse.table(spec)
    df = read_table(warehouse.spark, data_dir, spec)
    has_few_files = (
        len(df.inputFiles()) < warehouse.spark.sparkContext.defaultParallelism
    )
    partitions = df.select(table.partition_name).distinct()
    max_open_files = open_file_limit(table.spark)
    table.append(df, rebalance=has_few_files or partitions.count() >= max_open_files)


def restore_tables(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec]
) -> Warehouse:
    """Copy the given tables into a new scratch warehouse and return it."""
    warehouse = empty_warehouse(spark)
    run_concurrently(
        spark, *(partial(restore_table, warehouse, data_dir, spec) for spec in specs)
    )
    return warehouse


def unpack_files(
    files: DataFrame, landing: str, feeds: Sequence[TableSpec] = FEEDS
) -> None:
    """Write each landing_files row that belongs to one of `feeds` as a file under `landing`."""
    in_feed = reduce(or_, (F.col("path").startswith(feed.folder) for feed in feeds))
    write_partition = partial(
        file_tasks.write_files, storage.qualify(files.sparkSession, landing)
    )
    written_paths = (
        files.filter(in_feed)
        .select("path", "content")
        .mapInArrow(write_partition, "path string")
    )
    written_paths.write.format("noop").mode("append").save()


def restore_landing(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[TableSpec] = FEEDS,
    arrived_before: datetime | None = None,
) -> str:
    """Restore the feeds' files to a scratch landing folder, optionally filtered by arrival time."""
    landing = new_location(spark, "landing")
    files = read_table(spark, data_dir, LANDING_FILES)
    if arrived_before:
        files = files.filter(
            F.col("arrived_at") < timestamp_ntz_literal(arrived_before)
        )
    unpack_files(files, landing, feeds)
    return landing


def restore_snapshot(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[TableSpec],
    *,
    tables: Sequence[TableSpec] | None = None,
    arrived_before: datetime | None = None,
) -> tuple[str, Warehouse]:
    """Restore a scratch landing folder and warehouse; `tables` defaults to the feeds and ledger."""
    landing, warehouse = run_concurrently(
        spark,
        partial(restore_landing, spark, data_dir, feeds, arrived_before),
        partial(restore_tables, spark, data_dir, tables or [*feeds, LOAD_LEDGER]),
    )
    return landing, warehouse
