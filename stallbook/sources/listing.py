"""Build the file manifest, with one row per feed file in a landing folder."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook import storage
from stallbook.catalog import FEEDS, TableSpec
from stallbook.functions.basics import string_array_literal
from stallbook.functions.paths import (
    base_name,
    has_malformed_segment,
    partition_items,
    partition_pairs,
)
from stallbook.operators.ranking import number_rows
from stallbook.scratch import checkpoint, save
from stallbook.sources import file_tasks

# Each task recurses into up to this many subfolders, so a small tree is listed in a single job.
EXTRA_LISTINGS = 256


def list_files(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Recursively list the files in the given folders of `root`, once, on the executors.

    Returns `path` (relative to `root`), `size_bytes` and `modified_at` (UTC). Empty and hidden files
    are included, and missing folders are treated as empty. Folders left unvisited by one job are
    repartitioned for the next, so no single task lists a large subtree.
    """
    list_partition = partial(
        file_tasks.list_entries, storage.qualify(spark, root), EXTRA_LISTINGS
    )
    schema = from_arrow_schema(file_tasks.ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    folder_names = string_array_literal(folder.rstrip("/") for folder in folders)
    folder_ids = spark.range(len(folders), numPartitions=len(folders))
    pending_folders = folder_ids.select(
        folder_names[F.col("id").cast("int")].alias("path")
    )
    listings = []
    while True:
        listings.append(checkpoint(pending_folders.mapInArrow(list_partition, schema)))
        subfolders = listings[-1].where("is_folder").select("path")
        if not subfolders.count():
            return (
                reduce(DataFrame.union, listings)
                .where("NOT is_folder")
                .drop("is_folder")
            )
        pending_folders = subfolders.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )


def route_files(
    files: DataFrame, feeds: Sequence[TableSpec] = FEEDS, suffix: str = ".csv"
) -> DataFrame:
    """Filter to files that belong to a feed and add metadata columns derived from `path`.

    * `table_name`, `file_name`: the feed's table and the file's base name.
    * `path_pairs`: the `key=value` partition segments under the feed folder.
    * `expected`: the declared columns that are not partition keys in the path, in declared order.
    * `sound_path`: no segment is malformed, and the partition keys are distinct declared columns.
    * `loadable`: `sound_path` is true and the path has at least one partition key.
    """
    path = F.col("path")
    partition_keys = partition_items("path_pairs", "key")

    def match_feed(feed: TableSpec) -> Column:
        feed_metadata = F.struct(
            F.lit(feed.name).alias("name"),
            string_array_literal(feed.declared).alias("declared"),
            F.substr(path, F.lit(len(feed.folder) + 1)).alias("below"),
        )
        return F.when(path.startswith(feed.folder), feed_metadata)

    has_valid_keys = F.size(
        F.array_intersect(partition_keys, "_feed.declared")
    ) == F.size(partition_keys)
    is_valid_path = has_valid_keys & ~has_malformed_segment("_feed.below")
    return (
        files.withColumn("_feed", F.coalesce(*map(match_feed, feeds)))
        .where(path.endswith(suffix) & F.isnotnull("_feed"))
        .withColumn("path_pairs", partition_pairs("_feed.below"))
        .select(
            *files.columns,
            "path_pairs",
            F.col("_feed.name").alias("table_name"),
            base_name(path).alias("file_name"),
            F.array_except("_feed.declared", partition_keys).alias("expected"),
            is_valid_path.alias("sound_path"),
            (is_valid_path & (F.size(partition_keys) > 0)).alias("loadable"),
        )
    )


def discover_files(
    spark: SparkSession,
    landing: str,
    feeds: Sequence[TableSpec] = FEEDS,
    suffix: str = ".csv",
) -> DataFrame:
    """Build and checkpoint a landing folder's manifest so later arrivals cannot affect the run."""
    files = list_files(spark, landing, [feed.folder for feed in feeds])
    return checkpoint(route_files(files, feeds, suffix))


def load_order(files: DataFrame, order_by: Sequence[str] = ("path",)) -> DataFrame:
    """Add a 1-based `load_order` per feed, which determines precedence during deduplication."""
    return number_rows(files, ["table_name"], order_by, "load_order")


def file_batches(
    files: DataFrame,
    file_count: int,
    batch_size: int,
    order_by: Sequence[str] = ("path",),
) -> Iterator[DataFrame]:
    """Yield the `file_count` files in batches of at most `batch_size`, sequenced by `order_by`."""
    if file_count > batch_size:
        numbered = save(number_rows(files, [], order_by, "_number"))
        for offset in range(0, file_count, batch_size):
            yield numbered.where(
                F.col("_number").between(offset + 1, offset + batch_size)
            ).drop("_number")
    elif file_count:
        yield files
