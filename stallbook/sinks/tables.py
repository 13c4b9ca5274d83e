"""Parquet tables. Each supports a single writer at a time, and writes never delete files."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stallbook import storage
from stallbook.catalog import TableSpec
from stallbook.operators.joins import split_by_bloom_filter
from stallbook.operators.ranking import first_row_per_key

# The folder name Spark uses for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_MARKER = "_COMMITTED"

# Maximum number of uncompacted updates per partition that must be merged on read.
MAX_UPDATES = 8

# Maximum concurrent partition writers per task, each buffering one compressed row group. Otherwise
# Spark sorts all of the task's rows, which take about 20x their on-disk size.
DEFAULT_MAX_OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_BYTES = 8 << 20


def open_file_limit(spark: SparkSession) -> int:
    """Return how many output files a task can open before it falls back to sorting.

    Uses the session setting if present, otherwise `DEFAULT_MAX_OPEN_FILES`.
    """
    return int(spark.conf.get(_OPEN_FILES_SETTING, str(DEFAULT_MAX_OPEN_FILES)))


class Table:
    """An append-only, optionally partitioned Parquet table.

    A partition's name is its value cast to string. Nulls, empty strings and the single partition
    of an unpartitioned table all map to ''.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, location: str) -> None:
        self.spark = spark
        self.spec = spec
        self.location = location

    @property
    def partition_name(self) -> Column:
        """Column expression for a row's partition name."""
        if not self.spec.partition_by:
            return F.lit("")
        return F.coalesce(F.col(self.spec.partition_by).cast("string"), F.lit(""))

    def create_if_missing(self) -> None:
        """Create an empty table if missing. The spec holds the schema, so only a folder is needed."""
        storage.make_folder(self.spark, self.location)

    def partitions(self) -> list[str]:
        """Return the names of the existing partitions."""
        return list(dict.fromkeys(map(_parse_partition_value, self._folders())))

    def partitions_touched_by(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that `df` maps to. Collects only distinct partition names."""
        existing_partitions = set(self.partitions())
        if not existing_partitions or not self.spec.partition_by:
            return list(existing_partitions)
        incoming_partitions = df.select(self.partition_name).distinct().collect()
        return [name for (name,) in incoming_partitions if name in existing_partitions]

    def partitions_holding(self, df: DataFrame) -> list[str]:
        """Return the partitions that already contain a key from `df`. Reads only key columns."""
        affected_partitions = self.partitions_touched_by(df)
        if not affected_partitions:
            return []
        candidates_df, _ = split_by_bloom_filter(
            self.read(affected_partitions), df, self.spec.key
        )
        return self.partitions_touched_by(
            df.join(candidates_df, list(self.spec.key), "left_semi")
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes. A missing table reads as empty.

        If `partitions` is given, all other partitions are pruned before their files are listed.
        """
        folders = self._folders()
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self.read_folders(folders)

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders of the table."""
        return self._load(folders).select(*self.spec.columns)

    def append(self, df: DataFrame, rebalance: bool = True) -> int:
        """Append rows without validation or deduplication and return the number written.

        Rebalancing costs a shuffle but produces evenly sized files. It can be skipped when `df` is
        read directly from a table with the same partitioning.
        """
        return self._add(df.select(*self.spec.columns), rebalance)

    def _add(self, df: DataFrame, rebalance: bool) -> int:
        return self._write(df, self.location, "append", rebalance)

    def _load(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.spec.schema).filter(F.lit(False))
        reader = self.spark.read.format("parquet").schema(self.spec.schema)
        locations = [f"{self.location}/{folder}" for folder in folders]
        df = storage.load(
            self.spark, reader.option("basePath", self.location), locations
        )
        if self.spec.partition_by in self.spec.key:
            # Spark reads an empty partition value as null. Keys are never null, so restore ''.
            df = df.fillna("", subset=self.spec.partition_by)
        return df

    def _write(
        self, df: DataFrame, folder: str, mode: str, rebalance: bool, *outer_cols: str
    ) -> int:
        partition_cols = (
            [*outer_cols, self.spec.partition_by]
            if self.spec.partition_by
            else list(outer_cols)
        )
        if rebalance:
            df = df.hint("rebalance", *partition_cols)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        if (
            partition_cols
            and df.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None
        ):
            df.sparkSession.conf.set(_OPEN_FILES_SETTING, DEFAULT_MAX_OPEN_FILES)
        writer = observed_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        # Non-key values rarely repeat within a partition, and dictionary encoding doubles write time.
        writer = writer.option("parquet.enable.dictionary", False)
        writer = writer.options(
            **{f"parquet.enable.dictionary#{name}": True for name in self.spec.key}
        )
        writer.mode(mode).partitionBy(*partition_cols).parquet(folder)
        return observation.get["rows"]

    def _folders(self) -> list[str]:
        """List the table's data folders, relative to its location."""
        if not self.spec.partition_by:
            return [""] if storage.exists(self.spark, self.location) else []
        return storage.glob(self.spark, self.location, f"{self.spec.partition_by}=*")


@dataclass(frozen=True)
class Revision:
    """Metadata for a table snapshot. `folders` maps each folder to the revision that added its
    newest rows, and `batch` identifies the last committed streaming batch.
    """

    number: int = 0
    folders: Mapping[str, int] = field(default_factory=dict)
    batch: str | None = None

    def folders_added_after(self, number: int) -> list[str]:
        """Return folders with rows added after revision `number`. Rewritten rows do not count."""
        return [
            folder
            for folder, added_revision in self.folders.items()
            if added_revision > number
        ]

    def folders_written_after(self, number: int) -> list[str]:
        """Return folders written after revision `number`, including rewrites."""
        return [
            folder for folder in self.folders if _parse_revision_number(folder) > number
        ]


class VersionedTable(Table):
    """A mutable partitioned Parquet table with atomic commits.

    Every write goes to a new folder, `revision=N/action=append|replace|update/<partition>`, and
    becomes visible only once its commit marker, which lists the active folders, exists. A failed
    write therefore loses no data, and concurrent readers are unaffected.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, location: str) -> None:
        if not spec.partition_by:
            raise ValueError(f"{spec.name}: a revised table needs a partition column")
        super().__init__(spark, spec, location)

    def latest(self) -> Revision:
        """Return the latest committed revision."""
        return self._latest_of(self._started())

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, applying the latest update for each key (merge-on-read)."""
        key_cols = list(self.spec.key)
        update_folders = [folder for folder in folders if _is_update(folder)]
        base_df = super().read_folders(
            [folder for folder in folders if not _is_update(folder)]
        )
        if not update_folders:
            return base_df
        updates_df = self._load(update_folders)
        latest_df = first_row_per_key(
            updates_df, key_cols, [F.col("revision").cast("bigint").desc()]
        )
        unchanged_df = base_df.join(updates_df, key_cols, "left_anti")
        return latest_df.select(*base_df.columns).unionByName(unchanged_df)

    def revise(
        self, df: DataFrame, replacing: Collection[str], rebalance: bool = True
    ) -> int:
        """Commit a revision that overwrites the `replacing` partitions and appends to the others."""
        is_replaced = self.partition_name.isin(list(replacing))
        action = F.when(is_replaced, "replace").otherwise("append")
        return self._commit(df, action, replacing, rebalance)

    def update(self, df: DataFrame, batch_id: str | None = None) -> int:
        """Upsert `df`, which must be unique on the table's key.

        Only these rows are written. They are merged on read until their partition accumulates
        `MAX_UPDATES` updates and is compacted. Replaying the last committed `batch_id` is a no-op.
        """
        revision = self.latest()
        if batch_id and batch_id == revision.batch:
            return 0
        update_counts = Counter(
            map(_parse_partition_value, filter(_is_update, revision.folders))
        )
        self._rewrite(
            [name for name, count in update_counts.items() if count >= MAX_UPDATES]
        )
        return self._commit(df, F.lit("update"), (), True, batch_id)

    def compact(self, max_folders: int = 4) -> list[str]:
        """Compact partitions with updates or more than `max_folders` folders; return their names."""
        folders = self._folders()
        counts = Counter(map(_parse_partition_value, folders))
        update_folders = filter(_is_update, folders)
        fragmented = (name for name, count in counts.items() if count > max_folders)
        partitions_to_compact = sorted(
            {*fragmented, *map(_parse_partition_value, update_folders)}
        )
        self._rewrite(partitions_to_compact)
        return partitions_to_compact

    def superseded_folders(self) -> list[str]:
        """List superseded folders, which a retention policy may expire once older readers finish."""
        revision = self.latest()
        all_folders = storage.glob(
            self.spark, self.location, f"revision=*/{self._pattern}"
        )
        return [
            f"{self.location}/{folder}"
            for folder in all_folders
            if folder not in revision.folders
            and _parse_revision_number(folder) < revision.number
        ]

    @property
    def _pattern(self) -> str:
        return f"action=*/{self.spec.partition_by}=*"

    def _add(self, df: DataFrame, rebalance: bool) -> int:
        return self.revise(df, (), rebalance)

    def _rewrite(self, partitions: Collection[str]) -> None:
        if partitions:
            self.revise(self.read(partitions), replacing=partitions)

    def _commit(
        self,
        df: DataFrame,
        action: Column,
        replacing: Collection[str],
        rebalance: bool,
        batch_id: str | None = None,
    ) -> int:
        revision_numbers = self._started()
        previous = self._latest_of(revision_numbers)
        number = max(revision_numbers, default=0) + 1
        location = f"{self.location}/revision={number}"
        output_df = df.select(*self.spec.columns, action.alias("action"))
        row_count = self._write(output_df, location, "error", rebalance, "action")

        folders, replaced_revisions = {}, {}
        for folder, added_revision in previous.folders.items():
            if (partition := _parse_partition_value(folder)) in replacing:
                replaced_revisions[partition] = max(
                    added_revision, replaced_revisions.get(partition, 0)
                )
            else:
                folders[folder] = added_revision
        for folder in storage.glob(self.spark, location, self._pattern):
            folders[f"revision={number}/{folder}"] = replaced_revisions.get(
                _parse_partition_value(folder), number
            )
        revision_json = json.dumps(
            asdict(Revision(number, folders, batch_id or previous.batch))
        )
        storage.make_marker(self.spark, f"{location}/{_COMMIT_MARKER}", revision_json)
        return row_count

    def _folders(self) -> list[str]:
        return list(self.latest().folders)

    def _started(self) -> list[int]:
        folders = storage.glob(self.spark, self.location, "*=*")
        if not all(folder.startswith("revision=") for folder in folders):
            raise ValueError(
                f"{self.location} holds plain partitions; append them to a new table"
            )
        return sorted(map(_parse_revision_number, folders))

    def _latest_of(self, revision_numbers: list[int]) -> Revision:
        for number in reversed(revision_numbers):
            marker_path = f"{self.location}/revision={number}/{_COMMIT_MARKER}"
            if (
                revision_json := storage.read_marker(self.spark, marker_path)
            ) is not None:
                return Revision(**json.loads(revision_json))
        return Revision()


def _parse_partition_value(folder: str) -> str:
    value = unquote(folder.rpartition("=")[2])
    return "" if value == _HIVE_DEFAULT_PARTITION else value


def _parse_revision_number(folder: str) -> int:
    return int(_parse_partition_value(folder.partition("/")[0]))


def _is_update(folder: str) -> bool:
    return "/action=update/" in folder
