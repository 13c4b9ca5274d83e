"""Read CSV feed files as text.

A file consists of an optional byte order mark (BOM), a header record and data records. Records end
with LF or CRLF, and empty lines are skipped. Double-quoted fields may contain commas, line breaks
and doubled quotes; backslash is not an escape character.

All files are read with Spark's text source, which splits large files across tasks. `csv_lines`
then parses the lines into records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stallbook import storage
from stallbook.catalog import TableSpec
from stallbook.functions.basics import string_array_literal
from stallbook.functions.paths import partition_value
from stallbook.operators.joins import lookup_join
from stallbook.scratch import checkpoint, new_location, save
from stallbook.sources import csv_lines, file_tasks
from stallbook.sources.listing import file_batches

# Each file's path and column mapping take about 1 kB, so this many fit in one process's memory.
BROADCAST_FILES = 20_000

# Opening a file under `SMALL_FILE_BYTES` costs more than copying its lines, so a batch of many
# small files is read only once and compacted into parts of about `_PACKED_BYTES`.
SMALL_FILE_BYTES = 128 << 10
MANY_FILES = 500
_PACKED_BYTES = 32 << 20

# Values that represent null in the feeds, whether quoted or not.
NULL_MARKERS = ("\\N", "NULL")

RECORD_SCHEMA = "path string, record_no bigint, fields array<string>"

_BOM_BYTES = 3


class IncompleteFilesError(OSError):
    """Raised when the number of bytes scanned does not match a file's listed size.

    Attributes:
        files: The `path` and `error` of each affected file.
        other_records: Records (`RECORD_SCHEMA`) from all other files, for single-batch scans only.
    """

    def __init__(
        self,
        example_path: str,
        files: DataFrame,
        other_records: DataFrame | None = None,
    ) -> None:
        super().__init__(f"{example_path} could not be read as it was listed")
        self.files = files
        self.other_records = other_records


def read_headers(files: DataFrame, landing: str) -> DataFrame:
    """Add each file's `header` (the column names in its first record) or a `read_error`."""
    root = storage.qualify(files.sparkSession, landing)
    schema = StructType([*files.schema, *from_arrow_schema(file_tasks.HEADER_SCHEMA)])
    # Repartition explicitly: manifest rows are so small that Spark would put them all in one task.
    repartitioned_df = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(partial(file_tasks.add_headers, root), schema)


def copy_files(paths_df: DataFrame, root: str, target_root: str) -> None:
    """Copy each `root/<path>` to `target_root/<copy>` on the executors. Roots must be qualified."""
    repartitioned_df = paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    copied_df = repartitioned_df.mapInArrow(
        partial(file_tasks.copy_files, root, target_root), "path string"
    )
    copied_df.write.format("noop").mode("append").save()


def scan_csv(
    files: DataFrame, landing: str, file_count: int | None = None
) -> DataFrame:
    """Read the data records (`RECORD_SCHEMA`) from a manifest of at most `file_count` files.

    `record_no` is 1-based, and fields beyond the expected columns are dropped. Spark's file source
    keeps all paths on the driver, so large manifests are read and materialized in batches. Raises
    an error if any file is not fully read; use `unreadable_files` to identify which.
    """
    spark = files.sparkSession
    file_count = file_count or files.count()
    if file_count <= BROADCAST_FILES:
        return _scan_batch(files, landing, only_batch=True)
    location = new_location(spark, "records")
    for batch_df in file_batches(files, file_count, BROADCAST_FILES):
        _scan_batch(batch_df, landing).write.mode("append").parquet(location)
    return spark.read.schema(RECORD_SCHEMA).parquet(storage.escape_glob(location))


def unreadable_files(files: DataFrame, landing: str) -> DataFrame:
    """Return `path` and `error` for each file in a batch that is unreadable or has a size mismatch."""
    headers_df = checkpoint(read_headers(files.select("path", "size_bytes"), landing))
    lenient_options = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}
    sources_df, lines_df = _read_numbered_lines(
        headers_df.where("read_error IS NULL"), landing, **lenient_options
    )
    bytes_read_df = lines_df.groupBy("uri").agg(
        F.sum(csv_lines.line_bytes()).alias("file_bytes")
    )
    sizes_df = sources_df.join(
        bytes_read_df.withColumn("source", _uri_to_source_path("uri")), "source", "left"
    )
    incomplete_df = _find_incomplete_files(sizes_df.fillna({"file_bytes": 0}))
    return checkpoint(
        incomplete_df.union(headers_df.select("path", "read_error").dropna())
    )


def join_files(
    records_df: DataFrame, files: DataFrame, file_count: int | None
) -> DataFrame:
    """Left join records to file metadata, broadcasting it if `file_count` is known to be small."""
    if file_count is not None and file_count <= BROADCAST_FILES:
        return records_df.join(F.broadcast(files), "path", "left")
    return lookup_join(records_df, files, ["path"], "left")


def attach_partitions(
    records_df: DataFrame,
    files: DataFrame,
    feed: TableSpec,
    *,
    by_name: bool = False,
    carry: Sequence[str] = (),
    file_count: int | None = None,
) -> DataFrame:
    """Add the feed's declared columns as strings, plus the `carry` columns of each record's file.

    Partition columns take their values from the file path. Other columns are mapped to fields by
    declared position, or by the file's header if `by_name` is set; missing fields are null.
    `file_count` is an upper bound on the number of files.
    """
    field_names_col = "header" if by_name else "expected"

    def build_mapping(name: Column) -> Column:
        field_index = (F.array_position(field_names_col, name) - 1).cast("int")
        return F.struct(
            partition_value("path_pairs", name).alias("given"),
            field_index.alias("place"),
        )

    def resolve_value(mapping: Column) -> Column:
        field = F.get("fields", mapping["place"])
        return F.coalesce(mapping["given"], F.when(~field.isin(*NULL_MARKERS), field))

    mappings = F.transform(string_array_literal(feed.declared), build_mapping).alias(
        "_sources"
    )
    columns = (
        F.get("_values", index).alias(name) for index, name in enumerate(feed.declared)
    )
    return (
        join_files(records_df, files.select("path", *carry, mappings), file_count)
        .withColumn("_values", F.transform("_sources", resolve_value))
        .select(*records_df.columns, *carry, *columns)
    )


def _scan_batch(files: DataFrame, landing: str, only_batch: bool = False) -> DataFrame:
    sources_df, lines_df = _read_numbered_lines(files, landing)
    sources_df = sources_df.select(
        "source", "path", "size_bytes", F.size("expected").alias("width")
    )
    runs_df = csv_lines.index_runs(lines_df).withColumn(
        "source", _uri_to_source_path("uri")
    )
    incomplete_path = F.min(F.when(~_is_fully_read(), F.col("path"))).alias("short")
    has_open_quote = F.bool_or(F.array_contains("marks.is_open", True))
    observation = Observation()
    runs_df = sources_df.join(runs_df, "source", "left").fillna({"file_bytes": 0})
    runs_df = save(
        runs_df.observe(
            observation, incomplete_path, has_open_quote.alias("any_open")
        ).drop("source")
    )
    if observation.get["short"]:
        offset_if_complete = F.when(_is_fully_read(), F.col("records_before"))
        masked_runs_df = runs_df.withColumn("records_before", offset_if_complete)
        valid_df = (
            csv_lines.to_records(lines_df, masked_runs_df, observation.get["any_open"])
            if only_batch
            else None
        )
        raise IncompleteFilesError(
            observation.get["short"],
            _find_incomplete_files(runs_df).distinct(),
            valid_df,
        )
    return csv_lines.to_records(lines_df, runs_df, observation.get["any_open"])


def _read_numbered_lines(
    files: DataFrame, landing: str, **options: bool
) -> tuple[DataFrame, DataFrame]:
    """Return `files` with the `source` path each is read from, and the files' numbered lines.

    Spark skips names that start with `_` or `.` and fails on names containing a colon, so the
    executors first copy such files to safe names in the checkpoint directory.
    """
    spark, path = files.sparkSession, F.col("path")
    root = storage.qualify(spark, landing)
    staging_dir = new_location(spark, "renamed")
    files = files.withColumn(
        "copy", F.when(path.rlike(":|(^|/)[_.]"), F.sha2(path, 256))
    )
    file_rows = files.select("path", "copy", "size_bytes").collect()
    if any(file["copy"] for file in file_rows):
        copy_files(
            files.where("copy IS NOT NULL").select("path", "copy"), root, staging_dir
        )
    locations = [
        f"{staging_dir}/{copy}" if copy else f"{root}/{rel_path}"
        for rel_path, copy, _ in file_rows
    ]
    if not locations:
        storage.make_folder(spark, staging_dir)
    reader = spark.read.format("text").options(
        lineSep="\n", recursiveFileLookup=True, **options
    )
    lines_df = csv_lines.number_lines(
        storage.load(spark, reader, locations or [staging_dir])
    )
    size = sum(file["size_bytes"] for file in file_rows)
    if len(file_rows) >= MANY_FILES and size < len(file_rows) * SMALL_FILE_BYTES:
        lines_df = _compact_lines(lines_df, size)
    location = F.coalesce(
        F.concat(F.lit(f"{staging_dir}/"), "copy"), F.concat(F.lit(f"{root}/"), path)
    )
    return files.withColumn("source", _strip_scheme(location)), lines_df


def _compact_lines(lines_df: DataFrame, size: int) -> DataFrame:
    """Compact numbered lines into a few evenly sized files to avoid one task per 32 small files."""
    num_partitions = max(
        lines_df.sparkSession.sparkContext.defaultParallelism, size // _PACKED_BYTES
    )
    # The projection stops the optimizer from collapsing the coalesce into the repartition.
    coalesced_df = lines_df.coalesce(2 * num_partitions).withColumn(
        "_share", F.hash("uri", "run")
    )
    return save(coalesced_df.repartition(num_partitions, "_share").drop("_share"))


def _find_incomplete_files(sizes_df: DataFrame) -> DataFrame:
    error = F.format_string(
        "read %d of the %d bytes that were listed", "file_bytes", "size_bytes"
    )
    return sizes_df.where(~_is_fully_read()).select("path", error.alias("error"))


def _uri_to_source_path(uri_col: str) -> Column:
    return _strip_scheme(F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B"))))


def _strip_scheme(location: Column) -> Column:
    return F.regexp_replace(location, r"\A[^:]*:/*", "")


def _is_fully_read() -> Column:
    """Check bytes read against the listed size, allowing for a missing final LF or stripped BOM."""
    missing_bytes = F.col("size_bytes") - F.col("file_bytes")
    return missing_bytes.isin(-1, 0, _BOM_BYTES - 1, _BOM_BYTES)
