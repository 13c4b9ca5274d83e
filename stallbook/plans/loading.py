"""Load one feed's files into its table, deduplicating on the primary key."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from contextlib import ExitStack, suppress
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog import TableSpec, failures_table_spec, rejects_of
from stallbook.functions.basics import first_matching_label
from stallbook.functions.coercion import has_key_default
from stallbook.operators.columns import coerce_types, add_audit_columns
from stallbook.operators.joins import split_by_bloom_filter
from stallbook.operators.keys import new_keys
from stallbook.scratch import checkpoint, save, staged
from stallbook.session import run_concurrently
from stallbook.sinks.writes import append_new_keys
from stallbook.sources.csv_files import (
    BROADCAST_FILES,
    IncompleteFilesError,
    attach_partitions,
    scan_csv,
    unreadable_files,
)
from stallbook.sources.listing import file_batches
from stallbook.warehouse import Warehouse

log = logging.getLogger(__name__)

# Deduplication order: when records share a key, the first in this order is kept.
FILE_ORDER = ("loaded_at", "path")
_RECORD_ORDER = (*FILE_ORDER, "record_no")

# The staged, typed records of a batch of files, and the metrics collected while writing them.
_ParsedBatch = tuple[DataFrame, dict[str, Any]]

_READ_ERRORS = (OSError, Py4JJavaError, PySparkException)


@dataclass(frozen=True)
class LoadRules:
    """Options that control how files are selected and read.

    Attributes:
        bind_by_name: Map fields to columns by each file's header. Otherwise they are mapped by
            position, and a reordered file passes validation but populates the wrong columns.
        match_folder: Identify files by path partition values as well as base name. Otherwise a file
            that reuses a name from another folder is never loaded.
        allow_bare_files: Also load files outside `key=value` partition folders.
        quarantine: Quarantine files with invalid headers instead of blocking their feed.
        count_records: Report record counts per file, at the cost of an extra pass over the keys.
        lenient: Parse a malformed number as its numeric prefix or 0. Otherwise it becomes null.
        files_per_batch: The maximum number of files read in one batch.
    """

    bind_by_name: bool = False
    match_folder: bool = False
    allow_bare_files: bool = False
    quarantine: bool = False
    count_records: bool = False
    lenient: bool = True
    files_per_batch: int = BROADCAST_FILES


STANDARD_RULES = LoadRules()
SAFE_RULES = LoadRules(bind_by_name=True, match_folder=True, allow_bare_files=True)


@dataclass(frozen=True)
class WriteResult:
    """The result of loading a set of files.

    Attributes:
        rows_added: The number of new rows.
        record_counts: With `count_records`, each file's total, rejected, duplicate and added counts.
        added_keys: With `count_records`, each new key and its source `path`.
        failures: The `path` and `error` of any unreadable files.
        partitions: The table partitions that the records belong to.
    """

    rows_added: int
    record_counts: DataFrame | None = None
    added_keys: DataFrame | None = None
    failures: tuple[DataFrame, ...] = ()
    partitions: frozenset[str] = frozenset()


def scan_feed(files: DataFrame, landing: str, feed: TableSpec) -> DataFrame:
    """Read all records from the given files, with the feed's declared columns as strings."""
    files = checkpoint(files)
    file_count = files.count()
    raw_df = attach_partitions(
        scan_csv(files, landing, file_count), files, feed, file_count=file_count
    )
    return raw_df.select("path", "record_no", *feed.declared)


def load_table(
    warehouse: Warehouse,
    landing: str,
    feed: TableSpec,
    files: DataFrame,
    file_count: int,
    rules: LoadRules = STANDARD_RULES,
) -> list[WriteResult]:
    """Load the records of `file_count` validated files, each of which has a `loaded_at`.

    The load is idempotent and does not record the files in the ledger. Files are parsed once, in
    batches that are staged and then written together. Existing keys are therefore looked up once
    regardless of load size, and batch boundaries never affect which duplicate is kept. A file that
    cannot be read in full adds no rows and is recorded in the failures table, while the other
    files still load.
    """
    if not file_count:
        return []
    staging_stack, failures = ExitStack(), []
    metrics = {name: F.array(F.min(name), F.max(name)) for name in feed.folder_keys} | {
        "_rejected": F.count("reason"),
        "_touched": F.collect_set(warehouse.table(feed).partition_name),
    }

    def stage_records(records: DataFrame, batch: DataFrame) -> _ParsedBatch:
        return staging_stack.enter_context(
            staged(_coerce_records(records, batch, feed, rules), **metrics)
        )

    def parse_batch(batch: DataFrame) -> _ParsedBatch:
        try:
            return stage_records(
                scan_csv(batch, landing, min(file_count, rules.files_per_batch)), batch
            )
        except IncompleteFilesError as error:
            failed_files, other_records = checkpoint(error.files), error.other_records
        except _READ_ERRORS:
            failed_files, other_records = unreadable_files(batch, landing), None
            if failed_files.isEmpty():
                raise
        failure_rows = add_audit_columns(batch.join(failed_files, "path"), "loaded_at")
        failures_table = warehouse.table(failures_table_spec(feed))
        failed_count = failures_table.append(failure_rows)
        log.warning(
            "%d files failed and stay pending; see %s",
            failed_count,
            failures_table.spec.name,
        )
        failures.append(failed_files)
        if other_records is not None:
            # Rescan the other files only if a file that is still being modified breaks this scan.
            with suppress(*_READ_ERRORS):
                return stage_records(other_records, batch)
        return parse_batch(checkpoint(batch.join(failed_files, "path", "left_anti")))

    with staging_stack:
        batches = file_batches(files, file_count, rules.files_per_batch, FILE_ORDER)
        result = _store_records(warehouse, feed, list(map(parse_batch, batches)), rules)
    return [replace(result, failures=tuple(failures))]


def with_errors(files: DataFrame, batches: Iterable[WriteResult]) -> DataFrame:
    """Add each file's read `error` from the batch results, or null if it did not fail."""
    failures = [failed_files for batch in batches for failed_files in batch.failures]
    if not failures:
        return files.withColumn("error", F.lit(None).cast("string"))
    return files.join(reduce(DataFrame.union, failures), "path", "left")


def _store_records(
    warehouse: Warehouse,
    feed: TableSpec,
    batches: Iterable[_ParsedBatch],
    rules: LoadRules,
) -> WriteResult:
    """Append valid records with new keys, and write invalid records to the rejects table.

    The scan of existing keys is pruned to the records' partitions and the min/max range of their
    folder keys. Only existing keys that pass the Bloom filter are shuffled.
    """
    table, (staged_dfs, batch_metrics) = warehouse.table(feed), zip(*batches)
    typed_df = reduce(DataFrame.union, staged_dfs)
    has_rejects = any(m["_rejected"] for m in batch_metrics)
    affected_partitions = frozenset(
        name for m in batch_metrics for name in m["_touched"]
    )
    existing_df = table.read(affected_partitions)
    for name in feed.folder_keys:
        if bounds := [
            bound for m in batch_metrics for bound in m[name] if bound is not None
        ]:
            existing_df = existing_df.filter(
                F.col(name).between(min(bounds), max(bounds))
            )
    valid_df = typed_df.filter("reason IS NULL")
    candidates, _ = split_by_bloom_filter(existing_df, valid_df, feed.key)
    if rules.count_records:
        # Checkpoint so the append and the load stats don't each build the filter and scan the table.
        candidates = checkpoint(candidates.select(*feed.key))
    new_df = new_keys(valid_df, candidates, feed.key, _RECORD_ORDER)
    rows_added, load_stats, _ = run_concurrently(
        warehouse.spark,
        lambda: table.append(add_audit_columns(new_df, "loaded_at")),
        lambda: (
            _compute_load_stats(feed, typed_df, new_df) if rules.count_records else ()
        ),
        lambda: _write_rejects(warehouse, feed, typed_df) if has_rejects else None,
    )
    return WriteResult(rows_added, *load_stats, partitions=affected_partitions)


def _coerce_records(
    records: DataFrame, files: DataFrame, feed: TableSpec, rules: LoadRules
) -> DataFrame:
    """Cast records to the feed's schema. Invalid records get a `reason` and keep their raw `fields`."""
    raw_df = attach_partitions(
        records,
        files,
        feed,
        by_name=rules.bind_by_name,
        carry=["loaded_at"],
        file_count=rules.files_per_batch,
    )
    required_cols = (name for name in feed.key if not has_key_default(feed.field(name)))
    return (
        coerce_types(raw_df, feed, rules.lenient)
        .withColumn(
            "reason",
            first_matching_label(
                {f"no valid {name}": F.isnull(name) for name in required_cols}
            ),
        )
        .withColumn("fields", F.when(F.isnotnull("reason"), F.col("fields")))
    )


def _write_rejects(warehouse: Warehouse, feed: TableSpec, typed_df: DataFrame) -> None:
    rejects = typed_df.filter("reason IS NOT NULL")
    append_new_keys(
        warehouse.table(rejects_of(feed)), add_audit_columns(rejects, "loaded_at")
    )


def _compute_load_stats(
    feed: TableSpec, typed_df: DataFrame, new_df: DataFrame
) -> tuple[DataFrame, ...]:
    """Compute `record_counts` and `added_keys` for a `WriteResult`."""
    added_keys = save(new_df.select("path", *feed.key))
    parsed = typed_df.select("path", "reason", F.lit(False).alias("is_added"))
    added = added_keys.select("path", F.lit(True).alias("is_added"))
    counts = (
        parsed.unionByName(added, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.count_if(~F.col("is_added")).alias("records"),
            F.count("reason").alias("rejected"),
            F.count_if("is_added").alias("added"),
        )
    )
    duplicates = (F.col("records") - F.col("rejected") - F.col("added")).alias(
        "duplicates"
    )
    return (
        checkpoint(counts.select("path", "records", "rejected", duplicates, "added")),
        added_keys,
    )
