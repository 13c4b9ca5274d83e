"""Load a feed's CSV files as they arrive."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook import storage
from stallbook.catalog import LOAD_LEDGER, SALES_WEEKLY, Field, TableSpec, rejects_of
from stallbook.functions.basics import timestamp_ntz_literal
from stallbook.plans.ingest import quarantine_files, triage_files
from stallbook.plans.ledger import build_ledger_entries, pending_files, record_loads
from stallbook.plans.loading import (
    FILE_ORDER,
    STANDARD_RULES,
    LoadRules,
    load_table,
    with_errors,
)
from stallbook.plans.refresh import refresh_derived_tables, refresh_weekly_fact
from stallbook.scratch import checkpoint
from stallbook.sinks.tables import Table
from stallbook.sources.listing import discover_files, file_batches
from stallbook.streaming.runner import process_available_batches, parquet_stream
from stallbook.warehouse import Warehouse

# Every batch scans the existing keys, so a larger backlog increases batch size, not batch count.
MAX_BATCHES = 2

_ARRIVED_FILES = TableSpec(
    name="arrived_files",
    fields=(
        Field("path", "string"),
        Field("table_name", "string"),
        Field("file_name", "string"),
        Field("path_pairs", "array<struct<key:string,value:string>>"),
        Field("loaded_at", "timestamp_ntz"),
    ),
    key=("path",),
    audited=False,
)
_FINISHED_FILES = replace(_ARRIVED_FILES, name="finished_files")


class FeedStream:
    """Resumable loader for one feed that keeps the earliest-arriving record for each key.

    Spark's file source would list the landing folder in a single process, track every file
    indefinitely, and skip some file names. Instead, the executors list the folder and append valid
    files to an arrival log. The stream reads that log and emits every file regardless of size, name
    or layout; only files that are still pending are then parsed.

    Each batch also loads any pending file that arrived before its last file, so results never depend
    on batch boundaries. The ledger check excludes this stream's own entries, so two files with the
    same base name are both loaded whether or not they are in the same batch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing: str,
        feed: TableSpec,
        progress: str,
        rules: LoadRules = STANDARD_RULES,
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.landing = storage.qualify(self.spark, landing)
        self.feed = feed
        self.progress = storage.qualify(self.spark, progress)
        self.rules = rules
        self._arrived = Table(
            self.spark, _ARRIVED_FILES, f"{self.progress}/arrived_files"
        )
        self._finished = Table(
            self.spark, _FINISHED_FILES, f"{self.progress}/finished_files"
        )

    def run(
        self,
        arrivals: DataFrame | None = None,
        after_batch: Callable[[], object] = lambda: None,
    ) -> bool:
        """Load all available files, then stop. Return False if an invalid header blocks the feed.

        New rows are timestamped with their file's `arrived_at` from `arrivals` (e.g. a log of bucket
        notifications), falling back to the file's modification time.
        """
        self.warehouse.ensure_tables([self.feed, rejects_of(self.feed), LOAD_LEDGER])
        triage = triage_files(self._pending(arrivals), self.landing, self.rules)
        if self.rules.quarantine:
            quarantine_files(self.warehouse, self.landing, triage.files)
        if file_count := triage.to_load.get(self.feed.name):
            valid_files = triage.admitted([self.feed])
            batch_size = max(
                self.rules.files_per_batch, math.ceil(file_count / MAX_BATCHES)
            )
            for batch in file_batches(valid_files, file_count, batch_size, FILE_ORDER):
                self._arrived.append(batch)

            def handle_batch(batch_files: DataFrame, _batch_key: str) -> None:
                if self._load_batch(valid_files, batch_files):
                    after_batch()

            stream = parquet_stream(
                self.spark, self._arrived.location, _ARRIVED_FILES, 1
            )
            process_available_batches(stream, f"{self.progress}/stream", handle_batch)
        record_loads(self.warehouse.table(LOAD_LEDGER), self._finished.read())
        return not triage.blocked

    def _pending(self, arrivals: DataFrame | None) -> DataFrame:
        files = self._waiting(discover_files(self.spark, self.landing, [self.feed]))
        ledger = self.warehouse.table(LOAD_LEDGER).read()
        external_entries = ledger.join(
            build_ledger_entries(self._finished.read()),
            list(LOAD_LEDGER.key),
            "left_anti",
        )
        pending = pending_files(files, external_entries, self.rules.match_folder)
        if arrivals is None:
            return pending.withColumn("loaded_at", F.col("modified_at"))
        with_arrival_times = pending.join(
            arrivals.select("path", "arrived_at"), "path", "left"
        )
        return with_arrival_times.withColumn(
            "loaded_at", F.coalesce("arrived_at", "modified_at")
        )

    def _waiting(self, files: DataFrame) -> DataFrame:
        return files.join(self._finished.read(), "path", "left_anti")

    def _load_batch(self, valid_files: DataFrame, batch_files: DataFrame) -> int:
        sort_key = F.struct(*FILE_ORDER)
        (last_file,) = batch_files.agg(F.max(sort_key)).first()
        if last_file is None:
            return 0
        within_cutoff = sort_key <= F.struct(
            timestamp_ntz_literal(last_file.loaded_at), F.lit(last_file.path)
        )
        files = checkpoint(self._waiting(valid_files).filter(within_cutoff))
        if file_count := files.count():
            load_result = load_table(
                self.warehouse, self.landing, self.feed, files, file_count, self.rules
            )
            self._finished.append(
                with_errors(files, load_result).filter("error IS NULL")
            )
        return file_count


def stream_refresh(
    warehouse: Warehouse,
    landing: str,
    progress: str,
    rules: LoadRules = STANDARD_RULES,
    arrivals: DataFrame | None = None,
) -> bool:
    """Ingest weekly sales files as a stream and refresh both derived tables; see `FeedStream.run`.

    The fact table is refreshed after every batch, and the dimension table once at the end.
    """
    stream = FeedStream(warehouse, landing, SALES_WEEKLY, progress, rules)
    succeeded = stream.run(
        arrivals, after_batch=partial(refresh_weekly_fact, warehouse)
    )
    refresh_derived_tables(warehouse)
    return succeeded
