"""Validate each feed's pending files, load the eligible ones, and record them in the ledger.

Rows are written before their files are recorded. A run interrupted in between leaves the files
pending, and the next run skips the keys that already exist, so no rows are lost or duplicated.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook import storage
from stallbook.catalog import FEEDS, LOAD_LEDGER, QUARANTINE, TableSpec, rejects_of
from stallbook.functions.basics import first_matching_label, timestamp_ntz_literal
from stallbook.operators.columns import add_audit_columns
from stallbook.plans.ledger import pending_files, record_loads
from stallbook.plans.loading import (
    STANDARD_RULES,
    LoadRules,
    WriteResult,
    load_table,
    with_errors,
)
from stallbook.plans.validation import (
    failure_reason,
    validate_headers,
    summarize_feed_validation,
)
from stallbook.scratch import checkpoint
from stallbook.session import run_concurrently_as_futures
from stallbook.sinks.writes import append_new_keys
from stallbook.sources.csv_files import copy_files
from stallbook.sources.listing import discover_files
from stallbook.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_FOLDER = "quarantined_files"
_RECORD_COUNTS = ("records", "rejected", "duplicates", "added")


@dataclass(frozen=True)
class TriageResult:
    """The planned outcome of each pending file in a run.

    Attributes:
        files: The validated files with their `outcome`: 'loaded', 'skipped' for an unusable path,
            'quarantined' for an invalid header, or 'blocked' along with the rest of their feed.
            After the run, unreadable files have the outcome 'failed' and an `error`.
        blocked: The names of the feeds that are blocked from loading.
        to_load: The number of files to load per feed.
    """

    files: DataFrame
    blocked: tuple[str, ...]
    to_load: Mapping[str, int]

    def admitted(self, feeds: Sequence[TableSpec]) -> DataFrame:
        """Return the files accepted for loading in the given feeds."""
        in_feeds = F.col("table_name").isin([feed.name for feed in feeds])
        return self.files.filter(in_feeds & (F.col("outcome") == "loaded"))


@dataclass(frozen=True)
class IngestReport:
    """The discovered files and write results of one ingestion run.

    `fact_before` is the revision of the weekly fact table before this run's rows were written.
    """

    feeds: Sequence[TableSpec]
    manifest: DataFrame
    ledger_before: DataFrame
    triage: TriageResult
    stored: Mapping[str, Sequence[WriteResult]]
    fact_before: int = 0

    @property
    def incomplete(self) -> list[str]:
        """The names of the feeds with at least one failed file."""
        return [
            name
            for name, batches in self.stored.items()
            if any(batch.failures for batch in batches)
        ]

    def by_feed(self) -> DataFrame:
        """Extend `summarize_feed_validation` with counts of loaded files, skipped files and new rows."""
        outcome = F.col("outcome")
        feed_name = F.col("table_name")
        outcome_counts = self.triage.files.groupBy(feed_name).agg(
            F.count_if(outcome == "loaded").alias("loaded_files"),
            F.count_if(outcome == "skipped").alias("skipped_files"),
        )
        rows_added_by_feed = (
            F.when(feed_name == name, sum(batch.rows_added for batch in batches))
            for name, batches in self.stored.items()
        )
        return (
            summarize_feed_validation(
                self.feeds, self.manifest, self.ledger_before, self.triage.files
            )
            .join(outcome_counts, "table_name", "left")
            .fillna(0)
            .withColumn("rows_added", F.coalesce(*rows_added_by_feed).cast("bigint"))
        )

    def by_file(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return each pending file's outcome and, if it was loaded, its record counts.

        `carry` lists additional columns of `TriageResult.files` to include.
        """
        batch_counts = [
            batch.record_counts for batches in self.stored.values() for batch in batches
        ]
        if any(counts is None for counts in batch_counts):
            raise ValueError("records are only counted in a run whose rules ask for it")
        outcomes = self.triage.files.select("path", "table_name", "outcome", *carry)
        if batch_counts:
            outcomes = outcomes.join(
                reduce(DataFrame.union, batch_counts), "path", "left"
            )
        is_loaded = F.col("outcome") == "loaded"
        count_cols = {
            name: F.when(is_loaded, F.zeroifnull(name) if batch_counts else 0).cast(
                "bigint"
            )
            for name in _RECORD_COUNTS
        }
        return outcomes.withColumns(count_cols)


def triage_files(
    pending: DataFrame, landing: str, rules: LoadRules = STANDARD_RULES
) -> TriageResult:
    """Validate pending files and decide the outcome of each, before anything is loaded."""
    passed = F.col("passed")
    usable = F.col("sound_path" if rules.allow_bare_files else "loadable")
    validated = checkpoint(validate_headers(pending, landing))
    count_cols = F.count_if(~passed).alias("failed"), F.count_if(passed & usable).alias(
        "usable"
    )
    feed_stats = validated.groupBy("table_name").agg(*count_cols).collect()
    blocked = tuple(
        row.table_name for row in feed_stats if row.failed and not rules.quarantine
    )
    for name in blocked:
        log.warning("%s is blocked: a pending file has a bad header", name)
    outcome_conditions = {
        "blocked": F.col("table_name").isin(list(blocked)),
        "quarantined": ~passed,
        "skipped": ~usable,
    }
    return TriageResult(
        files=validated.withColumn(
            "outcome", first_matching_label(outcome_conditions, otherwise="loaded")
        ),
        blocked=blocked,
        to_load={
            row.table_name: row.usable
            for row in feed_stats
            if row.table_name not in blocked
        },
    )


def plan_run(
    warehouse: Warehouse,
    landing: str,
    run_at: datetime,
    feeds: Sequence[TableSpec] = FEEDS,
    rules: LoadRules = STANDARD_RULES,
) -> IngestReport:
    """Discover and validate pending files without changing any table: a dry run of `ingest_all`."""
    ledger = warehouse.table(LOAD_LEDGER).read()
    manifest = discover_files(warehouse.spark, landing, feeds)
    pending = pending_files(manifest, ledger, rules.match_folder)
    timestamped = pending.withColumn("loaded_at", timestamp_ntz_literal(run_at))
    empty_results = {feed.name: () for feed in feeds}
    return IngestReport(
        feeds,
        manifest,
        ledger,
        triage_files(timestamped, landing, rules),
        empty_results,
    )


def ingest_all(
    warehouse: Warehouse,
    landing: str,
    run_at: datetime,
    feeds: Sequence[TableSpec] = FEEDS,
    rules: LoadRules = STANDARD_RULES,
) -> IngestReport:
    """Load the feeds concurrently, timestamping new rows and ledger entries with `run_at`.

    A blocked feed is reported without affecting other feeds, and an unreadable file stays pending
    without affecting other files. If writing a feed fails, the error is raised after the other
    feeds have been loaded and recorded.
    """
    return execute_plan(
        warehouse, landing, plan_run(warehouse, landing, run_at, feeds, rules), rules
    )


def execute_plan(
    warehouse: Warehouse,
    landing: str,
    plan: IngestReport,
    rules: LoadRules = STANDARD_RULES,
) -> IngestReport:
    """Load the files accepted by `plan_run` and record them in the ledger."""
    feeds, triage = plan.feeds, plan.triage
    warehouse.ensure_tables([*feeds, *map(rejects_of, feeds), LOAD_LEDGER])

    def load_feed(feed: TableSpec) -> list[WriteResult]:
        file_count = triage.to_load.get(feed.name, 0)
        batches = load_table(
            warehouse, landing, feed, triage.admitted([feed]), file_count, rules
        )
        rows_added = sum(batch.rows_added for batch in batches)
        log.info("%s: %d files added %d rows", feed.name, file_count, rows_added)
        return batches

    jobs = [partial(load_feed, feed) for feed in feeds]
    if rules.quarantine:
        jobs.append(partial(quarantine_files, warehouse, landing, triage.files))
    futures = run_concurrently_as_futures(warehouse.spark, jobs)
    results = {
        feed: future.result()
        for feed, future in zip(feeds, futures)
        if future.exception() is None
    }
    files = with_errors(
        triage.files, (batch for batches in results.values() for batch in batches)
    )
    outcome = F.when(F.isnotnull("error"), "failed").otherwise(F.col("outcome"))
    triage = replace(triage, files=files.withColumn("outcome", outcome))
    if any(triage.to_load.get(feed.name) for feed in results):
        record_loads(warehouse.table(LOAD_LEDGER), triage.admitted(list(results)))
    for future in futures:
        future.result()
    return replace(
        plan,
        triage=triage,
        stored={feed.name: batches for feed, batches in results.items()},
    )


def quarantine_files(warehouse: Warehouse, landing: str, files: DataFrame) -> None:
    """Copy newly quarantined files to the warehouse and record the failure reason for each.

    The landing folder is not modified, so a file that is fixed there loads in the next run.
    """
    table = warehouse.table(QUARANTINE)
    quarantined = files.filter("outcome = 'quarantined'").withColumn(
        "reason", failure_reason()
    )
    new_files = quarantined.join(table.read(), list(QUARANTINE.key), "left_anti")
    readable = new_files.filter("read_error IS NULL").select(
        "path", F.col("path").alias("copy")
    )
    source = storage.qualify(warehouse.spark, landing)
    copy_files(readable, source, f"{warehouse.location}/{QUARANTINE_FOLDER}")
    append_new_keys(table, add_audit_columns(new_files, "loaded_at"))
