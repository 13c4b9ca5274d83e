"""Queries that inspect a snapshot's landing directory before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog import FEEDS, LANDING_FILES, LOAD_LEDGER, SALES_WEEKLY
from stallbook.functions.paths import partition_items
from stallbook.operators.columns import coerce_types
from stallbook.plans import ledger, validation
from stallbook.plans.loading import scan_feed
from stallbook.reports import deliveries
from stallbook.sources import csv_files
from stallbook.sources.listing import discover_files, load_order, route_files
from stallbook.sources.snapshot import read_table, restore_landing


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's CSV files with their partition keys and values, numbered in load order."""
    return load_order(discover_files(spark, restore_landing(spark, data_dir))).select(
        "path",
        "table_name",
        "file_name",
        F.array_join(partition_items("path_pairs", "key"), "/").alias("path_keys"),
        F.array_join(partition_items("path_pairs", "value"), "/").alias("path_values"),
        "loadable",
        "size_bytes",
        "load_order",
    )


def ledger_partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger key of each feed file, whether or not it has been recorded yet."""
    keyed_files = ledger.with_ledger_key(_snapshot_manifest(spark, data_dir))
    return keyed_files.select("path", "ledger_key.*")


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files the next run will process: those whose base name is not in the ledger."""
    files = _snapshot_manifest(spark, data_dir)
    entries = read_table(spark, data_dir, LOAD_LEDGER)
    pending = ledger.pending_files(files, entries)
    return pending.select("path", "table_name", "file_name", "arrived_at")


def read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed file's header and the expected columns for its path."""
    landing = restore_landing(spark, data_dir)
    return csv_files.read_headers(discover_files(spark, landing), landing).select(
        "path",
        "table_name",
        F.array_join("header", "|").alias("header"),
        F.array_join("expected", "|").alias("expected_columns"),
    )


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and duplicate column names in each pending file's header."""
    landing = restore_landing(spark, data_dir)
    entries = read_table(spark, data_dir, LOAD_LEDGER)
    pending = ledger.pending_files(discover_files(spark, landing), entries)
    errors = (
        F.array_join(column, "|").alias(column)
        for column in validation.HEADER_ERROR_COLUMNS
    )
    header_results = validation.validate_headers(pending, landing)
    return header_results.select("path", "table_name", "passed", *errors)


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's file counts and whether validation would block it on the next run."""
    landing = restore_landing(spark, data_dir)
    manifest = discover_files(spark, landing)
    entries = read_table(spark, data_dir, LOAD_LEDGER)
    header_results = validation.validate_headers(
        ledger.pending_files(manifest, entries), landing
    )
    return validation.summarize_feed_validation(
        FEEDS, manifest, entries, header_results
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's header layouts over time, including already loaded files."""
    landing = restore_landing(spark, data_dir)
    header_results = validation.validate_headers(
        _snapshot_manifest(spark, data_dir), landing
    )
    return deliveries.header_drift(header_results)


def misbound_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that receive another column's values in each file with a reordered header."""
    landing = restore_landing(spark, data_dir)
    header_results = validation.validate_headers(
        discover_files(spark, landing), landing
    )
    return deliveries.misbound_columns(header_results)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landing files with the ledger, flagging files skipped due to name collisions."""
    entries = read_table(spark, data_dir, LOAD_LEDGER)
    return deliveries.ledger_reconciliation(
        _snapshot_manifest(spark, data_dir), entries
    )


def scan_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records in the loadable weekly sales files as strings, with partition values."""
    landing = restore_landing(spark, data_dir, [SALES_WEEKLY])
    files = discover_files(spark, landing, [SALES_WEEKLY])
    return scan_feed(files.filter("loadable"), landing, SALES_WEEKLY)


def coerce_sales_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently cast the records from `scan_sales_csv` to their declared types."""
    return coerce_types(scan_sales_csv(spark, data_dir), SALES_WEEKLY)


def load_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly sales values silently altered by lenient casting, per file and column."""
    return deliveries.load_warnings(scan_sales_csv(spark, data_dir), SALES_WEEKLY)


def audit_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records actually in the table for each weekly sales file marked as loaded."""
    landing = restore_landing(spark, data_dir, [SALES_WEEKLY])
    files = discover_files(spark, landing, [SALES_WEEKLY])
    pending = ledger.pending_files(files, read_table(spark, data_dir, LOAD_LEDGER))
    loaded = files.join(pending, "path", "left_anti")
    raw_records = scan_feed(loaded, landing, SALES_WEEKLY)
    stored_records = read_table(spark, data_dir, SALES_WEEKLY)
    return deliveries.audit_records(loaded, raw_records, stored_records, SALES_WEEKLY)


def _snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest from the snapshot's file listing, which includes arrival times."""
    return route_files(
        read_table(spark, data_dir, LANDING_FILES).select("path", "arrived_at")
    )
