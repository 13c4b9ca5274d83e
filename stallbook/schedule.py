"""Scheduled job entry point: ingest the feeds, then refresh the derived tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog import FEEDS, SALES_WEEKLY, TABLES, WEEKLY_FACT, TableSpec
from stallbook.functions.basics import first_matching_label, string_array_literal
from stallbook.functions.money import total
from stallbook.operators.joins import split_by_bloom_filter
from stallbook.plans.ingest import IngestReport, execute_plan, plan_run
from stallbook.plans.loading import STANDARD_RULES, LoadRules, WriteResult
from stallbook.plans.refresh import refresh_derived_tables
from stallbook.warehouse import Warehouse


def scheduled_run(
    spark: SparkSession,
    landing: str,
    location: str,
    run_at: datetime,
    rules: LoadRules = STANDARD_RULES,
) -> DataFrame:
    """Incrementally load a landing directory into the warehouse at `location`.

    Returns one row per table with its status, row counts before and after, and total revenue. A
    feed is 'blocked' if a header is invalid and 'incomplete' if a file could not be read; derived
    tables are refreshed from the stored data regardless. The run is safe to retry after a failure
    at any point, and is a no-op if there are no new files.
    """
    warehouse = Warehouse(spark, location)
    warehouse.ensure_tables()
    tables_before = {spec: warehouse.table(spec).read() for spec in TABLES}
    plan = plan_run(warehouse, landing, run_at, FEEDS, rules)
    return _summarize_tables(
        warehouse, tables_before, finish_run(warehouse, landing, plan, rules)
    )


def finish_run(
    warehouse: Warehouse,
    landing: str,
    plan: IngestReport,
    rules: LoadRules = STANDARD_RULES,
) -> IngestReport:
    """Execute an ingest plan, then refresh the derived tables from the successfully stored data."""
    report = execute_plan(warehouse, landing, plan, rules)
    previous_fact_revision = warehouse.table(WEEKLY_FACT).latest().number
    refresh_derived_tables(warehouse)
    return replace(report, fact_before=previous_fact_revision)


def rows_added_by_file(warehouse: Warehouse, report: IngestReport) -> DataFrame:
    """Return each pending file's outcome and the row counts added to its table and the weekly fact.

    `report` must come from a run that has just finished with record counting enabled in its rules.
    The fact table scan is pruned to the weeks the run loaded and skips folders that predate it.
    """
    files_df = report.by_file(carry=["loaded_at"])
    table = warehouse.table(WEEKLY_FACT)
    key_cols = list(SALES_WEEKLY.key)
    fact_df = table.read_folders(
        table.latest().folders_written_after(report.fact_before)
    )

    def join_to_fact(result: WriteResult) -> DataFrame:
        pruned_df = fact_df.filter(table.partition_name.isin(sorted(result.partitions)))
        return result.added_keys.join(
            split_by_bloom_filter(pruned_df, result.added_keys, key_cols)[0], key_cols
        )

    matched_dfs = map(join_to_fact, report.stored[SALES_WEEKLY.name])
    path_dfs = (
        df.select("path") for df in (files_df.filter(F.lit(False)), *matched_dfs)
    )
    fact_counts_df = reduce(DataFrame.union, path_dfs).groupBy("path").count()
    return files_df.join(fact_counts_df, "path", "left").select(
        F.col("loaded_at").alias("run_at"),
        "path",
        "table_name",
        "outcome",
        F.zeroifnull("added").alias("rows_added"),
        F.zeroifnull("count").alias("fact_rows_added"),
    )


def _summarize_tables(
    warehouse: Warehouse,
    tables_before: Mapping[TableSpec, DataFrame],
    report: IngestReport,
) -> DataFrame:
    null_col, state = F.lit(None), F.col("state")
    names_df = warehouse.spark.tvf.explode(
        string_array_literal(spec.name for spec in tables_before)
    )
    dfs = [
        names_df.select("col", null_col, null_col).toDF(
            "table_name", "state", "revenue"
        )
    ]
    for spec, before_df in tables_before.items():
        name = F.lit(spec.name)
        revenue = "revenue" if "revenue" in spec.declared else null_col
        dfs.append(before_df.select(name, F.lit("before"), null_col))
        dfs.append(warehouse.table(spec).read().select(name, F.lit("after"), revenue))
    tables_by_status = {
        "blocked": report.triage.blocked,
        "incomplete": report.incomplete,
    }
    conditions = {
        status: F.col("table_name").isin(list(names))
        for status, names in tables_by_status.items()
    }
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("table_name")
        .agg(
            first_matching_label(conditions, otherwise="ok").alias("status"),
            F.count_if(state == "before").alias("rows_before"),
            F.count_if(state == "after").alias("rows_after"),
            total("revenue").alias("revenue_total"),
        )
    )
