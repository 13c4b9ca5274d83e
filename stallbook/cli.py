"""Load CSV deliveries of marketplace sales into keyed tables, and report on them."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from stallbook.catalog import (
    REPRESENTATIVE_SALES,
    FEEDS,
    PRODUCT_DIM,
    SALES_STAGED,
    SALES_WEEKLY,
    TABLES,
    WEEKLY_FACT,
)
from stallbook.operators.slices import SLICE_COUNT
from stallbook.plans import backfill
from stallbook.plans.cleaning import unify_brands
from stallbook.plans.ingest import plan_run
from stallbook.plans.loading import SAFE_RULES, STANDARD_RULES, LoadRules
from stallbook.plans.rollback import roll_back_load
from stallbook.plans.validation import failure_reason
from stallbook.queries.registry import named_queries
from stallbook.schedule import scheduled_run
from stallbook.session import start_session
from stallbook.sinks.jdbc import Database, DatabaseTable, export_jdbc, upsert_jdbc
from stallbook.sinks.writes import append_new_keys
from stallbook.sources.snapshot import restore_snapshot
from stallbook.streaming.files import stream_refresh
from stallbook.warehouse import Warehouse

# Exit codes. A blocked feed or failed file is non-fatal but needs manual review.
OK, BLOCKED = 0, 3

_MAX_DISPLAY_ROWS = 50
_TABLES_BY_NAME = {spec.name: spec for spec in TABLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.command(args)


def _run(args: Namespace) -> int:
    """Load all feeds, then refresh the product dimension and the weekly fact table."""
    run_at = args.run_at or _utc_now()
    summary_df = scheduled_run(
        start_session(), args.landing, args.warehouse, run_at, _build_load_rules(args)
    )
    _show(summary_df.cache())
    return OK if summary_df.filter("status != 'ok'").isEmpty() else BLOCKED


def _validate(args: Namespace) -> int:
    """Validate the headers of pending files without making changes."""
    plan = plan_run(
        _open_warehouse(args), args.landing, _utc_now(), rules=_build_load_rules(args)
    )
    _show(
        plan.by_feed()
        .drop("rows_added")
        .withColumnRenamed("loaded_files", "files_to_load")
    )
    _show(
        plan.triage.files.filter("NOT passed").select(
            "path", failure_reason().alias("reason")
        )
    )
    return BLOCKED if plan.triage.blocked else OK


def _stream(args: Namespace) -> int:
    """Stream new weekly sales files through to the derived tables, then stop."""
    passed = stream_refresh(
        _open_warehouse(args), args.landing, args.progress, _build_load_rules(args)
    )
    return OK if passed else BLOCKED


def _append_staged(args: Namespace) -> int:
    """Append typed sales rows from Parquet to sales_weekly, skipping existing keys."""
    warehouse = _open_warehouse(args)
    staged_df = warehouse.spark.read.schema(SALES_STAGED.schema).parquet(args.source)
    append_fn = (
        backfill.migrate_to_primary_key if args.fill_keys else backfill.append_backfill
    )
    print(f"{append_fn(warehouse, staged_df)} rows added")
    return OK


def _rebuild(args: Namespace) -> int:
    """Rebuild both derived tables for a range of product slices."""
    warehouse = _open_warehouse(args)
    slices = range(args.first_slice, args.last_slice + 1)
    sales_df = warehouse.table(SALES_WEEKLY).read()
    print(
        f"{backfill.backfill_product_dim(warehouse, sales_df, slices)} dimension rows changed"
    )
    print(
        f"{backfill.backfill_weekly_fact(warehouse, sales_df, slices)} fact rows changed"
    )
    return OK


def _roll_back(args: Namespace) -> int:
    """Roll back one day's weekly sales load so its files can be reloaded."""
    print(f"{roll_back_load(_open_warehouse(args), args.day)} rows removed")
    return OK


def _clean(args: Namespace) -> int:
    """Standardize brand spellings in the product dimension."""
    print(f"{unify_brands(_open_warehouse(args))} rows changed")
    return OK


def _compact(args: Namespace) -> int:
    """Compact small writes in updatable tables and list the superseded folders."""
    warehouse = _open_warehouse(args)
    for table in (
        warehouse.table(spec)
        for spec in (*TABLES, REPRESENTATIVE_SALES)
        if spec.updatable
    ):
        table.compact()
        for folder in table.superseded_folders():
            print(folder)
    return OK


def _export(args: Namespace) -> int:
    """Sync a table to a relational database over JDBC."""
    table = _open_warehouse(args).table(_TABLES_BY_NAME[args.table])
    write_fn = upsert_jdbc if table.spec in (PRODUCT_DIM, WEEKLY_FACT) else export_jdbc
    print(f"{write_fn(_open_database_table(args), table.read())} rows delivered")
    return OK


def _import(args: Namespace) -> int:
    """Import historical rows from a relational database, skipping existing keys."""
    table = _open_warehouse(args).table(_TABLES_BY_NAME[args.table])
    print(f"{append_new_keys(table, _open_database_table(args).read())} rows added")
    return OK


def _unpack(args: Namespace) -> int:
    """Restore a snapshot to a new landing folder and warehouse, and print them as CLI options."""
    landing, warehouse = restore_snapshot(start_session(), args.data, FEEDS)
    print(f"--landing={landing} --warehouse={warehouse.location}")
    return OK


def _query(args: Namespace) -> int:
    """Run a named query on a snapshot or, if it is a report, on a warehouse."""
    result_df = named_queries()[args.name](start_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)
    return OK


def _list_queries(_args: Namespace) -> int:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
    return OK


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stallbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    table_opts = _table_options()
    load_opts = _load_options()
    database_opts = _database_options()

    def add_command(
        name: str, command: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = command.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    run = add_command("run", _run, table_opts, load_opts)
    run.add_argument(
        "--run-at", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    add_command("validate", _validate, table_opts, load_opts)
    stream = add_command("stream", _stream, table_opts, load_opts)
    stream.add_argument(
        "--progress", required=True, help="where the stream keeps its place"
    )
    staged = add_command("add-staged", _append_staged, table_opts)
    staged.add_argument(
        "--source", required=True, help="Parquet shaped like sales_staged"
    )
    staged.add_argument(
        "--fill-keys", action="store_true", help="read null key values as '' or 0"
    )
    rebuild = add_command("rebuild", _rebuild, table_opts)
    rebuild.add_argument("--first-slice", type=int, default=0)
    rebuild.add_argument("--last-slice", type=int, default=SLICE_COUNT - 1)
    roll_back = add_command("roll-back", _roll_back, table_opts)
    roll_back.add_argument("--day", required=True, type=date.fromisoformat)
    add_command("clean", _clean, table_opts)
    add_command("compact", _compact, table_opts)
    add_command("export", _export, table_opts, database_opts)
    add_command("import", _import, table_opts, database_opts)
    add_command("unpack", _unpack).add_argument(
        "--data", required=True, help="a snapshot"
    )
    query = add_command("query", _query)
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="a snapshot or a warehouse")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    add_command("queries", _list_queries)
    return parser


def _table_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    return options


def _load_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--landing", required=True, help="the folder that the vendor delivers to"
    )
    options.add_argument(
        "--safe", action="store_true", help="bind by name, tell files by folder"
    )
    options.add_argument(
        "--quarantine", action="store_true", help="set bad files aside and go on"
    )
    return options


def _database_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--table", required=True, choices=_TABLES_BY_NAME)
    options.add_argument(
        "--named", help="the table's name in the database, if it differs"
    )
    options.add_argument("--url", required=True, help="a JDBC URL")
    options.add_argument(
        "--properties", type=Path, help="a JSON file of connection properties"
    )
    options.add_argument("--connections", type=int, default=Database.connections)
    return options


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(start_session(), args.warehouse)


def _open_database_table(args: Namespace) -> DatabaseTable:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    spec = replace(_TABLES_BY_NAME[args.table], name=args.named or args.table)
    return DatabaseTable(
        start_session(), spec, Database(args.url, properties, args.connections)
    )


def _build_load_rules(args: Namespace) -> LoadRules:
    return replace(
        SAFE_RULES if args.safe else STANDARD_RULES, quarantine=args.quarantine
    )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
