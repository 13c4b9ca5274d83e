"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stallbook.catalog import (
    FEEDS,
    LANDING_FILES,
    LOAD_LEDGER,
    SALES_STAGED,
    SALES_WEEKLY,
)

SNAPSHOT_TABLES = (*FEEDS, LOAD_LEDGER, SALES_STAGED, LANDING_FILES)
MONDAY = date(2025, 1, 6)
LOADED_AT = datetime(2025, 1, 15)
DEFAULT_FOLDER = "marketplace=us/root_category_id=10/year=2025/week=02"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,1)": pa.decimal128(3, 1),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(20,2)": pa.decimal128(20, 2),
}


def arrow_table(spec, rows):
    """Build an Arrow table from dicts. Missing columns are null; decimals may be strings or ints."""

    def build_column(field):
        values = [row.get(field.name) for row in rows]
        if field.type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        return pa.array(values, _ARROW_TYPES[field.type])

    return pa.table({field.name: build_column(field) for field in spec.stored_fields})


def make_df(spark, rows, spec=SALES_WEEKLY):
    return spark.createDataFrame(arrow_table(spec, rows), spec.schema)


def make_sale(asin="A", weeks_later=0, **overrides):
    """Build a weekly sales row with all key columns populated."""
    start = MONDAY + timedelta(weeks=weeks_later)
    return {
        "marketplace": "us",
        "root_category_id": 10,
        "year": 2025,
        "week": f"{2 + weeks_later:02}",
        "start_date": start,
        "end_date": start + timedelta(days=6),
        "asin": asin,
        "created_datetime": LOADED_AT,
        "modified_datetime": LOADED_AT,
    } | overrides


def write_snapshot(folder, tables):
    for spec in SNAPSHOT_TABLES:
        table = arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(table, Path(folder) / f"{spec.name}.parquet")
    return str(folder)


def write_file(landing, path, content):
    target = Path(landing) / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content.encode())
    return target


def write_feed_file(
    landing, name, rows, folder=DEFAULT_FOLDER, feed=SALES_WEEKLY, header=None
):
    """Write rows to a feed CSV file. The default header omits the folder's partition columns."""
    partition_columns = [segment.partition("=")[0] for segment in folder.split("/")]
    header = header or [
        column for column in feed.declared if column not in partition_columns
    ]
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, header, restval="\\N", extrasaction="ignore", lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(rows)
    return write_file(landing, Path(feed.folder, folder, name), buffer.getvalue())


def values(df, *columns):
    """Collect the selected columns as sorted tuples, or as sorted values if one column is given."""
    tuples = sorted(
        map(tuple, df.selectExpr(*columns or ["*"]).collect()), key=_sort_key
    )
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def run_sql(snapshot, statement):
    """Run DuckDB SQL against a snapshot's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for spec in SNAPSHOT_TABLES:
            connection.read_parquet(f"{snapshot}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_result(df, expected):
    """Assert that column names, types and rows match: doubles within 1e-9, all else exactly."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"\n   got {got}\nwanted {wanted}"
    assert actual.num_rows == expected.num_rows


def final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sorted_rows(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row):
    return [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
