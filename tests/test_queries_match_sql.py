"""Test that queries with a reference SQL statement match its results in DuckDB."""

import csv
import io

import pytest
from stallbook.queries.statements import duckdb_sql
from tests.awkward import generate_edge_case_tables
from tests.support import run_sql, write_snapshot


@pytest.mark.parametrize("seed", range(6))
def test_sql_csv_parsing_matches_python_csv_module(tmp_path, seed):
    tables = generate_edge_case_tables(seed)
    expected = {}
    for file in tables["landing_files"]:
        buffer = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
        if file["path"].endswith(".csv"):
            expected |= {
                (file["path"], n): row
                for n, row in enumerate(filter(None, csv.reader(buffer)))
            }
    actual = run_sql(
        write_snapshot(tmp_path, tables), duckdb_sql("csv_records")
    ).to_pylist()
    assert {
        (row["path"], row["record_no"]): row["fields"] for row in actual
    } == expected
