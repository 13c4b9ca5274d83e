"""Conform DataFrames to a table's declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog import AUDIT_COLUMNS, TableSpec
from stallbook.functions.basics import ColumnOrName, as_column
from stallbook.functions.coercion import coerce, with_key_default


def coerce_types(df: DataFrame, spec: TableSpec, lenient: bool = True) -> DataFrame:
    """Cast string columns to their declared types; undeclared columns pass through.

    Of the key columns, only dates can still be null afterwards.
    """
    typed_cols = {
        field.name: coerce(field.name, field, lenient) for field in spec.fields
    }
    key_cols = {
        name: with_key_default(typed_cols[name], spec.field(name)) for name in spec.key
    }
    return df.withColumns(typed_cols | key_cols)


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add missing columns with their declared default or null, and fill nulls in key columns.

    Explicit nulls in non-key columns are preserved.
    """
    missing_cols = {
        field.name: F.lit(field.default).cast(field.type)
        for field in spec.fields
        if field.name not in df.columns
    }
    key_cols = {
        name: with_key_default(missing_cols.get(name, name), spec.field(name))
        for name in spec.key
    }
    return df.withColumns(missing_cols | key_cols)


def add_audit_columns(df: DataFrame, load_time: ColumnOrName) -> DataFrame:
    """Set both audit columns to `load_time`."""
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, as_column(load_time)))


def copy_original_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Copy each column to `<column>_org` to preserve its value before a transformation."""
    return df.withColumns({f"{name}_org": F.col(name) for name in columns})
