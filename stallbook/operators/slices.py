"""Split a table into deterministic slices by key hash, so that long jobs can run in batches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_COUNT = 1024


def hash_slice(column: str, slice_count: int = SLICE_COUNT) -> Column:
    """Hash a string to a slice ID. MD5 keeps it stable across Spark versions and other engines."""
    leading_bits = F.conv(F.substring(F.md5(column), 1, 8), 16, 10).cast("bigint")
    return (leading_bits % slice_count).cast("int")


def scan_key_slice(
    df: DataFrame, column: str, slices: Iterable[int], slice_count: int = SLICE_COUNT
) -> DataFrame:
    """Return the rows in the given slices. Slices are disjoint and together cover every row."""
    slice_ids = sorted(set(slices))
    if not slice_ids or slice_ids[0] < 0 or slice_ids[-1] >= slice_count:
        raise ValueError(f"give at least one slice, each from 0 to {slice_count - 1}")
    return df.filter(hash_slice(column, slice_count).isin(slice_ids))
