"""Parse Hive-style `key=value` partition segments in file paths, without decoding or trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.basics import ColumnOrName, as_column


def base_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def partition_pairs(path: ColumnOrName) -> Column:
    """Return an array of (key, value) structs in path order. A second `=` truncates the value."""

    def parse_segment(segment: Column) -> Column:
        parts = F.split(segment, "=")
        return F.struct(parts[0].alias("key"), parts[1].alias("value"))

    return F.transform(
        F.filter(F.split(path, "/"), lambda seg: seg.contains("=")), parse_segment
    )


def partition_items(pairs: ColumnOrName, item: str = "key") -> Column:
    """Extract an array of either the keys or the values from `partition_pairs`."""
    if item not in ("key", "value"):
        raise ValueError(f"item must be 'key' or 'value', not {item!r}")
    return as_column(pairs)[item]


def partition_value(pairs: ColumnOrName, key: Column) -> Column:
    """Return the last value for `key` in `partition_pairs`, or null if the key is missing."""
    return F.try_element_at(
        F.filter(pairs, lambda pair: pair["key"] == key), F.lit(-1)
    )["value"]


def has_malformed_segment(path: ColumnOrName) -> Column:
    """Return true when any path segment contains more than one `=`."""
    return as_column(path).rlike("=[^/]*=")
