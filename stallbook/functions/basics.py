"""Common column expressions shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an `array<string>` literal that keeps its type even when empty."""
    return F.array(*map(F.lit, values)).cast("array<string>")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def descending(*columns: str) -> list[Column]:
    """Return descending sort expressions, with nulls last."""
    return [F.desc(name) for name in columns]


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true when all of the columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or `otherwise` if none match."""
    labels = (F.when(cond, label) for label, cond in conditions.items())
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in input order."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once.

    Spark interprets the body instead of generating code for it. This suits long expressions that
    run on few rows and would be too large for the JVM to compile if inlined for many columns.
    """
    return F.transform(F.array(value), body)[0]
