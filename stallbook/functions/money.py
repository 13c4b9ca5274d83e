"""Exact arithmetic on decimal amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.catalog import MEASURE_TYPE, TOTAL_TYPE
from stallbook.functions.basics import ColumnOrName, as_column


def allocate_equally(amount: ColumnOrName, num_shares: ColumnOrName) -> Column:
    """Return `amount / num_shares`, rounded half away from zero. The remainder is not allocated.

    Most amounts have a single recipient and skip the expensive decimal division.
    """
    amount = as_column(amount)
    num_shares = as_column(num_shares)
    share = (amount / num_shares).cast(MEASURE_TYPE)
    return F.when(num_shares == 1, amount.cast(MEASURE_TYPE)).otherwise(share)


def total(amount: ColumnOrName) -> Column:
    """Return the exact decimal sum, or null if all values are null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_columns(*columns: str) -> list[Column]:
    """Return the `total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in columns]


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
