"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.scratch import save

# Maximum number of 64-bit words in the filter built by `split_by_bloom_filter`. With ten million
# keys, the false positive rate is about 5%.
FILTER_WORDS = 1 << 20


def lookup_join(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup `table` that is unique on `key`, allowing Spark to split skewed keys.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A table that was just grouped by the key
    breaks the first condition, and grouping the result by it breaks the second. Adding a hash of
    the key to the join satisfies both. Spark still broadcasts the table if its measured size is
    small. The join key must have the same types on both sides.
    """
    key_hash = F.xxhash64(*key)
    left = df.withColumn("_digest", key_hash)
    right = table.withColumn("_digest", key_hash)
    return left.join(right, ["_digest", *key], how).drop("_digest")


def filter_by_groups(
    df: DataFrame, groups_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose values in the coarse-grained `group_cols` also occur in `groups_df`.

    The groups are materialized first so that Spark knows their size when planning the join. If
    there are few, it broadcasts them instead of shuffling `df`.
    """
    return lookup_join(
        df, save(groups_df.select(*group_cols).distinct()), group_cols, "left_semi"
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches in `keys_df` and definite non-matches.

    Only the possible matches then need an exact join. The Bloom filter has a bounded size, so more
    keys produce more false positives, but never false negatives.
    """
    word_index, mask = _bloom_filter_position(
        [F.col(name).cast(df.schema[name].dataType) for name in key]
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def as_of_join(
    df: DataFrame, history: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to the latest `history` row for its key at or before its `time_col`.

    `history` must be unique on `key` and `time_col`; unmatched rows get nulls. Both sides are
    unioned and sorted by time within each key, which avoids joining rows to superseded versions.
    """
    value_cols = [name for name in history.columns if name not in (*key, time_col)]
    versions = history.select(*key, time_col, F.struct(*value_cols).alias("_version"))
    is_left_row = F.isnull("_version")
    key_window = Window.partitionBy(*key).orderBy(time_col, is_left_row)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.unionByName(versions, allowMissingColumns=True)
        .withColumn(
            "_current", F.last("_version", ignorenulls=True).over(running_window)
        )
        .filter(is_left_row)
        .select(*df.columns, "_current.*")
    )


def _bloom_filter_position(key: Sequence[Column]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of its three bits in that word."""
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("bigint")
    offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bits = (F.call_function("shiftleft", one, offset) for offset in offsets)
    return F.pmod(key_hash, FILTER_WORDS), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
