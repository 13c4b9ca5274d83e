"""Exact set intersection sizes, computed as a tiled sparse matrix product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join


def count_shared_items(
    owner_items: DataFrame, scope_cols: Sequence[str], block_size: int = 256
) -> DataFrame:
    """Count the `shared` items of each pair `owner_a` < `owner_b` with at least one in common.

    `owner_items` must have distinct rows of `scope_cols`, `owner` and `item`. Only pairs that share
    an item are generated, but the result itself is quadratic in an item's owner count. Owners of a
    popular item are hashed into blocks of about `block_size`, and each pair of blocks is a separate
    tile, so no task holds all of that item's owners. Items with the same owners are expanded once.
    """
    item_key = [*scope_cols, "item"]
    owner = F.col("owner")
    block = F.col("block")
    owner_counts = owner_items.groupBy(item_key).count().filter("count > 1")
    block_count = F.ceil(F.col("count") / block_size)
    tile_assignments = (
        lookup_join(owner_items, owner_counts, item_key)
        .withColumn("block", F.pmod(F.xxhash64(owner), block_count))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), block_count - 1)))
        .withColumns(
            {"low": F.least(block, "facing"), "high": F.greatest(block, "facing")}
        )
    )
    owner_lists = (
        F.sort_array(F.collect_list(F.when(block == F.col(side), owner))).alias(
            f"{side}_owners"
        )
        for side in ("low", "high")
    )
    tiles = tile_assignments.groupBy(*item_key, "low", "high").agg(*owner_lists)
    distinct_tiles = tiles.groupBy(
        *scope_cols, "low", "high", "low_owners", "high_owners"
    ).count()
    # Tiles are small but expensive to explode, so fix the partition count to prevent coalescing.
    partition_count = int(
        owner_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        distinct_tiles.repartition(partition_count)
        .withColumn("x", F.explode("low_owners"))
        .withColumn("y", F.explode("high_owners"))
        .filter("x < y OR low != high")
        .groupBy(
            *scope_cols,
            F.least("x", "y").alias("owner_a"),
            F.greatest("x", "y").alias("owner_b"),
        )
        .agg(F.sum("count").alias("shared"))
    )
