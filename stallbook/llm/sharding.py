"""Assign rows to shards using a lookup table populated round-robin.

Implements consistent hashing from Eisenbud et al., "Maglev" (2016). Slot counts differ by at most
one between shards, and adding or removing a shard moves few rows between the other shards.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Collection, Iterator
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.basics import ColumnOrName, as_column

# Both are prime. The size is capped because the table is broadcast; 100 slots per shard keep the
# shards balanced to within 1%.
TABLE_SIZE, MAX_TABLE_SIZE = 65_537, 1_000_003


def build_lookup_table(
    shards: Collection[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard table, giving each shard its next preferred free slot round-robin."""
    if not 2 <= table_size <= MAX_TABLE_SIZE or not all(
        table_size % n for n in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(
            f"the table's size must be a prime of at most {MAX_TABLE_SIZE}"
        )
    if not 1 <= len(set(shards)) <= table_size:
        raise ValueError(f"there must be 1 to {table_size} shards")
    permutations = cycle(
        [(shard, _slot_permutation(shard, table_size)) for shard in sorted(set(shards))]
    )
    slot_to_shard: dict[int, int] = {}
    for shard, slots in islice(permutations, table_size):
        slot_to_shard[next(slot for slot in slots if slot not in slot_to_shard)] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def assign_shards(
    df: DataFrame,
    shards: Collection[int],
    key: ColumnOrName = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add or replace the `shard` column without a shuffle.

    Assignment depends only on the key cast to string, so the document text may be null or of any
    length. Duplicate rows share a shard, as do all rows with a null key.
    """
    lookup_json = F.lit(json.dumps(build_lookup_table(shards, table_size)))
    lookup_df = df.sparkSession.tvf.posexplode(F.from_json(lookup_json, "array<int>"))
    slot = (
        F.pmod(F.xxhash64(as_column(key).cast("string")), table_size)
        .cast("int")
        .alias("pos")
    )
    joined_df = df.select(F.struct("*").alias("row"), slot).join(
        F.broadcast(lookup_df), "pos"
    )
    return joined_df.select(
        F.col("row").withField("shard", F.col("col")).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write Parquet to a new directory, with one `shard=N` partition per non-empty shard.

    Spark splits a large shard into several files, each written by a separate task.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(location)


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Return a shard's slot preference order. The size is prime, so any stride visits all slots."""
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
    quotient, offset = divmod(digest, table_size)
    return (
        slot % table_size for slot in count(offset, quotient % (table_size - 1) + 1)
    )
