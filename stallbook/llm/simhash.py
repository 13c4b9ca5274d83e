"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Two fingerprints within Hamming distance `2r` share a variant within distance `r` of both. Each
fingerprint therefore emits all its variants within `r` bits, and equal variants identify candidate
pairs. Variants are shuffled by their bit prefix, the *cell*. All variants of one fingerprint in one
cell are shuffled as a single row and expanded afterwards: with 1,024 cells, 56 rows represent the
2,081 variants within two bits.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.basics import ColumnOrName
from stallbook.llm.arrays import isin_sorted, min_reachable_nodes, find_runs
from stallbook.llm.texts import as_bytes, select_docs_with_id, map_texts
from stallbook.operators.graphs import connected_components
from stallbook.operators.joins import lookup_join
from stallbook.scratch import save

BITS, SEED = 64, 42

# Cells with more variants than this are split on a longer prefix to bound task memory.
MAX_CELL_VARIANTS = 2_000_000

_LEAST_CELL_BITS, _SPLIT_BITS = 10, 6
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than `shingle_words` is a single shingle. Null
    texts and texts with no words have fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in as_bytes(texts)]
        )

    return map_texts(text, hash_batch, pa.int64())


def cluster_by_simhash(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's minimum id).

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Null and empty
    texts are linked like any other, duplicate rows are kept, and rows with a null id are dropped.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints_df = save(
        select_docs_with_id(docs_df).select("doc_id", fingerprint_col)
    )
    nodes_df = save(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components_df = connected_components(link_fingerprints(nodes_df, max_distance))
    clusters_df = nodes_df.join(components_df, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return lookup_join(fingerprints_df, clusters_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one copy of the lowest-id row in each `cluster_by_simhash` cluster, with all columns."""
    clusters_df = cluster_by_simhash(docs_df, shingle_words, max_distance)
    representative_ids_df = clusters_df.filter("doc_id = component_id").select("doc_id")
    hashed_df = docs_df.select(
        "doc_id", F.xxhash64("text").alias("digest"), F.struct("*").alias("row")
    )
    representatives_df = hashed_df.join(representative_ids_df, "doc_id", "left_semi")
    return representatives_df.dropDuplicates(["doc_id", "digest"]).select("row.*")


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_cell_variants: int = MAX_CELL_VARIANTS,
) -> DataFrame:
    """Return edges (`a`, `b`) giving the same components as all pairs within `max_distance` bits.

    `fingerprints_df` has one row per `fingerprint`, with its representative `node`.
    """
    radius = math.ceil(max_distance / 2)
    variant_count = fingerprints_df.count() * _hamming_ball_size(BITS, radius)
    cell_bits = max(
        _LEAST_CELL_BITS, (2 * variant_count // max_cell_variants).bit_length()
    )
    partition_count = max(
        fingerprints_df.sparkSession.sparkContext.defaultParallelism,
        variant_count >> 27,
    )
    cells_df = fingerprints_df.repartition(partition_count, "fingerprint")
    cells_df = cells_df.select(
        "node", "fingerprint", F.lit(0).cast("bigint").alias("cell")
    )
    prefix_bits, edge_dfs = 0, []
    while True:
        next_prefix_bits = min(
            prefix_bits + _SPLIT_BITS if prefix_bits else cell_bits, BITS
        )
        cells_df, prefix_bits = (
            _flip_bits(cells_df, prefix_bits, next_prefix_bits, radius),
            next_prefix_bits,
        )
        ball_sizes = F.lit(
            [
                _hamming_ball_size(BITS - prefix_bits, radius - flips)
                for flips in range(radius + 1)
            ]
        )
        cell_sizes_df = cells_df.groupBy("cell").agg(
            F.sum(ball_sizes[_prefix_distance(prefix_bits)]).alias("variants")
        )
        oversized_df = save(
            cell_sizes_df.filter(
                (F.col("variants") > max_cell_variants) & F.lit(prefix_bits < BITS)
            )
        )
        is_last = oversized_df.isEmpty()
        within_limit_df = (
            cells_df
            if is_last
            else lookup_join(cells_df, oversized_df, ["cell"], "left_anti")
        )
        edge_dfs.append(_links_by_cell(within_limit_df, prefix_bits, max_distance))
        if is_last:
            return reduce(DataFrame.union, edge_dfs)
        cells_df = save(lookup_join(cells_df, oversized_df, ["cell"], "left_semi"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLE_BATCH_SIZE]).reshape(
            -1, BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hash_bytes)), "little", signed=True
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))


def _bit_flip_masks(start: int, stop: int, radius: int) -> np.ndarray:
    """Return all masks flipping at most `radius` bits in [`start`, `stop`), where 0 is the MSB."""
    bits = [1 << (BITS - 1 - position) for position in range(start, stop)]
    masks = [
        sum(subset)
        for flips in range(radius + 1)
        for subset in combinations(bits, flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _prefix_mask(prefix_bits: int) -> int:
    """Return a mask of the `prefix_bits` most significant bits."""
    return -1 << (BITS - prefix_bits) if prefix_bits else 0


def _fingerprint_prefix(prefix_bits: int) -> Column:
    return F.col("fingerprint").bitwiseAND(
        F.lit(_prefix_mask(prefix_bits)).cast("bigint")
    )


def _prefix_distance(prefix_bits: int) -> Column:
    return F.bit_count(_fingerprint_prefix(prefix_bits).bitwiseXOR(F.col("cell")))


def _flip_bits(
    cells_df: DataFrame, prefix_bits: int, next_prefix_bits: int, radius: int
) -> DataFrame:
    """Explode each row into all `next_prefix_bits`-bit cells reachable with its remaining flips."""
    base_cell = (
        _fingerprint_prefix(next_prefix_bits)
        .bitwiseXOR(_fingerprint_prefix(prefix_bits))
        .bitwiseOR(F.col("cell"))
    )
    return (
        cells_df.withColumn(
            "mask",
            F.explode(F.lit(_bit_flip_masks(prefix_bits, next_prefix_bits, radius))),
        )
        .select(
            "node", "fingerprint", base_cell.bitwiseXOR(F.col("mask")).alias("cell")
        )
        .filter(_prefix_distance(next_prefix_bits) <= radius)
    )


def _links_by_cell(
    cells_df: DataFrame, prefix_bits: int, max_distance: int
) -> DataFrame:
    return cells_df.groupBy("cell").applyInArrow(
        lambda cell: _link_cell_collisions(prefix_bits, max_distance, cell),
        "a bigint, b bigint",
    )


def _link_cell_collisions(
    prefix_bits: int, max_distance: int, cell: pa.Table
) -> pa.Table:
    """Enumerate a cell's variants and link the fingerprints that share one.

    Each fingerprint is paired only with the one nearest to the shared variant. By the triangle
    inequality, this connects every pair that has the variant as its midpoint.
    """
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    fingerprints = cell["fingerprint"].to_numpy()
    centers = cell["cell"].to_numpy() | (fingerprints & ~_prefix_mask(prefix_bits))
    remaining_flips = math.ceil(max_distance / 2) - _hamming_distance(
        centers, fingerprints
    )
    variant_batches, source_row_batches = [], []
    for flips in np.unique(remaining_flips):
        rows = np.flatnonzero(remaining_flips == flips).astype(np.int32)
        masks = _bit_flip_masks(prefix_bits, BITS, flips)
        variant_batches.append((centers[rows, None] ^ masks).ravel())
        source_row_batches.append(np.repeat(rows, len(masks)))
    variants = np.concatenate(variant_batches)
    source_rows = np.concatenate(source_row_batches)

    sorted_variants = np.sort(variants)
    is_shared = isin_sorted(
        variants, sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    variants = variants[is_shared]
    source_rows = source_rows[is_shared]
    order = np.lexsort(
        (_hamming_distance(variants, fingerprints[source_rows]), variants)
    )
    source_rows, (run_starts, run_lengths) = source_rows[order], find_runs(
        variants[order]
    )
    nearest_rows = np.repeat(source_rows[run_starts], run_lengths).astype(np.int64)
    a, b = np.divmod(np.unique(nearest_rows * len(nodes) + source_rows), len(nodes))
    is_match = _hamming_distance(fingerprints[a], fingerprints[b]) <= max_distance
    component_ids = nodes[min_reachable_nodes(len(nodes), a[is_match], b[is_match])]
    return pa.table({"a": nodes, "b": component_ids}).filter(nodes != component_ids)


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))
