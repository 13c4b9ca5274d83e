"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells.

This follows Abbas et al., "SemDeDup" (2023), but assigns each vector to several of its nearest
cells, so pairs that cross a cell boundary are rarely missed. Identical vectors are deduplicated
first. Large cells are split into blocks, and each pair of blocks forms a *tile*. A tile emits one
row per vector rather than one per pair.

A centroid's *core* is the set of vectors within half the threshold angle of it. These all link to
each other, so they are counted without pairwise comparison. This keeps the cost linear for dense
clusters of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.arrays import min_reachable_nodes
from stallbook.llm.kmeans import fit_centroids, nearest_centroids, to_unit_vectors
from stallbook.operators.graphs import connected_components
from stallbook.operators.joins import lookup_join
from stallbook.scratch import save

CELLS_PER_VECTOR, BLOCK_VECTORS = 5, 2048

# Centroids are sent to every task, so cap them at this many values (64 MB).
MAX_CENTROID_VALUES = 1 << 24

_ROW_BATCH_SIZE = 256
_NO_CORE = -1

# Exceeds the rounding error in the norm of a single-precision unit centroid.
_ROUNDING_TOLERANCE = 1e-6


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    cells_per_vector: int = CELLS_PER_VECTOR,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows by linking pairs with cosine similarity >= `threshold`.

    Returns each row's `vec_id`, `n_links` to other rows, `component_id` (the minimum id in its
    connected component) and `kept` (true for the row with that id). Vectors that are null, empty or
    zero, or have a null or non-finite element, never link. Neither do vectors of different lengths.
    Duplicate rows link to each other, and rows with a null id are dropped.
    """
    vector = F.col("vector")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )
    rows = embeddings.filter(F.isnotnull("vec_id"))
    rows = rows.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")
    )
    valid_rows = rows.filter(is_valid)
    distinct_vectors = save(
        valid_rows.groupBy(vector).agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )

    assigned = _assign_cells(distinct_vectors, cells_per_vector, threshold)
    tiles = _assign_tiles(assigned, block_vectors).groupBy(
        "length", "cell", "low", "high"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _compare_tile(threshold, tile),
        "node bigint, least bigint, links bigint",
    )
    all_links = save(tile_links.union(_core_links(assigned)))
    edges = all_links.filter("node != least").select("node", "least").toDF("a", "b")
    link_counts = all_links.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = distinct_vectors.join(link_counts, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    clusters = clusters.select(
        vector,
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = lookup_join(valid_rows, clusters.filter("n_links > 0"), ["vector"], "left")
    component_id = F.coalesce("component_id", "vec_id")
    return linked.unionByName(rows.filter(~is_valid), allowMissingColumns=True).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _assign_cells(
    vectors: DataFrame, cells_per_vector: int, threshold: float
) -> DataFrame:
    """Add `cells` and `core` columns. The cell count balances assignment and comparison costs."""
    null_columns = {
        "cells": F.lit(None).cast("array<bigint>"),
        "core": F.lit(None).cast("bigint"),
    }
    length_counts = dict(vectors.groupBy(F.size("vector")).count().collect())
    if not length_counts:
        return vectors.withColumns(null_columns)
    row_count = sum(length_counts.values())
    dimension = max(sorted(length_counts), key=length_counts.get)
    cell_count = min(
        2 * math.isqrt(row_count), max(MAX_CENTROID_VALUES // dimension, 1)
    )
    centroids = fit_centroids(vectors, row_count, cell_count, dimension, threshold)
    k = min(cells_per_vector, len(centroids))
    half_angle_cosine = math.sqrt((1 + threshold) / 2)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, rows = to_unit_vectors(batch["vector"], dimension), np.arange(
                len(batch)
            )
            nearest = nearest_centroids(unit_vectors, centroids, k)
            cosines = np.stack(
                [(unit_vectors * centroids[ids]).sum(axis=1) for ids in nearest.T],
                axis=1,
            )
            matches_dimension = (
                pc.list_value_length(batch["vector"]).to_numpy() == dimension
            )
            in_core = matches_dimension & (
                cosines.max(axis=1) > half_angle_cosine + _ROUNDING_TOLERANCE
            )
            cores = np.where(in_core, nearest[rows, cosines.argmax(axis=1)], _NO_CORE)
            cells = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * k, nearest.ravel()
            )
            yield batch.append_column("cells", cells).append_column(
                "core", pa.array(cores)
            )

    return save(vectors.mapInArrow(assign, vectors.withColumns(null_columns).schema))


def _core_links(assigned: DataFrame) -> DataFrame:
    """Count the links within each core, in the same format as `_compare_tile`."""
    members = assigned.filter(F.col("core") != _NO_CORE)
    cores = members.groupBy("core").agg(
        F.min("node").alias("least"), F.sum("copies").alias("size")
    )
    return lookup_join(members, cores, ["core"]).select(
        "node", "least", F.col("size") - F.col("copies")
    )


def _assign_tiles(assigned: DataFrame, block_vectors: int) -> DataFrame:
    """Replicate each vector to every tile (`low`, `high`) of its `block`, in each of its cells.

    A core too large for one block (identified by `crowd`) gets dedicated blocks, which are never
    paired with each other.
    """
    cell_keys = ["length", "cell"]
    size = F.col("count")
    block_count = F.col("blocks")
    first_block = F.col("first")
    large_cores = (
        assigned.groupBy("core")
        .count()
        .filter(size > block_vectors)
        .select("core", "core")
    )
    members = (
        lookup_join(
            assigned,
            save(large_cores.toDF("core", "crowd").hint("rebalance")),
            ["core"],
            "left",
        )
        .fillna({"crowd": _NO_CORE})
        .withColumn("length", F.size("vector"))
        .withColumn("cell", F.explode("cells"))
    )
    cell_window = Window.partitionBy(cell_keys)
    block_ranges = (
        members.groupBy(*cell_keys, "crowd")
        .agg(F.ceil(F.count("*") / block_vectors).alias("blocks"))
        .withColumn(
            "first", F.sum(block_count).over(cell_window.orderBy("crowd")) - block_count
        )
        .withColumn("total", F.sum(block_count).over(cell_window))
    )
    skipped_blocks = F.when(F.col("crowd") == _NO_CORE, 0).otherwise(block_count)
    paired_block = (first_block + F.col("step")) % F.col("total")
    return (
        lookup_join(
            members, save(block_ranges.hint("rebalance")), [*cell_keys, "crowd"]
        )
        .filter(skipped_blocks < F.col("total"))
        .withColumn(
            "block", first_block + F.pmod(F.xxhash64("node", "cell"), block_count)
        )
        .withColumn("step", F.explode(F.sequence(skipped_blocks, F.col("total") - 1)))
        .withColumns(
            {
                "low": F.least("block", paired_block),
                "high": F.greatest("block", paired_block),
            }
        )
        .select(*assigned.columns, *cell_keys, "block", "low", "high")
    )


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return each linked `node` in a tile, its minimum reachable node (`least`) and `links` count.

    A pair that shares several cells is counted only in the first.
    """
    tile = tile.sort_by("node")
    nodes, copies, blocks, cores = (
        tile[n].to_numpy() for n in ("node", "copies", "block", "core")
    )
    length, cell, low, high = (
        tile[name][0].as_py() for name in ("length", "cell", "low", "high")
    )
    unit_vectors = to_unit_vectors(tile["vector"], length)
    cells = pc.list_flatten(tile["cells"]).to_numpy()
    cells = cells.reshape(len(tile), -1)
    earlier_cells = np.where(cells < cell, cells, -1)

    rows = np.flatnonzero(blocks == low)
    columns = np.flatnonzero(blocks == high)
    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    column_vectors = unit_vectors[columns].T
    for batch in np.array_split(rows, len(rows) // _ROW_BATCH_SIZE + 1):
        a, b = np.nonzero(unit_vectors[batch] @ column_vectors >= threshold)
        a, b = batch[a], columns[b]
        should_count = ((a < b) | (low < high)) & (
            (cores[a] != cores[b]) | (cores[a] == _NO_CORE)
        )
        for cell_ids in earlier_cells.T:
            should_count &= (cell_ids[a, None] != cells[b]).all(axis=1)
        a, b = a[should_count], b[should_count]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        roots = min_reachable_nodes(len(tile), roots[a], roots[b])[roots]
    return pa.table({"node": nodes, "least": nodes[roots], "links": links}).filter(
        links > 0
    )
