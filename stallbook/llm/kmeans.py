"""Spherical k-means: cluster vectors into cells by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.arrays import sum_over_tasks
from stallbook.scratch import staged

# Approximate number of sampled vectors per centroid, and number of k-means iterations.
SAMPLE_PER_CELL, STEPS = 64, 4

_MAX_SCORES_PER_BATCH = 1 << 22


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Truncate or zero-pad vectors to `dimension`, then L2-normalize them in double precision."""
    flat = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)[:, None]
    positions = np.cumsum(lengths)[:, None] - lengths + np.arange(dimension)
    rows = np.where(
        np.arange(dimension) < lengths, flat.take(positions, mode="clip"), 0
    )
    _, exponents = np.frexp(np.abs(rows).max(axis=1, keepdims=True))
    return _normalize_rows(np.ldexp(rows, -exponents))


def nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the sorted indexes of each vector's `k` nearest centroids by cosine similarity."""
    batches = np.array_split(
        unit_vectors, len(unit_vectors) * len(centroids) // _MAX_SCORES_PER_BATCH + 1
    )
    batch_scores = (batch.astype(centroids.dtype) @ centroids.T for batch in batches)
    return np.vstack(
        [np.sort(np.argpartition(scores, -k)[:, -k:]) for scores in batch_scores]
    )


def fit_centroids(
    vectors: DataFrame,
    row_count: int,
    cell_count: int,
    dimension: int,
    max_cosine: float,
) -> np.ndarray:
    """Fit up to `cell_count` unit centroids to `row_count` rows of (`node`, `vector`).

    Each iteration assigns the sample in parallel and sums each cell's unit vectors in Spark.
    Centroids with a cosine similarity of at least `max_cosine` are merged, so that cell boundaries
    do not split a dense cluster of near duplicates.
    """
    stride = max(row_count // (cell_count * SAMPLE_PER_CELL), 1)
    sampled_vectors = vectors.filter(F.pmod(F.xxhash64("node"), stride) == 0).select(
        "node", "vector"
    )
    with staged(sampled_vectors.hint("rebalance")) as (sample, _):
        seeds = sample.orderBy(F.hash("node"), "node").limit(cell_count).toArrow()
        centroids = to_unit_vectors(seeds["vector"], dimension).astype(np.float32)
        for _ in range(STEPS):
            sums = sum_over_tasks(
                sample, partial(_sum_vectors_by_cell, centroids), centroids.size
            )
            updated = _normalize_rows(sums.reshape(centroids.shape)).astype(np.float32)
            centroids = np.where(updated.any(axis=1, keepdims=True), updated, centroids)
            centroids = centroids[_distinct_centroid_mask(centroids, max_cosine)]
    return centroids


def _distinct_centroid_mask(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    """Return a mask of centroids whose similarity to all earlier ones is below `max_cosine`."""
    indexes = np.arange(len(centroids))
    batches = np.array_split(indexes, len(indexes) ** 2 // _MAX_SCORES_PER_BATCH + 1)
    duplicate_masks = (
        (centroids[n] @ centroids.T >= max_cosine) & (indexes < n[:, None])
        for n in batches
    )
    return ~np.concatenate([mask.any(axis=1) for mask in duplicate_masks])


def _sum_vectors_by_cell(
    centroids: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    sums = np.zeros(centroids.shape)
    for batch in batches:
        unit_vectors = to_unit_vectors(batch["vector"], centroids.shape[1])
        np.add.at(
            sums, nearest_centroids(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
    return sums


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)
