"""NumPy helpers used by operators within Spark tasks, and vector aggregation across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])` in order."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Test each value for membership in a sorted array using binary search."""
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return sorted_array.take(sorted_array.searchsorted(values), mode="clip") == values


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values uniformly with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def min_reachable_nodes(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum ID in its connected component, given edges `(src, dst)`.

    This lets a task emit one edge per node instead of every pair it found.
    """
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return parents


def worker_singleton(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for an object shared by all tasks on a worker, such as a cache.

    Workers retain broadcast values across tasks. Each new worker creates its own instance.
    """
    broadcast = spark.sparkContext.broadcast([])

    def get_instance() -> T:
        if not broadcast.value:
            broadcast.value.append(factory())
        return broadcast.value[0]

    return get_instance


def sum_over_tasks(
    df: DataFrame,
    compute_vector: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length `size` that `compute_vector` returns for each partition.

    Aggregation runs in Spark, so the driver collects one vector regardless of the task count.
    """

    def emit_nonzero(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches).astype(np.float64).ravel()
        nonzero_indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": vector[nonzero_indices]}
        )

    sums_df = (
        df.mapInArrow(emit_nonzero, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    indices, values = sums_df.toArrow().columns
    total = np.zeros(size)
    total[indices.to_numpy()] = values.to_numpy()
    return total
