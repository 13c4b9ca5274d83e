"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stallbook import storage
from stallbook.session import is_local


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stallbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return storage.qualify(spark, f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating lineage so that later actions see the same data."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet for column pruning and accurate size statistics."""
    return _write_and_read(rows, new_location(rows.sparkSession, "saved"))


@contextmanager
def staged(
    rows: DataFrame, **metrics: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Stage `rows` as temporary Parquet files that are deleted when the `with` block exits.

    Yields the staged DataFrame and the values of the `metrics` aggregates, which are observed
    during the write and need no extra pass.
    """
    location = new_location(rows.sparkSession, "staged")
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    try:
        yield _write_and_read(rows, location), observation.get if metrics else {}
    finally:
        filesystem, path = storage.resolve(rows.sparkSession, location)
        filesystem.delete(path, True)


def _write_and_read(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        storage.escape_glob(location)
    )
