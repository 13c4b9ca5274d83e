"""Create file streams and run them with the `availableNow` trigger."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stallbook import storage
from stallbook.catalog import SALES_STAGED, TableSpec

# PySpark starts the Py4J callback server on the first `foreachBatch`, which is not thread-safe.
_callback_lock = threading.Lock()


def parquet_stream(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files in `source_dir`, creating the folder if it is missing.

    New files are read regardless of age; by default Spark would ignore those over a week old.
    """
    storage.make_folder(spark, source_dir)
    reader = spark.readStream.schema(spec.schema).options(
        maxFileAge="36500d", basePath=source_dir
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(storage.escape_glob(source_dir))


def staged_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream typed sales rows with the sales_staged schema from the Parquet files in `source_dir`.

    Deliveries must arrive atomically and in load order. All pending deliveries form one batch, in
    which the ordering columns determine precedence, so a delivery's file layout does not matter.
    """
    return parquet_stream(spark, source_dir, SALES_STAGED)


def process_available_batches(
    stream: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, str], object]
) -> None:
    """Process all data that has arrived since the checkpoint in `checkpoint_dir`, then return.

    `handler` receives each micro-batch and a unique batch key, which is reused only on retry.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = storage.read_marker(
            stream.sparkSession, f"{checkpoint_dir}/metadata"
        )
        handler(batch_df, f"{json.loads(metadata)['id']}/{batch_id}")

    with _callback_lock:
        writer = stream.writeStream.foreachBatch(process_batch)
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
