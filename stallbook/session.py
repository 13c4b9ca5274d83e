"""Create a Spark session and run independent jobs on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Jobs run unattended, so disable the Spark UI and per-expression call site capture.
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each batch repeats dozens of small jobs, which overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def start_session(app_name: str = "stallbook") -> SparkSession:
    """Get or create a session. Master and resource settings are left to `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently_as_futures(
    spark: SparkSession, jobs: Iterable[Callable[[], object]]
) -> list[Future]:
    """Run jobs concurrently and return their futures once all have succeeded or failed.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor() as pool:
        return [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs concurrently and return results in order, or raise the first failed job's error."""
    return [future.result() for future in run_concurrently_as_futures(spark, jobs)]
