"""Filesystem utilities that use the Hadoop API to share Spark's storage backends and credentials."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# If these are unset, Spark runs one listing task per file, which for small files costs more than
# reading them, and recomputes input splits whenever the number of executors changes.
_PER_CORE_SETTINGS = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    "spark.sql.files.minPartitionNum",
)


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and without percent-encoding."""
    filesystem, path = resolve(spark, location)
    return filesystem.makeQualified(path).toString().rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = resolve(spark, location)
    filesystem.mkdirs(path)


def make_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Atomically create a marker file, raising `FileExistsError` if it already exists."""
    filesystem, path = resolve(spark, location)
    _, temp_path = resolve(
        spark, f"{location.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    filesystem, path = resolve(spark, location)
    if not filesystem.exists(path):
        return None
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so readers treat the location as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match `pattern`, relative to that folder."""
    filesystem, path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = filesystem.globStatus(path)
    # Fetch all paths as a single `{a,b}` string to avoid a slow Py4J round trip per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{joined_paths[1:-1]}".split(f",{qualify(spark, folder)}/")[1:]


def load(
    spark: SparkSession, reader: DataFrameReader, locations: Iterable[str]
) -> DataFrame:
    """Load multiple literal paths with `reader`, keeping input splits consistent across scans."""
    for config_key in _PER_CORE_SETTINGS:
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
    return reader.load([escape_glob(location) for location in locations])
