"""Access to a deployment's tables, stored under a single root location."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from stallbook import storage
from stallbook.catalog import TABLES, TableSpec
from stallbook.sinks.tables import VersionedTable, Table


class Warehouse:
    """A collection of tables, each stored at `<location>/<table name>`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = storage.qualify(spark, location)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it exists yet."""
        table_cls = VersionedTable if spec.updatable else Table
        return table_cls(self.spark, spec, f"{self.location}/{spec.name}")

    def ensure_tables(self, specs: Iterable[TableSpec] = TABLES) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        for spec in specs:
            self.table(spec).create_if_missing()

    def create_views(self, specs: Iterable[TableSpec] = TABLES) -> None:
        """Register each table's current contents as a temporary view for `spark.sql` queries."""
        for spec in specs:
            self.table(spec).read().createOrReplaceTempView(spec.name)
