"""A database of stored tables that one run makes, uses and drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.session import scratch_path
from postlens.sinks.tables import path_exists, remove


class RunDatabase:
    """Stored tables in a new folder of their own.

    Dropping a table removes its data. Only tables that this object itself has
    stored are ever removed; dropping any other name does nothing.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, scratch_path(spark, "database")
        self.stored: dict[str, str] = {}

    def store(self, name: str, table: DataFrame) -> None:
        path = f"{self.folder}/{name}"
        table.write.mode("errorifexists").parquet(path)
        self.stored[name] = path

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.folder}/{name}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> bool:
        """Remove a table; returns whether there was one."""
        path = self.stored.pop(name, None)
        if path is not None:
            remove(self.spark, path)
        return path is not None

    def drop_all(self) -> None:
        for name in list(self.stored):
            self.drop(name)
