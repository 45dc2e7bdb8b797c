"""Intermediate tables of one run, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.session import new_run_dir


class WorkTables:
    """Writes intermediate results as Parquet, which cuts their lineage.

    A lost executor then costs one read instead of the whole chain of joins
    before it. The folder is fresh for every instance; ``drop`` removes only
    tables that the same instance wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_run_dir(spark, purpose)
        self._written: set[str] = set()

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and return them as read back."""
        path = f"{self.root}/{name}"
        rows.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this instance wrote and nothing reads any more."""
        if name in self._written:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
