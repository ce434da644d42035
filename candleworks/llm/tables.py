"""Tables that a method rewrites step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks.session import workspace


class Steps:
    """Successive versions of a table in the shared folder; each replaces the one before.

    A version is written whole before the last one is removed, so lost executors cost no earlier step.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._folder, self._number = spark, workspace(spark, label), 0

    def store(self, table: DataFrame) -> DataFrame:
        """Write the next version, which may be computed from the last one, and read it back."""
        self._number += 1
        path = f"{self._folder}/{self._number}"
        table.write.parquet(path)
        if self._number > 1:
            last = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{self._number - 1}")
            last.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(last, True)
        return self._spark.read.parquet(path)
