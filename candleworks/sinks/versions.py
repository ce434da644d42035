"""Tables that are replaced as a whole, so that readers never see half of one.

Each write makes a numbered folder of its own. It counts from the moment its success marker exists, which
Spark writes last; folders that a failed write left behind are passed over, and earlier versions stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _numbers(spark: SparkSession, folder: str, complete: bool) -> list[int]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(path):
        return []
    found = [status.getPath() for status in system.listStatus(path)]
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(p.getName()[1:]) for p in found if p.getName()[:1] == "v" and p.getName()[1:].isdigit()
                  and (not complete or system.exists(marker(p, "_SUCCESS"))))


def complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the versions that were written to the end, oldest first."""
    return _numbers(spark, folder, True)


def write_version(table: DataFrame, folder: str, by: tuple[str, ...] = ()) -> int:
    """Write the table as the next version, in one directory per value of the columns ``by``, and return its number."""
    number = max(_numbers(table.sparkSession, folder, False), default=0) + 1
    table.write.partitionBy(*by).parquet(f"{folder}/v{number}")
    return number


def read_versions(spark: SparkSession, folder: str, numbers: list[int]) -> DataFrame:
    """The rows of the given versions, one at least."""
    return spark.read.parquet(*(f"{folder}/v{number}" for number in numbers))
