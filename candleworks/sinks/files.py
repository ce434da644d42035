"""File-backed sinks. All writers are distributed Spark writers.

Paths may be any Hadoop file system URI; nothing here touches the local disk
directly, and nothing deletes what it did not create in the same call.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleworks.functions.times import TAIL_TIME_FORMAT
from candleworks.schemas import CANDLE, CANDLE_FIELDS, STRUCTURED

# CSV times carry their zone and full precision so they read back unchanged.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Null has a mark of its own, so that an empty string stays one.
CSV_NULL = "\\N"


def write_partitioned_parquet(table: DataFrame, path: str, by: str = "symbol") -> None:
    """Replace the table at ``path``, one directory and one file per ``by`` value.

    ``repartition(by)`` sends every row of a value to one task, which writes
    that value's single file; several values share a task, so the task count
    stays at the shuffle partition count, not the number of symbols. The directories
    are named by a copy, ``<by>_key``, because a directory name can't tell an empty
    value from null, or ``001`` from ``1``; the column itself stays in the files.
    """
    key = f"{by}_key"
    (table.repartition(by).withColumn(key, F.col(by)).write.mode("overwrite")
        .option("partitionOverwriteMode", "static").partitionBy(key).parquet(path))


def read_partitioned_parquet(spark: SparkSession, path: str, schema: T.StructType = STRUCTURED) -> DataFrame:
    """Read the columns of ``schema`` back with the types that the files carry.

    An empty table has no files; it is read back as no rows of ``schema``.
    """
    try:
        return spark.read.parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)


def write_csv(table: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header; one file only when asked, else one per task."""
    out = table.coalesce(1) if single_file else table
    (out.write.mode("overwrite").option("header", True).option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIME_FORMAT).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType = STRUCTURED) -> DataFrame:
    return (spark.read.option("header", True).option("nullValue", CSV_NULL).option("timestampFormat", CSV_TIME_FORMAT)
            .option("mode", "FAILFAST").schema(schema).csv(path))


def tail_schema() -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in CANDLE.fields])


def append_jsonl(candles_df: DataFrame, path: str) -> None:
    """Append candles as JSON Lines: times ``yyyy-MM-dd HH:mm:ss``, nulls explicit.

    Appending adds new files and never rewrites earlier lines.
    """
    (candles_df.select(*CANDLE_FIELDS).write.mode("append")
        .option("timestampFormat", TAIL_TIME_FORMAT)
        .option("ignoreNullFields", False)
        .json(path))


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(tail_schema()).option("timestampFormat", TAIL_TIME_FORMAT)
            .json(path))


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet dataset (store log, cursor log, topic files, quarantine)."""
    df.write.mode("append").parquet(path)


def write_topic(messages: DataFrame, path: str | None = None, servers: str | None = None,
                topic: str | None = None) -> None:
    """Publish ``key``/``value`` messages: to Kafka when servers and topic are given, else to files."""
    if servers and topic:
        (messages.select("key", "value").write.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    else:
        append_table(messages, path)


