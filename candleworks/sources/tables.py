"""Readers for the landed feed tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks.session import use_utc

TRADE_MESSAGES = "trade_messages"
TRADE_PAGES = "trade_pages"
POLL_CURSORS = "poll_cursors"
CANDLE_WRITES = "candle_writes"
TOPIC_CANDLE_WRITES = "topic_candle_writes"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def trade_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trade topic as read from the broker: envelope columns, key and value bytes."""
    return read_table(spark, base_dir, TRADE_MESSAGES)


def trade_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """REST responses the poller landed, one row per call."""
    return read_table(spark, base_dir, TRADE_PAGES)


def poll_cursors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append-only log of the poller's cursor commits."""
    return read_table(spark, base_dir, POLL_CURSORS)


def candle_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candle document written to the store, with its write version."""
    return read_table(spark, base_dir, CANDLE_WRITES)


def topic_candle_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candle documents written while the stream read the retained topic, so that both can be compared."""
    return read_table(spark, base_dir, TOPIC_CANDLE_WRITES)
