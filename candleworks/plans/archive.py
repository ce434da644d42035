"""Keeps the topic's trades after the broker has deleted their messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import from_epoch_ms
from candleworks.operators.messages import decode_values
from candleworks.plans.trades import DECODED_CTE
from candleworks.schemas import TRADE_FIELDS
from candleworks.session import workspace
from candleworks.sinks import files, versions
from candleworks.sources.tables import trade_messages

PLACE = ("broker_time", "topic_partition", "msg_offset")
PARTITIONS = ("date_key", "symbol_key")
ARCHIVED = ("trade_date date, symbol string, trade_id long, price double, qty double, quote_qty double, trade_time timestamp, "
            "is_buyer_maker boolean, ingest_time long")


def _read(spark: SparkSession, folder: str, numbers: list[int]) -> DataFrame:
    """The rows of the versions; each has partition directories of its own, so Spark can't read them as one table."""
    return reduce(DataFrame.unionByName, (versions.read_versions(spark, folder, [number]) for number in numbers))


def _add_missing(rows: DataFrame, folder: str, keys: list[str], by: tuple[str, ...] = ()) -> int:
    """Append the rows whose keys the table lacks, as one more version of it; returns how many."""
    spark = rows.sparkSession
    present = versions.complete_versions(spark, folder)
    if present:
        rows = rows.join(_read(spark, folder, present).select(*keys), keys, "left_anti")
    if rows.isEmpty():
        return 0
    number = versions.write_version(rows.hint("rebalance", *by) if by else rows, folder, by)
    return versions.read_versions(spark, folder, [number]).count()


def archive(messages: DataFrame, folder: str) -> None:
    """Add the topic's trades to the archive in ``folder``, and a line to its report.

    A message is complete when all eight fields are there. The first complete one of each trade is archived, under
    ``trades``, in directories by date and symbol. Their names are copies, ``date_key`` and ``symbol_key``, which readers
    can filter by. Incomplete messages go to ``quarantine`` with their bytes and what they lack. Trades and
    messages that are there already stay as they are, and a run that died halfway counts for nothing.
    """
    spark = messages.sparkSession
    staged = workspace(spark, "archive-run")
    decoded = decode_values(messages, *PLACE, "value").withColumn("trade_time", from_epoch_ms(F.col("trade_time")))
    lacking = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in TRADE_FIELDS]))
    judged = decoded.withColumn("lacking", lacking)
    complete = judged.filter(F.size("lacking") == 0)
    first = F.min(F.struct(*PLACE, *[c for c in TRADE_FIELDS if c not in ("symbol", "trade_id")])).alias("first")
    complete.groupBy("symbol", "trade_id").agg(first, F.count(F.lit(1)).alias("copies")).write.parquet(f"{staged}/trades")
    reason = F.when(F.size("lacking") == len(TRADE_FIELDS), "no trade object").otherwise(
        F.concat(F.lit("lacks "), F.array_join("lacking", ", ")))
    judged.filter(F.size("lacking") > 0).select(*PLACE, "value", reason.alias("reason")).write.parquet(f"{staged}/quarantine")

    folded, unusable = spark.read.parquet(f"{staged}/trades"), spark.read.parquet(f"{staged}/quarantine")
    trades = folded.select(F.to_date("first.trade_time").alias("trade_date"),
                           *[c if c in ("symbol", "trade_id") else f"first.{c}" for c in TRADE_FIELDS])
    trades = trades.withColumns({"date_key": F.col("trade_date").cast("string"), "symbol_key": F.col("symbol")})
    added = _add_missing(trades, f"{folder}/trades", ["symbol", "trade_id"], PARTITIONS)
    _add_missing(unusable, f"{folder}/quarantine", ["topic_partition", "msg_offset"])
    report = folded.agg(F.count(F.lit(1)).alias("archived"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"))
    report = report.join(unusable.agg(F.count(F.lit(1)).alias("quarantined"))).withColumn("added", F.lit(added).cast("long"))
    files.append_table(report.withColumn("messages", F.expr("archived + repeated + quarantined")), f"{folder}/report")


def archived_trades(spark: SparkSession, folder: str) -> DataFrame:
    """All trades of the archive."""
    numbers = versions.complete_versions(spark, f"{folder}/trades")
    if not numbers:
        return spark.createDataFrame([], ARCHIVED)
    return _read(spark, f"{folder}/trades", numbers).select("trade_date", *TRADE_FIELDS)


def archive_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic's trades, each once, and read the archive back."""
    folder = workspace(spark, "trade-archive")
    archive(trade_messages(spark, tables_dir), folder)
    return archived_trades(spark, folder)


# Reference SQL (DuckDB) over the same tables.

ARCHIVE_TRADES_SQL = "WITH " + DECODED_CTE + """
SELECT trade_time::DATE AS trade_date, symbol, trade_id, price, qty, quote_qty, trade_time, is_buyer_maker, ingest_time
FROM decoded
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND quote_qty IS NOT NULL
  AND trade_time IS NOT NULL AND is_buyer_maker IS NOT NULL AND ingest_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY broker_time, topic_partition, msg_offset) = 1
"""
