"""Streaming jobs over the trade topic, run to completion on what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.operators import audits as A
from candleworks.operators import store as S
from candleworks.operators import messages as M
from candleworks.plans.trades import CANDLES_CTE, DECODED_CTE
from candleworks.schemas import CANDLE_FIELDS, DECODED_FIELDS
from candleworks.session import workspace
from candleworks.sinks import files
from candleworks.sources.tables import table_path, trade_messages
from candleworks.streaming import candle_stream as CS

RESTART_AT = "2026-03-02 00:00:00"


def _store_candles(spark: SparkSession, store_path: str) -> DataFrame:
    docs = S.current_documents(S.current_states(spark.read.parquet(store_path)))
    return docs.select(*CANDLE_FIELDS)


def stream_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into final candles in the store and tail; return the store's candles."""
    base = workspace(spark, "stream")
    CS.run_available(spark, table_path(tables_dir, "trade_messages"), base)
    return _store_candles(spark, f"{base}/store")


def stream_candles_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into final candles that count each trade once; return the store's candles."""
    base = workspace(spark, "stream-once")
    CS.run_available(spark, table_path(tables_dir, "trade_messages"), base, fold=CS.once_stream)
    return _store_candles(spark, f"{base}/store")


def stream_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read and windows written per micro-batch of the candle stream."""
    base = workspace(spark, "stream")
    progress, sinks = CS.run_available(spark, table_path(tables_dir, "trade_messages"), base)
    rows = CS.progress_rows(progress, sinks)
    log = spark.createDataFrame(rows, "batch_id long, input_rows long, dropped_late long, windows_written long")
    files.append_table(log.withColumn("query", F.lit(CS.QUERY_NAME)), f"{base}/progress")
    return spark.read.parquet(f"{base}/progress").select("batch_id", "input_rows", "windows_written")


def stream_restart(spark: SparkSession, tables_dir: str, restart_at: str = RESTART_AT) -> DataFrame:
    """Stop the stream at ``restart_at`` (broker time) and resume it from its checkpoint.

    The topic is landed in two arrivals; run 2 reuses run 1's checkpoint, so
    it reads only the new files and keeps run 1's watermark and open windows.
    """
    base = workspace(spark, "restart")
    landing = f"{base}/landing"
    messages = trade_messages(spark, tables_dir)
    cut = F.col("broker_time") < F.lit(restart_at).cast("timestamp")
    sinks = CS.CandleSinks(f"{base}/store", f"{base}/tail")
    files.append_table(messages.filter(cut), landing)
    CS.run_available(spark, landing, base, sinks=sinks)
    files.append_table(messages.filter(~cut), landing)
    CS.run_available(spark, landing, base, sinks=sinks)
    return _store_candles(spark, f"{base}/store")


def stream_dedupe_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop repeated trades inside the stream under the watermark; return what it kept."""
    base = workspace(spark, "dedupe")
    deduped = CS.dedupe_stream(CS.topic_stream(spark, table_path(tables_dir, "trade_messages")))
    query = (deduped.writeStream.queryName("trade-dedupe").outputMode("append").format("parquet")
             .option("path", f"{base}/trades").option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{base}/trades").select(*DECODED_FIELDS)


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades the stream drops as late when the topic arrives in 5-second broker-time batches."""
    return A.watermark_drops(M.decode_messages(trade_messages(spark, tables_dir)))


# Reference SQL (DuckDB) over the same tables.

STREAM_CANDLES_SQL = "WITH " + DECODED_CTE + "," + CANDLES_CTE + """
SELECT * FROM candle_rows
WHERE window_end <= (SELECT MAX(trade_time) FROM well_formed) - INTERVAL 10 SECOND
"""

STREAM_CANDLES_ONCE_SQL = "WITH " + DECODED_CTE + """,
once AS (
  SELECT * EXCLUDE (copy) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_id, epoch_ms(trade_time) // 5000
                                 ORDER BY broker_time, topic_partition, msg_offset) AS copy
    FROM well_formed WHERE trade_time IS NOT NULL)
  WHERE copy = 1),""" + CANDLES_CTE.replace("FROM well_formed", "FROM once") + """
SELECT * FROM candle_rows
WHERE window_end <= (SELECT MAX(trade_time) FROM well_formed) - INTERVAL 10 SECOND
"""

STREAM_PROGRESS_SQL = "WITH " + DECODED_CTE + "," + CANDLES_CTE + """
SELECT 0::BIGINT AS batch_id, (SELECT COUNT(*) FROM trade_messages)::BIGINT AS input_rows, 0::BIGINT AS windows_written
UNION ALL
SELECT 1, 0, (SELECT COUNT(*) FROM candle_rows
              WHERE window_end <= (SELECT MAX(trade_time) FROM well_formed) - INTERVAL 10 SECOND)
"""

STREAM_LATE_DATA_SQL = "WITH " + DECODED_CTE + """,
b AS (SELECT *, epoch_us(broker_time) // 5000000 AS batch FROM decoded),
batches AS (SELECT batch, MAX(trade_time) FILTER (WHERE trade_id IS NOT NULL) AS latest FROM b GROUP BY batch),
seq AS (SELECT batch, lag(batch) OVER (ORDER BY batch) AS prev,
               MAX(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
        FROM batches),
th AS (SELECT s.batch, p.prior - INTERVAL 10 SECOND AS watermark FROM seq s JOIN seq p ON p.batch = s.prev
       WHERE p.prior IS NOT NULL)
SELECT topic_partition, msg_offset, symbol, trade_id, trade_time,
       make_timestamp(((epoch_ms(trade_time) // 5000) * 5000 + 5000) * 1000) AS window_end, watermark
FROM b JOIN th USING (batch)
WHERE trade_id IS NOT NULL AND trade_time IS NOT NULL
  AND make_timestamp(((epoch_ms(trade_time) // 5000) * 5000 + 5000) * 1000) <= watermark
"""

STREAM_RESTART_SQL = "WITH " + DECODED_CTE + """,
run1 AS (SELECT * FROM well_formed WHERE broker_time < TIMESTAMP '2026-03-02 00:00:00'),
kept AS (
  SELECT * FROM run1
  UNION ALL
  SELECT * FROM well_formed
  WHERE broker_time >= TIMESTAMP '2026-03-02 00:00:00'
    AND (trade_time IS NULL OR (SELECT MAX(trade_time) FROM run1) IS NULL
         OR make_timestamp(((epoch_ms(trade_time) // 5000) * 5000 + 5000) * 1000)
            > (SELECT MAX(trade_time) FROM run1) - INTERVAL 10 SECOND)),
""" + CANDLES_CTE.replace("FROM well_formed WHERE trade_time", "FROM kept WHERE trade_time") + """
SELECT * FROM candle_rows
WHERE window_end <= (SELECT MAX(trade_time) FROM well_formed) - INTERVAL 10 SECOND
"""
