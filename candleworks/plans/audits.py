"""Jobs that audit the trade feed: resends, gaps, lateness, latency and flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks.operators import audits as A
from candleworks.operators import candles as C
from candleworks.plans.trades import CANDLES_CTE, DECODED_CTE, exact_sum_sql, well_formed
from candleworks.sources.tables import trade_messages


def dedupe_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade once, as its first copy to arrive."""
    return A.dedupe_trades(well_formed(spark, tables_dir))


def duplicate_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades published more than once and whether the copies agree."""
    return A.duplicate_trade_report(well_formed(spark, tables_dir))


def trade_id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each symbol's trade id sequence."""
    return A.trade_id_gaps(well_formed(spark, tables_dir))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offsets per topic partition."""
    return A.topic_offset_gaps(trade_messages(spark, tables_dir))


def late_trade_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that met a watermark already past their window."""
    return A.late_trade_audit(well_formed(spark, tables_dir))


def late_trades_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness per symbol under the shared watermark."""
    return A.late_trades_by_symbol(well_formed(spark, tables_dir))


def ingest_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fetch-delay quantiles per symbol."""
    return A.ingest_latency_quantiles(well_formed(spark, tables_dir))


def approx_distinct_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trade ids per symbol and hour."""
    return A.approx_distinct_trades(well_formed(spark, tables_dir))


def hourly_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate hourly price quantiles per symbol."""
    return A.hourly_price_quantiles(well_formed(spark, tables_dir))


def taker_side_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute volume by aggressor side."""
    return A.taker_side_volume(well_formed(spark, tables_dir))


def realized_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly realized volatility of 5-second closes."""
    return A.realized_volatility(C.candles(well_formed(spark, tables_dir)))


def idle_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of a minute or more without trades."""
    return A.idle_periods(C.candles(well_formed(spark, tables_dir)))


# Reference SQL (DuckDB) over the same tables.

DEDUPE_TRADES_SQL = "WITH " + DECODED_CTE + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY broker_time, topic_partition, msg_offset) AS rn
  FROM well_formed)
WHERE rn = 1
"""

DUPLICATE_TRADE_REPORT_SQL = "WITH " + DECODED_CTE + """
SELECT symbol, trade_id, COUNT(*)::BIGINT AS copies, MIN(broker_time) AS first_arrival, MAX(broker_time) AS last_arrival,
       COUNT(DISTINCT row(price, qty, quote_qty, trade_time, is_buyer_maker)) = 1 AS same_trade,
       (COUNT(DISTINCT ingest_time) + MAX(CASE WHEN ingest_time IS NULL THEN 1 ELSE 0 END))::BIGINT AS ingest_times
FROM well_formed GROUP BY symbol, trade_id HAVING COUNT(*) > 1
"""

TRADE_ID_GAPS_SQL = "WITH " + DECODED_CTE + """
SELECT symbol, prev AS after_id, trade_id AS before_id, trade_id - prev - 1 AS missing
FROM (SELECT symbol, trade_id, lag(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) AS prev
      FROM (SELECT DISTINCT symbol, trade_id FROM well_formed WHERE symbol IS NOT NULL))
WHERE trade_id - prev > 1
"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic_partition, prev + 1 AS gap_from, msg_offset - 1 AS gap_to, msg_offset - prev - 1 AS missing
FROM (SELECT topic_partition, msg_offset, lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS prev
      FROM (SELECT DISTINCT topic_partition, msg_offset FROM trade_messages))
WHERE msg_offset - prev > 1
"""

MARKED_CTE = """,
timed AS (SELECT * FROM well_formed WHERE trade_time IS NOT NULL),
points AS (SELECT broker_time, MAX(trade_time) AS latest FROM timed GROUP BY broker_time),
marks AS (
  SELECT broker_time,
         MAX(latest) OVER (ORDER BY broker_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS mark
  FROM points),
marked AS (
  SELECT t.*, make_timestamp(((epoch_ms(t.trade_time) // 5000) * 5000 + 5000) * 1000) AS window_end, m.mark,
         COALESCE(make_timestamp(((epoch_ms(t.trade_time) // 5000) * 5000 + 5000) * 1000) <= m.mark, FALSE) AS late
  FROM timed t JOIN marks m USING (broker_time))
"""

LATE_TRADE_AUDIT_SQL = "WITH " + DECODED_CTE + MARKED_CTE + """
SELECT topic_partition, msg_offset, symbol, trade_id, trade_time, broker_time, window_end, mark,
       GREATEST((epoch_us(mark) - epoch_us(window_end)) // 1000, 0) AS behind_ms
FROM marked WHERE late
"""

LATE_TRADES_BY_SYMBOL_SQL = "WITH " + DECODED_CTE + MARKED_CTE + """
SELECT symbol, COUNT(*)::BIGINT AS trades, COUNT(*) FILTER (WHERE late)::BIGINT AS late_trades,
       (COUNT(*) FILTER (WHERE late))::DOUBLE / COUNT(*) AS late_share,
       MAX(GREATEST((epoch_us(mark) - epoch_us(window_end)) // 1000, 0)) FILTER (WHERE late) AS max_behind_ms,
       MAX(CASE WHEN epoch_us(broker_time) >= epoch_us(trade_time)
                THEN (epoch_us(broker_time) - epoch_us(trade_time)) // 1000
                ELSE -((epoch_us(trade_time) - epoch_us(broker_time)) // 1000) END) AS max_delay_ms
FROM marked GROUP BY symbol
"""

TAKER_SIDE_VOLUME_SQL = "WITH " + DECODED_CTE + f""",
sided AS (
  SELECT symbol, make_timestamp((epoch_ms(trade_time) // 60000) * 60000 * 1000) AS minute_start,
         is_buyer_maker, CASE WHEN is_buyer_maker = FALSE THEN qty END AS bq, CASE WHEN is_buyer_maker THEN qty END AS sq,
         CASE WHEN is_buyer_maker = FALSE THEN quote_qty END AS bqq, CASE WHEN is_buyer_maker THEN quote_qty END AS sqq
  FROM well_formed WHERE trade_time IS NOT NULL)
SELECT symbol, minute_start,
       COUNT(*) FILTER (WHERE is_buyer_maker = FALSE)::BIGINT AS buy_trades,
       COUNT(*) FILTER (WHERE is_buyer_maker)::BIGINT AS sell_trades,
       COUNT(*) FILTER (WHERE is_buyer_maker IS NULL)::BIGINT AS unknown_trades,
       COALESCE({exact_sum_sql('bq')}, 0.0) AS buy_qty, COALESCE({exact_sum_sql('sq')}, 0.0) AS sell_qty,
       COALESCE({exact_sum_sql('bqq')}, 0.0) AS buy_quote, COALESCE({exact_sum_sql('sqq')}, 0.0) AS sell_quote
FROM sided GROUP BY symbol, minute_start
"""

REALIZED_VOLATILITY_SQL = "WITH " + DECODED_CTE + "," + CANDLES_CTE + """,
closes AS (
  SELECT symbol, window_start, last_price,
         lag(last_price) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_close
  FROM candle_rows WHERE symbol IS NOT NULL AND last_price > 0),
rets AS (SELECT symbol, date_trunc('hour', window_start) AS hour_start, ln(last_price / prev_close) AS r
         FROM closes WHERE prev_close IS NOT NULL)
SELECT symbol, hour_start, COUNT(*)::BIGINT AS returns, sqrt(SUM(r * r)) AS realized_vol, MAX(abs(r)) AS max_abs_return
FROM rets GROUP BY symbol, hour_start
"""

IDLE_PERIODS_SQL = "WITH " + DECODED_CTE + "," + CANDLES_CTE + """,
seq AS (
  SELECT symbol, window_start, lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_start
  FROM candle_rows WHERE symbol IS NOT NULL)
SELECT symbol, prev_start + INTERVAL 5 SECOND AS idle_from, window_start AS idle_to,
       ((epoch_us(window_start) - epoch_us(prev_start)) // 5000000 - 1)::BIGINT AS empty_windows
FROM seq
WHERE prev_start IS NOT NULL AND (epoch_us(window_start) - epoch_us(prev_start)) // 5000000 - 1 >= 12
"""
