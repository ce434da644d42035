"""Jobs over the trade topic: decoding, candles and bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks.operators import candles as C
from candleworks.operators import messages as M
from candleworks.sources.tables import trade_messages


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_messages(trade_messages(spark, tables_dir))


def well_formed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.drop_malformed(decoded(spark, tables_dir))


def decode_trade_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message decoded against the eight-field trade schema."""
    return decoded(spark, tables_dir)


def drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with a trade_id; all others dropped."""
    return well_formed(spark, tables_dir)


def candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-second OHLC/VWAP candles over the whole topic."""
    return C.candles(well_formed(spark, tables_dir))


def candles_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-minute, 1-hour and 1-day candles from one pass over the trades."""
    return C.candles_by_duration(well_formed(spark, tables_dir))


def store_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store key of every candle."""
    return C.store_keys(candles(spark, tables_dir))


def price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles with their open-to-close change in percent."""
    return C.with_price_change(candles(spark, tables_dir))


def select_symbols(spark: SparkSession, tables_dir: str,
                   symbols: str = " orbusdt, ,Zephusdt ,LUMABTC,") -> DataFrame:
    """Well-formed messages of a configured symbol list."""
    return M.select_symbols(well_formed(spark, tables_dir), symbols)


def key_symbol_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose key disagrees with the symbol in the value."""
    return M.key_symbol_mismatches(trade_messages(spark, tables_dir))


def malformed_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per defect, zero counts included."""
    return M.malformed_message_counts(trade_messages(spark, tables_dir))


# Reference SQL (DuckDB) over the same tables.

# Decoding: a value that is not one JSON object gives nulls; each field keeps
# its value only when its JSON type fits.
DECODED_CTE = """
raw AS (
  SELECT topic_partition, msg_offset, make_timestamp(epoch_us(broker_time)) AS broker_time,
         CASE WHEN json_valid(decode(value))
              THEN CASE WHEN json_type(decode(value)) = 'OBJECT' THEN decode(value) END END AS j
  FROM trade_messages
),
decoded AS (
  SELECT topic_partition, msg_offset, broker_time,
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j->>'$.symbol' END AS symbol,
    CASE WHEN json_type(j, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.trade_id' AS BIGINT) END AS trade_id,
    CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.price' AS DOUBLE) END AS price,
    CASE WHEN json_type(j, '$.qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.qty' AS DOUBLE) END AS qty,
    CASE WHEN json_type(j, '$.quote_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.quote_qty' AS DOUBLE) END AS quote_qty,
    CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN epoch_ms(TRY_CAST(j->>'$.trade_time' AS BIGINT)) END AS trade_time,
    CASE WHEN json_type(j, '$.is_buyer_maker') = 'BOOLEAN' THEN (j->>'$.is_buyer_maker')::BOOLEAN END AS is_buyer_maker,
    CASE WHEN json_type(j, '$.ingest_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.ingest_time' AS BIGINT) END AS ingest_time
  FROM raw
),
well_formed AS (SELECT * FROM decoded WHERE trade_id IS NOT NULL)
"""


def exact_sum_sql(column: str) -> str:
    """DuckDB form of the exact double sum: decimal(38,18) of each value's shortest text.

    NaN, infinities and values of 1e15 or more switch to the plain double sum.
    """
    return (f"CASE WHEN COUNT(*) FILTER (WHERE NOT (abs({column}) < 1e15)) = 0 AND COUNT({column}) > 0 "
            f"THEN CAST(SUM(CASE WHEN abs({column}) < 1e15 THEN CAST(CAST({column} AS VARCHAR) AS DECIMAL(38,18)) END) AS DOUBLE) "
            f"ELSE SUM({column}) END")


# Open and close: price at the lowest and highest trade id, a non-null copy's first.
OPEN_CLOSE_SQL = """CASE WHEN MIN(trade_id) FILTER (WHERE price IS NOT NULL) = MIN(trade_id)
              THEN arg_min(price, trade_id) FILTER (WHERE price IS NOT NULL) END AS first_price,
         CASE WHEN MAX(trade_id) FILTER (WHERE price IS NOT NULL) = MAX(trade_id)
              THEN arg_max(price, trade_id) FILTER (WHERE price IS NOT NULL) END AS last_price"""

DECODE_TRADE_MESSAGES_SQL = "WITH " + DECODED_CTE + "SELECT * FROM decoded"

DROP_MALFORMED_SQL = "WITH " + DECODED_CTE + "SELECT * FROM well_formed"

CANDLES_CTE = f"""
candles AS (
  SELECT symbol, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
         COUNT(*)::BIGINT AS trade_count,
         {exact_sum_sql('qty')} AS volume,
         {exact_sum_sql('quote_qty')} AS quote_volume,
         MAX(price) AS high, MIN(price) AS low,
         {OPEN_CLOSE_SQL}
  FROM (SELECT *, (epoch_ms(trade_time) // 5000) * 5000 AS ws FROM well_formed WHERE trade_time IS NOT NULL)
  GROUP BY symbol, ws
),
candle_rows AS (
  SELECT symbol, window_start, window_end, trade_count, volume, quote_volume,
         CASE WHEN volume = 0 THEN NULL ELSE quote_volume / volume END AS vwap,
         high, low, first_price, last_price
  FROM candles
)
"""

CANDLES_SQL = "WITH " + DECODED_CTE + "," + CANDLES_CTE + "SELECT * FROM candle_rows"

CANDLES_BY_DURATION_SQL = "WITH " + DECODED_CTE + f""",
bars AS (
  SELECT s AS window_seconds, symbol, (epoch_ms(trade_time) // (s * 1000)) * (s * 1000) AS ws,
         COUNT(*)::BIGINT AS trade_count,
         {exact_sum_sql('qty')} AS volume,
         {exact_sum_sql('quote_qty')} AS quote_volume,
         MAX(price) AS high, MIN(price) AS low,
         {OPEN_CLOSE_SQL}
  FROM well_formed, (VALUES (60), (3600), (86400)) AS lengths(s)
  WHERE trade_time IS NOT NULL
  GROUP BY s, symbol, ws
)
SELECT window_seconds::INTEGER AS window_seconds, symbol, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + window_seconds * 1000) * 1000) AS window_end, trade_count, volume, quote_volume,
       CASE WHEN volume = 0 THEN NULL ELSE quote_volume / volume END AS vwap,
       high, low, first_price, last_price
FROM bars
"""

STORE_KEYS_SQL = "WITH " + DECODED_CTE + "," + CANDLES_CTE + """
SELECT symbol, window_start, COALESCE(symbol, 'None') || '|' || strftime(window_start, '%Y-%m-%dT%H:%M:%S') AS doc_id
FROM candle_rows
"""


def round_sql(expr: str, places: int) -> str:
    """DuckDB form of half-away rounding on the shortest decimal text."""
    return (f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
            f"ELSE CAST(ROUND(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE) END")


PRICE_CHANGE_SQL = "WITH " + DECODED_CTE + "," + CANDLES_CTE + f"""
SELECT *, {round_sql('(CASE WHEN first_price = 0 THEN NULL ELSE (last_price - first_price) / first_price END) * 100', 4)} AS price_change_pct
FROM candle_rows
"""

SELECT_SYMBOLS_SQL = "WITH " + DECODED_CTE + """
SELECT * FROM well_formed WHERE symbol IN ('ORBUSDT', 'ZEPHUSDT', 'LUMABTC')
"""

KEY_SYMBOL_MISMATCHES_SQL = "WITH " + DECODED_CTE + """
SELECT m.topic_partition, m.msg_offset, decode(m.key) AS key_text, d.symbol, d.trade_id
FROM trade_messages m JOIN decoded d USING (topic_partition, msg_offset)
WHERE decode(m.key) IS DISTINCT FROM d.symbol
"""
