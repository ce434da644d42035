"""Jobs on price moves: between symbols and after trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks.operators import moves as M
from candleworks.plans.series import DISTINCT_CTE, distinct_trades


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the prices of every two symbols move together, minute by minute."""
    return M.return_correlations(distinct_trades(spark, tables_dir))


def trade_markouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far prices move within a minute after a trade, per symbol, hour and taker side."""
    return M.trade_markouts(distinct_trades(spark, tables_dir))


# Reference SQL (DuckDB) over the same tables.

RETURN_CORRELATIONS_SQL = "WITH " + DISTINCT_CTE + """,
closes AS (
  SELECT symbol, epoch_ms(trade_time) // 60000 AS minute, last(price ORDER BY trade_id) AS close
  FROM well_formed WHERE symbol IS NOT NULL AND trade_time IS NOT NULL GROUP BY ALL),
returns AS (
  SELECT c.symbol, c.minute, ln(c.close / p.close) AS gain
  FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.minute = c.minute - 1
  WHERE c.close > 0 AND isfinite(c.close) AND p.close > 0 AND isfinite(p.close))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, COUNT(*)::BIGINT AS minutes,
       CASE WHEN MIN(a.gain) < MAX(a.gain) AND MIN(b.gain) < MAX(b.gain) THEN corr(a.gain, b.gain) END AS correlation
FROM returns a JOIN returns b ON a.minute = b.minute AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING COUNT(*) >= 30
"""

TRADE_MARKOUTS_SQL = "WITH " + DISTINCT_CTE + """,
usable AS (
  SELECT symbol, trade_id, price, is_buyer_maker, epoch_ms(trade_time) AS ms FROM well_formed
  WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND is_buyer_maker IS NOT NULL AND price > 0 AND isfinite(price)),
last_of_time AS (SELECT symbol, ms, last(price ORDER BY trade_id) AS price FROM usable GROUP BY symbol, ms),
moves AS (
  SELECT u.symbol, u.ms, u.is_buyer_maker,
         (l.price - u.price) / u.price * CASE WHEN u.is_buyer_maker THEN -1 ELSE 1 END AS move
  FROM (SELECT *, ms + 60000 AS until FROM usable) u ASOF JOIN last_of_time l ON l.symbol = u.symbol AND u.until >= l.ms
  JOIN (SELECT symbol, MAX(ms) AS final FROM usable GROUP BY symbol) e ON e.symbol = u.symbol AND u.until <= e.final)
SELECT symbol, make_timestamp(ms // 3600000 * 3600000000) AS hour_start, CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS taker_side,
       COUNT(*)::BIGINT AS trades, COUNT(*) FILTER (WHERE move > 0)::BIGINT AS gains,
       CASE WHEN abs(AVG(move)) < 1e-12 THEN 0 ELSE AVG(move) END AS mean_move
FROM moves GROUP BY ALL
"""
