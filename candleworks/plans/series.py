"""Jobs that turn the topic into price series and published chart bars, each trade counted once."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.operators import audits as A
from candleworks.operators import candles as C
from candleworks.operators import quality as Q
from candleworks.operators import series as SE
from candleworks.plans.store import _RULES_SQL
from candleworks.plans.trades import CANDLES_BY_DURATION_SQL, CANDLES_CTE, DECODED_CTE, exact_sum_sql, round_sql, well_formed
from candleworks.session import workspace
from candleworks.sinks import files, versions


def distinct_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's trades without resends."""
    return A.dedupe_trades(well_formed(spark, tables_dir))


def regular_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An unbroken series of 5-second candles for every hour in which a symbol trades."""
    return SE.regular_candles(C.candles(distinct_trades(spark, tables_dir)))


def moving_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The VWAP of the last minute at every candle."""
    return SE.moving_vwap(C.candles(distinct_trades(spark, tables_dir)))


def publish_bars(spark: SparkSession, trades: DataFrame, folder: str) -> tuple[DataFrame, bool]:
    """Replace the published bars by ones of these trades; returns them and whether every bar keeps every rule.

    Bars that break a rule are published too. The violations per bar length and rule are written beside them.
    """
    bars = C.with_price_change(C.candles_by_duration(trades)).withColumn("broken_rules", Q.broken_rules(Q.BAR_RULES))
    number = versions.write_version(bars, f"{folder}/bars")
    published = versions.read_versions(spark, f"{folder}/bars", [number])
    report = versions.write_version(Q.check_rules(published, Q.BAR_RULES, ("window_seconds",)), f"{folder}/violations")
    broken = versions.read_versions(spark, f"{folder}/violations", [report]).filter("violations > 0")
    return published, broken.isEmpty()


def publish_chart_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish checked 1-minute, 1-hour and 1-day bars and read them back; the verdict is written beside them."""
    folder = workspace(spark, "chart-bars")
    bars, passed = publish_bars(spark, distinct_trades(spark, tables_dir), folder)
    files.append_table(spark.createDataFrame([(passed,)], "passed boolean"), f"{folder}/verdict")
    return bars


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m candleworks.plans.series TABLES_DIR OUT_DIR``; exit 1 when a published bar breaks a rule."""
    tables_dir, out_dir = argv if argv is not None else sys.argv[1:]
    spark = SparkSession.builder.appName("publish-chart-bars").getOrCreate()
    _, passed = publish_bars(spark, distinct_trades(spark, tables_dir), out_dir)
    return 0 if passed else 1


# Reference SQL (DuckDB) over the same tables.

DISTINCT_CTE = DECODED_CTE.replace("well_formed AS (SELECT * FROM decoded WHERE trade_id IS NOT NULL)", """well_formed AS (
  SELECT * EXCLUDE (copy) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY broker_time, topic_partition, msg_offset) AS copy
    FROM decoded WHERE trade_id IS NOT NULL)
  WHERE copy = 1)""")

REGULAR_CANDLES_SQL = "WITH " + DISTINCT_CTE + "," + CANDLES_CTE + """,
own AS (SELECT * FROM candle_rows WHERE symbol IS NOT NULL),
grid AS (
  SELECT symbol, hour_start + to_seconds(5 * s) AS window_start
  FROM (SELECT DISTINCT symbol, date_trunc('hour', window_start) AS hour_start FROM own), range(720) AS slots(s)),
joined AS (
  SELECT g.symbol, g.window_start, o.* EXCLUDE (symbol, window_start), o.symbol IS NOT NULL AS traded,
         last_value(o.last_price IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.window_start
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried
  FROM grid g LEFT JOIN own o ON o.symbol = g.symbol AND o.window_start = g.window_start)
SELECT symbol, window_start, window_start + INTERVAL 5 SECOND AS window_end,
       CASE WHEN traded THEN trade_count ELSE 0 END AS trade_count, CASE WHEN traded THEN volume ELSE 0 END AS volume,
       CASE WHEN traded THEN quote_volume ELSE 0 END AS quote_volume, CASE WHEN traded THEN high ELSE carried END AS high,
       CASE WHEN traded THEN low ELSE carried END AS low, CASE WHEN traded THEN first_price ELSE carried END AS first_price,
       CASE WHEN traded THEN last_price ELSE carried END AS last_price, traded
FROM joined
"""

MOVING_VWAP_SQL = "WITH " + DISTINCT_CTE + "," + CANDLES_CTE + f""",
own AS (SELECT * FROM candle_rows WHERE symbol IS NOT NULL),
sums AS (
  SELECT a.symbol, a.window_start, a.window_end, a.last_price, COUNT(*)::BIGINT AS windows,
         {exact_sum_sql('b.volume')} AS minute_volume, {exact_sum_sql('b.quote_volume')} AS quote
  FROM own a JOIN own b ON b.symbol = a.symbol AND b.window_start BETWEEN a.window_start - INTERVAL 55 SECOND AND a.window_start
  GROUP BY a.symbol, a.window_start, a.window_end, a.last_price)
SELECT symbol, window_start, window_end, last_price, windows, minute_volume,
       CASE WHEN minute_volume = 0 THEN NULL ELSE quote / minute_volume END AS minute_vwap
FROM sums
"""

_BAR_RULES_SQL = [rule for label, rule in _RULES_SQL if label != "window is 5 seconds"] + [
    "epoch(window_end)::BIGINT - epoch(window_start)::BIGINT = window_seconds"]

PUBLISH_CHART_BARS_SQL = f"""
SELECT *, {round_sql('(CASE WHEN first_price = 0 THEN NULL ELSE (last_price - first_price) / first_price END) * 100', 4)} AS price_change_pct,
       ({" + ".join(f"CASE WHEN NOT ({rule}) THEN 1 ELSE 0 END" for rule in _BAR_RULES_SQL)})::INTEGER AS broken_rules
FROM ({CANDLES_BY_DURATION_SQL.replace(DECODED_CTE, DISTINCT_CTE)})
"""
