"""Jobs that hold the candle store against its sources and mend it: coverage, drift, repair, rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import from_epoch_ms
from candleworks.operators import candles as C
from candleworks.operators import ingest as I
from candleworks.operators import reconcile as RC
from candleworks.operators import store as S
from candleworks.plans.flows import append_candles
from candleworks.plans.ingest import PAGES_CTE, normalized
from candleworks.plans.series import DISTINCT_CTE, distinct_trades
from candleworks.plans.store import STORE_CTE, _FIELDS
from candleworks.plans.trades import CANDLES_CTE, DECODED_CTE, candles, exact_sum_sql, well_formed
from candleworks.schemas import CANDLE_FIELDS
from candleworks.session import workspace
from candleworks.sinks import files
from candleworks.sources.tables import candle_writes, topic_candle_writes, trade_pages


def _written_candles(spark: SparkSession, trades: DataFrame, folder: str) -> tuple[DataFrame, Column]:
    """The candles of the trades, written so that the trades are read only once, and the newest trade time."""
    files.append_table(C.candles(trades, also=(F.max(F.unix_micros("trade_time")).alias("newest"),)), f"{folder}/candles")
    written = spark.read.parquet(f"{folder}/candles")
    newest = written.agg(F.max("newest")).first()[0]
    return written.drop("newest"), F.timestamp_micros(F.lit(newest).cast("long"))


def store_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and hour: windows with trades that have no document, and documents without trades."""
    fresh, newest = _written_candles(spark, well_formed(spark, tables_dir), workspace(spark, "coverage"))
    return RC.coverage(fresh, topic_candle_writes(spark, tables_dir), newest)


def vwap_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and hour: how far the stored VWAPs lie from those of the topic's trades."""
    documents = S.current_documents(S.current_states(topic_candle_writes(spark, tables_dir)))
    return RC.vwap_drift(candles(spark, tables_dir), documents)


def repair_store(spark: SparkSession, trades: DataFrame, writes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the final candles of ``trades`` that the store lacks or has differently, and no others.

    ``folder`` receives the repairs, how many there were for each reason, and the store's new documents. Returns the repairs and the
    store's whole write log after them; repairing that again finds nothing to do.
    """
    fresh, newest = _written_candles(spark, trades, folder)
    documents = S.current_documents(S.current_states(writes))
    files.append_table(RC.repairs(fresh.filter(RC.is_due(newest)), documents), f"{folder}/repairs")
    repairs = spark.read.parquet(f"{folder}/repairs")
    files.append_table(repairs.groupBy("reason").count(), f"{folder}/repairs_per_reason")
    return repairs, append_candles(spark, repairs, writes, f"{folder}/store")


def repair_candle_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the store from the topic, each trade counted once; return what was written and why."""
    repairs, _ = repair_store(spark, distinct_trades(spark, tables_dir), topic_candle_writes(spark, tables_dir), workspace(spark, "repair"))
    return repairs.select("doc_id", "reason", *CANDLE_FIELDS)


def rebuild_candles_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles straight from the landed pages, upserted into the store; what can't be normalized goes to quarantine."""
    folder = workspace(spark, "rebuild")
    trades = I.landed_trades(normalized(spark, tables_dir)).withColumn("trade_time", from_epoch_ms("trade_time"))
    files.append_table(C.candles(trades), f"{folder}/candles")
    rebuilt = spark.read.parquet(f"{folder}/candles")
    files.append_table(I.quarantine_raw_records(trade_pages(spark, tables_dir)), f"{folder}/quarantine")
    append_candles(spark, rebuilt, candle_writes(spark, tables_dir), f"{folder}/store")
    return rebuilt


# Reference SQL (DuckDB) over the same tables.

_KEYED = "COALESCE(symbol, 'None') || '|' || strftime(window_start, '%Y-%m-%dT%H:%M:%S') AS doc_id"
_NEWEST = "(SELECT MAX(trade_time) FROM well_formed) - INTERVAL 10 SECOND"
_TOPIC_STORE_CTE = STORE_CTE.replace("FROM candle_writes", "FROM topic_candle_writes")

STORE_COVERAGE_SQL = "WITH " + DECODED_CTE + "," + CANDLES_CTE + f""",
fresh AS (SELECT {_KEYED}, COUNT(*) FILTER (WHERE window_end <= {_NEWEST}) AS due FROM candle_rows GROUP BY ALL),
stored AS (SELECT DISTINCT doc_id, 1 AS stored FROM topic_candle_writes),
both_sides AS (
  SELECT *, regexp_extract(doc_id, '(?s)^(.*)\\|([^|]*)$', 1) AS symbol,
         CASE WHEN regexp_full_match(doc_id, '(?s).*\\|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(right(doc_id, 19), '%Y-%m-%dT%H:%M:%S') END AS start
  FROM fresh FULL JOIN stored USING (doc_id))
SELECT symbol, date_trunc('hour', start) AS hour_start, COALESCE(SUM(due), 0)::BIGINT AS trade_windows, COUNT(stored)::BIGINT AS documents,
       COALESCE(SUM(due) FILTER (WHERE stored IS NULL), 0)::BIGINT AS missing_documents,
       COUNT(*) FILTER (WHERE due IS NULL)::BIGINT AS documents_without_trades
FROM both_sides WHERE start IS NOT NULL GROUP BY symbol, hour_start HAVING SUM(due) > 0 OR COUNT(stored) > 0
"""

VWAP_DRIFT_SQL = "WITH " + DECODED_CTE + "," + CANDLES_CTE + "," + _TOPIC_STORE_CTE + f""",
fresh AS (SELECT {_KEYED}, * FROM candle_rows WHERE isfinite(vwap) AND vwap > 0),
pairs AS (
  SELECT f.symbol, date_trunc('hour', f.window_start) AS hour_start, abs(d.vwap - f.vwap) / f.vwap AS apart
  FROM fresh f JOIN docs d USING (doc_id) WHERE isfinite(d.vwap)),
drifts AS (SELECT symbol, hour_start, CASE WHEN apart < 1e-9 THEN 0 ELSE apart END AS drift FROM pairs)
SELECT symbol, hour_start, COUNT(*)::BIGINT AS windows, COUNT(*) FILTER (WHERE drift > 0)::BIGINT AS drifted,
       {exact_sum_sql('drift')} / COUNT(*) AS mean_drift, MAX(drift) AS max_drift
FROM drifts GROUP BY symbol, hour_start
"""


def _agree_sql(name: str) -> str:
    same = f"f.{name} IS NOT DISTINCT FROM d.{name}"
    if name in ("symbol", "window_start", "window_end", "trade_count"):
        return same
    return (f"({same} OR COALESCE(isfinite(f.{name} - d.{name}) "
            f"AND abs(f.{name} - d.{name}) <= 1e-9 * greatest(abs(f.{name}), abs(d.{name})), FALSE))")


REPAIR_CANDLE_STORE_SQL = "WITH " + DISTINCT_CTE + "," + CANDLES_CTE + "," + _TOPIC_STORE_CTE + f""",
fresh AS (SELECT {_KEYED}, * FROM candle_rows WHERE window_end <= {_NEWEST})
SELECT f.doc_id, CASE WHEN d.doc_id IS NULL THEN 'missing' ELSE 'differs' END AS reason, {", ".join(f"f.{c}" for c in _FIELDS)}
FROM fresh f LEFT JOIN docs d ON d.doc_id = f.doc_id
WHERE d.doc_id IS NULL OR NOT ({" AND ".join(map(_agree_sql, _FIELDS))})
"""

REBUILD_CANDLES_FROM_PAGES_SQL = "WITH " + PAGES_CTE + ", well_formed AS (SELECT * REPLACE (epoch_ms(trade_time) AS trade_time) FROM landed)," + CANDLES_CTE + """
SELECT * FROM candle_rows
"""
