"""Jobs over the candle store: fold, audit, check, export and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks.operators import candles as C
from candleworks.plans.trades import exact_sum_sql
from candleworks.operators import quality as Q
from candleworks.operators import reports as R
from candleworks.operators import store as S
from candleworks.session import workspace
from candleworks.sinks import files
from candleworks.sources.tables import candle_writes, topic_candle_writes


def states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.current_states(candle_writes(spark, tables_dir))


def conforming(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.enforce_schema(states(spark, tables_dir))


def structured_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.structured(conforming(spark, tables_dir))


def upsert_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current store documents: newest written value of every field, one row per key."""
    return S.current_documents(states(spark, tables_dir))


def candle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that a stored candle has had, and when it held."""
    return S.candle_history(topic_candle_writes(spark, tables_dir))


def replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys written more than once, and whether rewrites changed them."""
    return S.replay_report(candle_writes(spark, tables_dir))


def doc_id_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes whose key disagrees with their document."""
    return S.doc_id_mismatches(candle_writes(spark, tables_dir))


def latest_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10,000 most recent writes, as the live tail shows them."""
    return S.latest_candles(candle_writes(spark, tables_dir))


def emit_latency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from window close to store write, per hour."""
    return S.emit_latency_by_hour(candle_writes(spark, tables_dir))


def jsonl_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every write's candle to a JSON Lines tail and read the tail back."""
    path = workspace(spark, "tail") + "/live_ohlc.jsonl"
    files.append_jsonl(S.write_values(S.parse_writes(candle_writes(spark, tables_dir))), path)
    return files.read_jsonl(spark, path)


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conforming current documents as typed candles."""
    return conforming(spark, tables_dir)


def schema_misfits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of current documents that break the candle schema."""
    return Q.schema_misfits(states(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per rule over the conforming candles."""
    return Q.check_rules(conforming(spark, tables_dir))


def candle_quality_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each candle rule per symbol, to find the feeds that break rules."""
    return Q.check_rules(conforming(spark, tables_dir), by=("symbol",))


def quality_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conforming candle and rule it breaks."""
    return Q.rule_violations(conforming(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The structuring verdict."""
    return Q.quality_gate(states(spark, tables_dir))


def candle_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored 5-second candles rolled up into 1-minute candles."""
    return C.rollup(conforming(spark, tables_dir))


def symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol summary of the structured table, through its SQL view."""
    R.expose(structured_table(spark, tables_dir))
    return R.summary_from_view(spark)


def most_volatile_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most volatile structured candles."""
    return R.most_volatile_windows(structured_table(spark, tables_dir))


def top_volatile_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most volatile structured candles per symbol."""
    return R.top_volatile_per_symbol(structured_table(spark, tables_dir))


def parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the structured table as Parquet by symbol and read it back."""
    path = workspace(spark, "structured") + "/trade_ohlc.parquet"
    files.write_partitioned_parquet(structured_table(spark, tables_dir), path)
    return files.read_partitioned_parquet(spark, path)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the structured table as CSV with a header and read it back."""
    path = workspace(spark, "structured") + "/trade_ohlc.csv"
    files.write_csv(structured_table(spark, tables_dir), path)
    return files.read_csv(spark, path)


# Reference SQL (DuckDB) over the same tables.

_FIELDS = ["symbol", "window_start", "window_end", "trade_count", "volume", "quote_volume", "vwap",
           "high", "low", "first_price", "last_price"]
_TIMES = ("window_start", "window_end")


def _typed_sql(name: str, kind: str, text: str) -> str:
    """DuckDB: a field's lenient value from its JSON kind and text."""
    if name in _TIMES:
        return (f"CASE WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, "
                f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
                f"THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') END")
    if name == "trade_count":
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) END"
    if name == "symbol":
        return f"CASE WHEN {kind} = 'VARCHAR' THEN {text} END"
    return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) END"


_NAMES = ", ".join(f"('{f}')" for f in _FIELDS)

# Writes, one row per write and candle field with the field's JSON kind and text.
STORE_CTE = f"""
writes AS (
  SELECT doc_id, batch_id, make_timestamp(epoch_us(written_at)) AS written_at, doc,
         CASE WHEN json_valid(doc) THEN doc END AS j
  FROM candle_writes),
names(name) AS (VALUES {_NAMES}),
write_fields AS (
  SELECT w.doc_id, w.batch_id, w.written_at, n.name,
         json_type(w.j, '$.' || n.name) AS kind, w.j ->> ('$.' || n.name) AS text
  FROM writes w CROSS JOIN names n),
newest AS (
  SELECT doc_id, name, kind, text FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id, name ORDER BY written_at DESC, batch_id DESC) AS rn
    FROM write_fields WHERE kind IS NOT NULL)
  WHERE rn = 1),
state AS (
  SELECT d.doc_id, d.versions, d.last_written_at,
         {", ".join(f"MAX(CASE WHEN n.name = '{f}' THEN n.kind END) AS k_{f}, MAX(CASE WHEN n.name = '{f}' THEN n.text END) AS t_{f}" for f in _FIELDS)}
  FROM (SELECT doc_id, COUNT(*)::BIGINT AS versions, MAX(written_at) AS last_written_at FROM writes GROUP BY doc_id) d
  LEFT JOIN newest n ON n.doc_id = d.doc_id
  GROUP BY d.doc_id, d.versions, d.last_written_at),
docs AS (
  SELECT doc_id, versions, last_written_at,
         {", ".join(f"{_typed_sql(f, 'k_' + f, 't_' + f)} AS {f}" for f in _FIELDS)},
         {" AND ".join(f"k_{f} IS NOT NULL AND k_{f} <> 'NULL' AND ({_typed_sql(f, 'k_' + f, 't_' + f)}) IS NOT NULL" for f in _FIELDS)} AS fits
  FROM state),
conforming AS (SELECT doc_id, {", ".join(_FIELDS)} FROM docs WHERE fits),
write_values AS (
  SELECT w.doc_id, w.batch_id, w.written_at,
         {", ".join(_typed_sql(f, f"MAX(CASE WHEN f.name = '{f}' THEN f.kind END)", f"MAX(CASE WHEN f.name = '{f}' THEN f.text END)") + f" AS {f}" for f in _FIELDS)}
  FROM write_fields f JOIN writes w ON w.doc_id = f.doc_id AND w.batch_id = f.batch_id AND w.written_at = f.written_at
  GROUP BY w.doc_id, w.batch_id, w.written_at, w.doc)
"""

UPSERT_CANDLES_SQL = "WITH " + STORE_CTE + f"SELECT doc_id, versions, last_written_at, {', '.join(_FIELDS)} FROM docs"

ENFORCE_SCHEMA_SQL = "WITH " + STORE_CTE + "SELECT * FROM conforming"

SCHEMA_MISFITS_SQL = "WITH " + STORE_CTE + " " + " UNION ALL ".join(
    f"""SELECT doc_id, '{f}' AS field,
       CASE WHEN k_{f} IS NULL THEN 'missing' WHEN k_{f} = 'NULL' THEN 'null' ELSE 'wrong_type' END AS problem
FROM state WHERE k_{f} IS NULL OR k_{f} = 'NULL' OR ({_typed_sql(f, 'k_' + f, 't_' + f)}) IS NULL"""
    for f in _FIELDS)

_RULES_SQL = [
    ("trade_count > 0", "trade_count > 0"),
    ("volume > 0", "volume > 0"),
    ("vwap within [low, high]", "vwap >= low - 1e-9 AND vwap <= high + 1e-9"),
    ("open within [low, high]", "first_price >= low AND first_price <= high"),
    ("close within [low, high]", "last_price >= low AND last_price <= high"),
    ("high >= low", "high >= low"),
    ("window is 5 seconds", "epoch(window_end)::BIGINT - epoch(window_start)::BIGINT = 5"),
]

QUALITY_REPORT_SQL = "WITH " + STORE_CTE + " " + " UNION ALL ".join(
    f"SELECT '{label}' AS rule, COUNT(*) FILTER (WHERE NOT ({pred}))::BIGINT AS violations, "
    f"COUNT(*)::BIGINT AS total FROM conforming" for label, pred in _RULES_SQL)

CANDLE_QUALITY_BY_SYMBOL_SQL = "WITH " + STORE_CTE + " " + " UNION ALL ".join(
    f"SELECT symbol, '{label}' AS rule, COUNT(*) FILTER (WHERE NOT ({pred}))::BIGINT AS violations, "
    f"COUNT(*)::BIGINT AS total FROM conforming GROUP BY symbol" for label, pred in _RULES_SQL)

QUALITY_VIOLATIONS_SQL = "WITH " + STORE_CTE + " " + " UNION ALL ".join(
    f"SELECT doc_id, '{label}' AS rule, symbol, window_start FROM conforming WHERE NOT ({pred})"
    for label, pred in _RULES_SQL)

QUALITY_GATE_SQL = "WITH " + STORE_CTE + f""",
v AS ({" UNION ALL ".join(f"SELECT COUNT(*) AS n FROM conforming WHERE NOT ({pred})" for _, pred in _RULES_SQL)})
SELECT (SELECT COUNT(*) FROM docs)::BIGINT AS documents,
       (SELECT COUNT(*) FROM docs WHERE NOT fits)::BIGINT AS misfits,
       (SELECT COUNT(*) FROM conforming)::BIGINT AS candles,
       (SELECT SUM(n) FROM v)::BIGINT AS violations,
       (SELECT COUNT(*) FROM docs) > 0 AND (SELECT COUNT(*) FROM docs WHERE NOT fits) = 0
         AND (SELECT SUM(n) FROM v) = 0 AS passed
"""


def _exact_sum(col: str) -> str:
    return exact_sum_sql(col)


def _round(expr: str, places: int) -> str:
    return (f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
            f"ELSE CAST(ROUND(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE) END")


CANDLE_ROLLUP_SQL = "WITH " + STORE_CTE + f""",
r AS (
  SELECT symbol, time_bucket(INTERVAL 1 MINUTE, window_start) AS minute_start, COUNT(*)::BIGINT AS windows,
         SUM(trade_count)::BIGINT AS trade_count, {_exact_sum('volume')} AS volume,
         {_exact_sum('quote_volume')} AS quote_volume, MAX(high) AS high, MIN(low) AS low,
         arg_min(first_price, window_start) AS first_price, arg_max(last_price, window_start) AS last_price
  FROM conforming GROUP BY symbol, minute_start)
SELECT symbol, minute_start, windows, trade_count, volume, quote_volume,
       CASE WHEN volume = 0 THEN NULL ELSE quote_volume / volume END AS vwap, high, low, first_price, last_price
FROM r
"""

STRUCTURED_CTE = f""",
trade_ohlc AS (
  SELECT {", ".join(_FIELDS)},
         {_round('(CASE WHEN first_price = 0 THEN NULL ELSE (last_price - first_price) / first_price END) * 100', 4)} AS price_change_pct
  FROM conforming)
"""

SYMBOL_SUMMARY_SQL = "WITH " + STORE_CTE + STRUCTURED_CTE + f"""
SELECT symbol, COUNT(*)::BIGINT AS windows, SUM(trade_count)::BIGINT AS trades,
       {_round(f"({_exact_sum('vwap')}) / COUNT(vwap)", 2)} AS avg_vwap,
       {_round('MAX(high)', 2)} AS highest, {_round('MIN(low)', 2)} AS lowest,
       {_round(_exact_sum('quote_volume'), 2)} AS quote_volume
FROM trade_ohlc GROUP BY symbol ORDER BY trades DESC, symbol
"""

MOST_VOLATILE_WINDOWS_SQL = "WITH " + STORE_CTE + STRUCTURED_CTE + """
SELECT (row_number() OVER (ORDER BY abs(price_change_pct) DESC NULLS LAST, symbol, window_start))::INTEGER AS rank,
       symbol, window_start, trade_count, first_price, last_price, price_change_pct
FROM trade_ohlc ORDER BY rank LIMIT 5
"""

TOP_VOLATILE_PER_SYMBOL_SQL = "WITH " + STORE_CTE + STRUCTURED_CTE + """
SELECT symbol, rank, window_start, trade_count, first_price, last_price, price_change_pct FROM (
  SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY abs(price_change_pct) DESC NULLS LAST, window_start))::INTEGER AS rank
  FROM trade_ohlc)
WHERE rank <= 3
"""

PARQUET_EXPORT_SQL = "WITH " + STORE_CTE + STRUCTURED_CTE + "SELECT * FROM trade_ohlc"

CSV_EXPORT_SQL = PARQUET_EXPORT_SQL

JSONL_TAIL_SQL = "WITH " + STORE_CTE + f"SELECT {', '.join(_FIELDS)} FROM write_values"

REPLAY_REPORT_SQL = "WITH " + STORE_CTE + """,
cmp AS (
  SELECT doc_id, name,
         COUNT(DISTINCT CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'n:' || TRY_CAST(text AS DOUBLE)::VARCHAR
                             WHEN kind = 'VARCHAR' THEN 's:' || text
                             WHEN kind IS NULL THEN 'absent' ELSE 'k:' || kind END) AS vals
  FROM write_fields GROUP BY doc_id, name)
SELECT w.doc_id, COUNT(*)::BIGINT AS writes, COUNT(DISTINCT batch_id)::BIGINT AS batches,
       MIN(written_at) AS first_written_at, MAX(written_at) AS last_written_at,
       COUNT(DISTINCT doc) = 1 AS identical,
       (SELECT COUNT(*) FROM cmp c WHERE c.doc_id = w.doc_id AND c.vals > 1)::INTEGER AS changed_fields
FROM writes w GROUP BY w.doc_id HAVING COUNT(*) > 1
"""

DOC_ID_MISMATCHES_SQL = "WITH " + STORE_CTE + """
SELECT doc_id, batch_id, written_at, expected FROM (
  SELECT doc_id, batch_id, written_at, symbol || '|' || strftime(window_start, '%Y-%m-%dT%H:%M:%S') AS expected
  FROM write_values)
WHERE expected IS NULL OR doc_id <> expected
"""

EMIT_LATENCY_BY_HOUR_SQL = "WITH " + STORE_CTE + """
SELECT date_trunc('hour', written_at) AS hour_start, COUNT(*)::BIGINT AS writes,
       MIN(d) AS min_delay_ms, MAX(d) AS max_delay_ms, AVG(d)::DOUBLE AS avg_delay_ms
FROM (SELECT written_at,
             CASE WHEN epoch_us(written_at) >= epoch_us(window_end)
                  THEN (epoch_us(written_at) - epoch_us(window_end)) // 1000
                  ELSE -((epoch_us(window_end) - epoch_us(written_at)) // 1000) END AS d
      FROM write_values WHERE window_end IS NOT NULL)
GROUP BY hour_start
"""

LATEST_CANDLES_SQL = "WITH " + STORE_CTE + """
SELECT rank, doc_id, batch_id, written_at FROM (
  SELECT (row_number() OVER (ORDER BY written_at DESC, batch_id DESC, window_start DESC NULLS LAST, symbol ASC NULLS LAST))::BIGINT AS rank,
         doc_id, batch_id, written_at
  FROM write_values)
WHERE rank <= 10000
"""
