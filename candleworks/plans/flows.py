"""End-to-end flows: structuring the store and backfilling candles into it."""

from __future__ import annotations

import json
import sys
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.operators import candles as C
from candleworks.operators import quality as Q
from candleworks.operators import reports as R
from candleworks.operators import store as S
from candleworks.plans.store import STORE_CTE, _FIELDS
from candleworks.plans.trades import CANDLES_CTE, DECODED_CTE, well_formed
from candleworks.schemas import CANDLE_FIELDS, STRUCTURED_FIELDS
from candleworks.session import workspace
from candleworks.sinks import files
from candleworks.sources.tables import candle_writes


@dataclass
class Verdict:
    documents: int
    misfits: int
    candles: int
    violations: int
    passed: bool
    written: bool


def structure_store(spark: SparkSession, writes: DataFrame, out_dir: str) -> tuple[DataFrame, Verdict]:
    """Turn the store's write log into the structured, checked candle table.

    Fails before writing on an empty store or any schema misfit. Otherwise it
    replaces the Parquet table (one file per symbol), writes a CSV copy, reads
    the Parquet back with its own schema, exposes it to SQL as ``trade_ohlc``
    and writes the two reports from it. Rule violations fail the verdict only
    after everything is written. Only the one-row verdict reaches the driver.
    """
    states = S.current_states(writes).persist(StorageLevel.MEMORY_AND_DISK)
    gate = Q.quality_gate(states).first()
    documents, misfits = int(gate["documents"]), int(gate["misfits"])
    if documents == 0 or misfits > 0:
        states.unpersist()
        empty = spark.createDataFrame([], files.STRUCTURED)
        verdict = Verdict(documents, misfits, int(gate["candles"]), int(gate["violations"]), False, False)
        return empty, verdict
    table = R.structured(Q.enforce_schema(states))
    parquet_path, csv_path = f"{out_dir}/trade_ohlc.parquet", f"{out_dir}/trade_ohlc.csv"
    files.write_partitioned_parquet(table, parquet_path)
    states.unpersist()
    restored = files.read_partitioned_parquet(spark, parquet_path)
    files.write_csv(restored, csv_path)
    view = R.expose(restored)
    files.append_table(R.summary_from_view(spark), f"{out_dir}/symbol_summary")
    files.append_table(R.most_volatile_windows(view), f"{out_dir}/most_volatile_windows")
    report = Q.check_rules(view)
    files.append_table(report, f"{out_dir}/quality_report")
    violations = int(spark.read.parquet(f"{out_dir}/quality_report").agg(F.sum("violations")).first()[0] or 0)
    verdict = Verdict(documents, misfits, int(gate["candles"]), violations, violations == 0, True)
    return restored, verdict


def structure_candle_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the structuring flow over the store; return the structured table read back (or nothing)."""
    out_dir = workspace(spark, "structured")
    table, verdict = structure_store(spark, candle_writes(spark, tables_dir), out_dir)
    spark.createDataFrame([asdict(verdict)]).write.mode("overwrite").json(f"{out_dir}/verdict")
    return table.select(*STRUCTURED_FIELDS)


def append_candles(spark: SparkSession, candles: DataFrame, writes: DataFrame, store_path: str) -> DataFrame:
    """Upsert candles into the store: append their documents to its write log under a version later than any so far.

    All eleven fields are set and other keys stay as they are. Returns the whole log afterwards.
    """
    latest = writes.agg(F.max("written_at").alias("w"), F.max("batch_id").alias("b")).first()
    stamp = F.greatest(F.current_timestamp(), F.lit(latest["w"]).cast("timestamp")
                       + F.expr("INTERVAL 1 MILLISECOND")) if latest["w"] is not None else F.current_timestamp()
    batch_id = int(latest["b"]) + 1 if latest["b"] is not None else 0
    docs = S.candle_documents(candles).select(
        "doc_id", F.lit(batch_id).cast("long").alias("batch_id"), stamp.alias("written_at"), "doc")
    files.append_table(docs, store_path)
    return writes.select("doc_id", "batch_id", "written_at", "doc").unionByName(spark.read.parquet(store_path))


def backfill(spark: SparkSession, trades: DataFrame, writes: DataFrame, store_path: str) -> DataFrame:
    """Recompute candles from ``trades`` and upsert every one into the store.

    Returns the store's current documents afterwards.
    Rerunning appends the same documents again and leaves the fold unchanged.
    """
    return S.current_documents(S.current_states(append_candles(spark, C.candles(trades), writes, store_path)))


def backfill_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill candles for the whole retained topic into the store; return the store after it."""
    store_path = workspace(spark, "backfill") + "/store"
    current = backfill(spark, well_formed(spark, tables_dir), candle_writes(spark, tables_dir), store_path)
    return current.select("doc_id", *CANDLE_FIELDS)


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m candleworks.plans.flows TABLES_DIR``; exit 1 unless the verdict passes."""
    argv = argv if argv is not None else sys.argv[1:]
    spark = SparkSession.builder.appName("structure-candle-store").getOrCreate()
    out_dir = workspace(spark, "structured")
    _, verdict = structure_store(spark, candle_writes(spark, argv[0]), out_dir)
    print(json.dumps(asdict(verdict)))
    return 0 if verdict.passed else 1


# Reference SQL (DuckDB) over the same tables.

STRUCTURE_CANDLE_STORE_SQL = "WITH " + STORE_CTE + f"""
SELECT {", ".join(_FIELDS)},
       CASE WHEN first_price = 0 THEN NULL
            ELSE CAST(ROUND(CAST(CAST((last_price - first_price) / first_price * 100 AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE)
       END AS price_change_pct
FROM conforming
WHERE (SELECT COUNT(*) FROM docs) > 0 AND (SELECT COUNT(*) FROM docs WHERE NOT fits) = 0
"""

BACKFILL_CANDLES_SQL = "WITH " + DECODED_CTE + "," + CANDLES_CTE + "," + STORE_CTE + f""",
fresh AS (SELECT COALESCE(symbol, 'None') || '|' || strftime(window_start, '%Y-%m-%dT%H:%M:%S') AS doc_id, *
          FROM candle_rows)
SELECT doc_id, {", ".join(_FIELDS)} FROM fresh
UNION ALL
SELECT doc_id, {", ".join(_FIELDS)} FROM docs WHERE doc_id NOT IN (SELECT doc_id FROM fresh)
"""


if __name__ == "__main__":
    raise SystemExit(main())
