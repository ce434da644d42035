"""The store against its trades: repair, coverage and drift on rows written by hand."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from candleworks.operators import candles as C
from candleworks.operators import reconcile as RC
from candleworks.operators import store as S
from candleworks.plans import repair
from test_series import START, trades

WRITES = "doc_id string, batch_id long, written_at timestamp, doc string"


def document(symbol, seconds, price, volume=1.0, **changed):
    at = START + dt.timedelta(seconds=seconds)
    doc = {"symbol": symbol, "window_start": f"{at:%Y-%m-%dT%H:%M:%SZ}", "window_end": f"{at + dt.timedelta(seconds=5):%Y-%m-%dT%H:%M:%SZ}",
           "trade_count": 1, "volume": volume, "quote_volume": price * volume, "vwap": price, "high": price, "low": price,
           "first_price": price, "last_price": price} | changed
    return f"{symbol}|{at:%Y-%m-%dT%H:%M:%S}", 1, at + dt.timedelta(seconds=20), json.dumps(doc)


def feed(spark):
    """Final windows at 0, 5, 10 and 15 s of A, one of B and one without symbol; the window at 100 s is still open."""
    return trades(spark, [("A", 1, 10.0, 1.0, 1), ("A", 2, 11.0, 1.0, 6), ("A", 3, 12.0, 1.0, 11), ("A", 4, float("nan"), 1.0, 16),
                          ("B", 1, 20.0, 1.0, 2), (None, 1, 3.0, 1.0, 3), ("A", 5, 13.0, 1.0, 101)])


def store(spark):
    return spark.createDataFrame([
        document("A", 0, 10.0, vwap=10.000000000001), document("A", 5, 11.5), document("B", 0, 20.0, high=None),
        document("Z", 0, 1.0), ("no key", 1, START, "{}"), ("A|2024-02-30T00:00:00", 1, START, "{}"), document("A", 0, 10.0, vwap=10.000000000001)], WRITES)


def test_repair_writes_only_what_is_missing_or_differs(spark, tmp_path):
    repairs, log = repair.repair_store(spark, feed(spark), store(spark), f"{tmp_path}/first")
    assert {(r.doc_id[-8:], r.symbol, r.reason) for r in repairs.collect()} == {
        ("00:00:05", "A", "differs"), ("00:00:10", "A", "missing"), ("00:00:15", "A", "missing"), ("00:00:00", "B", "differs"), ("00:00:00", None, "missing")}
    counts = spark.read.parquet(f"{tmp_path}/first/repairs_per_reason").collect()
    assert {(r.reason, r["count"]) for r in counts} == {("differs", 2), ("missing", 3)}
    documents = {r.doc_id: r.vwap for r in S.current_documents(S.current_states(log)).collect()}
    assert documents["Z|2024-01-01T00:00:00"] == 1.0 and documents["A|2024-01-01T00:00:05"] == 11.0
    again, _ = repair.repair_store(spark, feed(spark), log, f"{tmp_path}/second")
    assert again.collect() == []


def test_empty_feed_and_store(spark, tmp_path):
    nothing, some = feed(spark).limit(0), store(spark)
    assert repair.repair_store(spark, nothing, some, f"{tmp_path}/a")[0].collect() == []
    assert repair.repair_store(spark, feed(spark), some.limit(0), f"{tmp_path}/b")[0].count() == 6


def test_coverage_counts_both_kinds_of_missing_rows(spark):
    newest = F.lit(START + dt.timedelta(seconds=101))
    rows = RC.coverage(C.candles(feed(spark)), store(spark), newest).collect()
    assert {(r.symbol, r.trade_windows, r.documents, r.missing_documents, r.documents_without_trades) for r in rows} == {
        ("A", 4, 2, 2, 0), ("B", 1, 1, 0, 0), ("None", 1, 0, 1, 0), ("Z", 0, 1, 0, 1)}
    assert {r.hour_start for r in rows} == {START}


def test_drift_ignores_rounding_and_odd_prices(spark):
    rows = RC.vwap_drift(C.candles(feed(spark)), S.current_documents(S.current_states(store(spark)))).collect()
    drift = 0.5 / 11
    assert {(r.symbol, r.windows, r.drifted, round(r.mean_drift, 12), round(r.max_drift, 12)) for r in rows} == {
        ("A", 2, 1, round(drift / 2, 12), round(drift, 12)), ("B", 1, 0, 0.0, 0.0)}


def test_latest_writes_need_only_the_newest_part_of_the_log(spark):
    rows = [(f"k{i}", i, START + dt.timedelta(seconds=40 * i), "{}") for i in range(400)]
    log = spark.createDataFrame(rows, WRITES)
    for n in (1, 100, 399, 400, 999):
        assert [r.doc_id for r in S.latest_candles(log, n).orderBy("rank").collect()] == [f"k{i}" for i in range(399, -1, -1)][:n]
    assert S._cut_off(log, 100) == int((START + dt.timedelta(seconds=40 * 300)).replace(tzinfo=dt.timezone.utc).timestamp())
    assert S.latest_candles(log.limit(0)).collect() == []
