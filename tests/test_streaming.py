"""The candle stream on landed files, one file per micro-batch: late data and restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from candleworks.operators import audits as A
from candleworks.operators import messages as M
from candleworks.operators import store as S
from candleworks.sinks import files
from candleworks.streaming import candle_stream as CS

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch ms
SCHEMA = pa.schema([("msg_offset", pa.int64()), ("topic", pa.string()), ("topic_partition", pa.int32()),
                    ("broker_time", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary())])


def land(folder: str, batches: list[list[tuple[str, int, int]]], start_offset: int = 0, first: int = 0) -> int:
    """Write one Parquet file per batch of (symbol, trade_id, seconds) trades, in arrival order."""
    offset = start_offset
    for k, batch in enumerate(batches, start=first):
        rows = []
        for sym, tid, sec in batch:
            value = {"symbol": sym, "trade_id": tid, "price": 10.0 + tid, "qty": 1.0, "quote_qty": 10.0 + tid,
                     "trade_time": T0 + sec * 1000, "is_buyer_maker": False, "ingest_time": T0 + sec * 1000}
            broker = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=1000 + 5 * k)
            rows.append((offset, "trades", 0, broker, (sym or "").encode(), json.dumps(value).encode()))
            offset += 1
        cols = list(zip(*rows)) if rows else [[] for _ in SCHEMA.names]
        path = os.path.join(folder, f"batch-{k:04d}.parquet")
        pq.write_table(pa.table([list(c) for c in cols], schema=SCHEMA), path)
        mtime = 1_700_000_000 + 10 * k
        os.utime(path, (mtime, mtime))
    return offset


def store_windows(spark, sinks):
    docs = S.current_documents(S.current_states(spark.read.parquet(sinks.store_path)))
    return {(r.symbol, r.window_start.second + 60 * r.window_start.minute, r.trade_count) for r in docs.collect()}


def run(spark, folder, base, sinks, max_files=1):
    query = CS.start(CS.candle_stream(CS.topic_stream(spark, folder, max_files_per_trigger=max_files)), sinks,
                     f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return query.recentProgress


def test_late_trade_dropped_by_lagging_watermark(spark):
    base = tempfile.mkdtemp(prefix="stream-late-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    batches = [[("A", 1, 101), ("A", 1, 101), ("A", 2, 117)], [("B", 3, 102)],
               [("B", 4, 103), ("B", 5, 106)], [("A", 6, 120)]]
    land(landing, batches)
    sinks = CS.CandleSinks(f"{base}/store", f"{base}/tail")
    progress = run(spark, landing, base, sinks)
    dropped = sum(r[2] for r in CS.progress_rows(progress, sinks))
    assert dropped == 1
    assert store_windows(spark, sinks) == {("A", 100, 2), ("B", 100, 1), ("B", 105, 1)}
    tail = spark.read.json(sinks.tail_path).count()
    assert tail == 3
    # The batch analysis of the same arrivals names exactly the trade the stream dropped.
    decoded = M.decode_messages(spark.read.parquet(landing))
    assert [r.trade_id for r in A.watermark_drops(decoded).collect()] == [4]


def test_resent_trades_count_once_and_open_windows_take_late_ones(spark):
    base = tempfile.mkdtemp(prefix="stream-once-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    # The watermark stands at 107 from batch 2 on, so the window from 105 stays open; trade 2 is resent twice and trade 3 is late.
    batches = [[("A", 1, 101), ("A", 2, 106)], [("A", 9, 117), ("A", 2, 106)], [("A", 2, 106), ("A", 3, 107), (None, 3, 107)]]
    offset = land(landing, batches)
    _, sinks = CS.run_available(spark, landing, base, max_files_per_trigger=1, fold=CS.once_stream)
    assert store_windows(spark, sinks) == {("A", 100, 1)}
    # After a restart the stream still knows the trades of open windows, and drops those of closed ones.
    land(landing, [[("A", 3, 107), ("A", 1, 101)], [("A", 10, 140)]], offset, len(batches))
    CS.run_available(spark, landing, base, sinks=sinks, max_files_per_trigger=1, fold=CS.once_stream)
    assert store_windows(spark, sinks) == {("A", 100, 1), ("A", 105, 2), (None, 105, 1), ("A", 115, 1)}


def test_restart_resumes_watermark_and_open_windows(spark):
    base = tempfile.mkdtemp(prefix="stream-restart-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    sinks = CS.CandleSinks(f"{base}/store", f"{base}/tail")
    offset = land(landing, [[("A", 1, 101), ("A", 2, 116)]])
    run(spark, landing, base, sinks, max_files=None)
    assert store_windows(spark, sinks) == {("A", 100, 1)}
    land(landing, [[("A", 3, 117), ("A", 4, 140)]], start_offset=offset, first=1)
    run(spark, landing, base, sinks, max_files=None)
    assert store_windows(spark, sinks) == {("A", 100, 1), ("A", 115, 2)}


def test_every_batch_is_reported(spark):
    base = tempfile.mkdtemp(prefix="stream-progress-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    land(landing, [[("A", k, 100 + 10 * k)] for k in range(5)])
    remembered = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(remembered)
    spark.conf.set(remembered, 2)
    try:
        progress, sinks = CS.run_available(spark, landing, base, max_files_per_trigger=1)
    finally:
        spark.conf.set(remembered, before)
    rows = CS.progress_rows(progress, sinks)
    assert [r[0] for r in rows] == list(range(len(rows))) and sum(r[1] for r in rows) == 5


def test_stream_without_closed_windows_leaves_an_empty_store(spark):
    base = tempfile.mkdtemp(prefix="stream-open-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    land(landing, [[("A", 1, 101)]])
    _, sinks = CS.run_available(spark, landing, base)
    assert store_windows(spark, sinks) == set()


def test_partitioned_table_keeps_odd_symbols_and_may_be_empty(spark):
    base = tempfile.mkdtemp(prefix="export-")
    table = spark.createDataFrame([("001", 1), ("", 2), (None, 3), (" A", 4)], "symbol string, n int")
    files.write_partitioned_parquet(table, f"{base}/table")
    assert sorted(files.read_partitioned_parquet(spark, f"{base}/table", table.schema).collect(), key=lambda r: r.n) == table.collect()
    files.write_partitioned_parquet(table.filter("n > 9"), f"{base}/table")
    assert files.read_partitioned_parquet(spark, f"{base}/table", table.schema).collect() == []
