"""Operator goldens on small rows built here, plus laws checked by brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from candleworks.functions.numbers import exact_sum
from candleworks.operators import audits as A
from candleworks.operators import candles as C
from candleworks.operators import messages as M
from candleworks.operators import sequences as SEQ
from candleworks.operators import store as S
from candleworks.session import checkpoint_root
from candleworks.sinks import files

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch ms
TRADE_DDL = "symbol string, trade_id long, price double, qty double, quote_qty double, trade_time timestamp"


def ts(ms: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(milliseconds=ms)


def sample_trades(spark):
    rows = [("AAA", 2, 104.0, 1.0, 0), ("AAA", 1, 100.0, 2.0, 0), ("AAA", 3, 98.0, 1.0, 2500),
            ("AAA", 4, 102.0, 4.0, 4999), ("AAA", 5, 110.0, 1.0, 5000), ("AAA", 6, 120.0, 2.0, 20000),
            ("BBB", 1, 50.0, 1.0, 1000), ("BBB", 2, 40.0, 3.0, 3000)]
    return spark.createDataFrame([(s, i, p, q, p * q, ts(o)) for s, i, p, q, o in rows], TRADE_DDL)


def test_candles_golden(spark):
    got = {(r.symbol, r.window_start): r for r in C.with_price_change(C.candles(sample_trades(spark))).collect()}
    want = {
        ("AAA", ts(0)): (4, 8.0, 810.0, 101.25, 104.0, 98.0, 100.0, 102.0, 2.0),
        ("AAA", ts(5000)): (1, 1.0, 110.0, 110.0, 110.0, 110.0, 110.0, 110.0, 0.0),
        ("AAA", ts(20000)): (1, 2.0, 240.0, 120.0, 120.0, 120.0, 120.0, 120.0, 0.0),
        ("BBB", ts(0)): (2, 4.0, 170.0, 42.5, 50.0, 40.0, 50.0, 40.0, -20.0),
    }
    assert set(got) == set(want)
    for key, values in want.items():
        r = got[key]
        assert (r.trade_count, r.volume, r.quote_volume, r.vwap, r.high, r.low, r.first_price,
                r.last_price, r.price_change_pct) == values
        assert r.window_end == r.window_start + dt.timedelta(seconds=5)


def test_candles_ignore_order_and_partitioning(spark):
    rng = random.Random(7)
    rows = [("S%d" % rng.randrange(3), i, rng.uniform(1, 2), rng.uniform(0, 3), 0.0, ts(rng.randrange(60000)))
            for i in range(400)]
    rows = [(s, i, p, q, p * q, t) for s, i, p, q, _, t in rows]
    base = spark.createDataFrame(rows, TRADE_DDL)
    shuffled = spark.createDataFrame(list(reversed(rows)), TRADE_DDL).repartition(7)
    a = sorted(tuple(r) for r in C.candles(base).collect())
    b = sorted(tuple(r) for r in C.candles(shuffled).collect())
    assert a == b


def message_rows(spark, values):
    rows = [(0, i, ts(i), None, v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic_partition int, msg_offset long, broker_time timestamp, key binary, value binary")


def test_decode_malformed_messages(spark):
    good = {"symbol": "A", "trade_id": 7, "price": 1.5, "qty": 2.0, "quote_qty": 3.0,
            "trade_time": T0, "is_buyer_maker": True, "ingest_time": T0 + 5}

    def variant(**change):
        d = dict(good)
        for k, v in change.items():
            if v is KeyError:
                d.pop(k)
            else:
                d[k] = v
        return json.dumps(d)

    # Deliberately damaged messages, made up for the test.
    values = ['{"symbol": "A", "trade_id": 7', "", json.dumps([good]), variant(trade_id=KeyError),
              variant(trade_id="7"), variant(trade_id=1.5), variant(price="x"), variant(price="1.5"),
              variant(price=2), variant(extra="zzz"), variant(trade_time=KeyError), variant()]
    decoded = M.decode_messages(message_rows(spark, values)).orderBy("msg_offset").collect()
    ids = [r.trade_id for r in decoded]
    assert ids == [None, None, None, None, None, None, 7, 7, 7, 7, 7, 7]
    assert [r.price for r in decoded[6:]] == [None, None, 2.0, 1.5, 1.5, 1.5]
    assert decoded[10].trade_time is None
    kept = M.drop_malformed(M.decode_messages(message_rows(spark, values)))
    assert kept.count() == 6


def test_encode_round_trips_through_decode(spark):
    rows = [("A", 1, 1.5, 2.0, 3.0, T0, True, T0 + 1), ("b", 2, float("nan"), 0.0, float("nan"), T0, None, None),
            (None, 3, 1e-7, 123456789.123, 12.345678901234567, T0, False, T0)]
    df = spark.createDataFrame(rows, "symbol string, trade_id long, price double, qty double, quote_qty double, "
                                     "trade_time long, is_buyer_maker boolean, ingest_time long")
    back = M.decode_values(M.encode_messages(df)).collect()
    for want, got in zip(rows, back):
        for a, b in zip(want, got):
            assert (a == b) or (a != a and b != b)


def test_select_symbols_normalizes_only_the_list(spark):
    df = spark.createDataFrame([("AAA",), ("aaa",), ("BBB",), (None,), ("CCC",)], "symbol string")
    assert sorted(r.symbol for r in M.select_symbols(df, " aaa, ,bbb ").collect()) == ["AAA", "BBB"]


def store_rows(spark, writes):
    return spark.createDataFrame(
        [(d, b, ts(w), doc) for d, b, w, doc in writes],
        "doc_id string, batch_id long, written_at timestamp, doc string")


def test_replay_is_idempotent(spark):
    doc = json.dumps({"symbol": "A", "trade_count": 1, "volume": 1.0})
    once = store_rows(spark, [("k", 0, 1, doc)])
    twice = store_rows(spark, [("k", 0, 1, doc), ("k", 0, 5, doc)])
    a = S.current_documents(S.current_states(once)).drop("versions", "last_written_at").collect()
    b = S.current_documents(S.current_states(twice)).drop("versions", "last_written_at").collect()
    assert a == b
    report = S.replay_report(twice).first()
    assert report.identical and report.changed_fields == 0 and report.batches == 1


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_previous_in_order_matches_brute_force(spark, width):
    rng = random.Random(width)
    rows = sorted({(rng.choice(["a", "b", None]), rng.randrange(200)) for _ in range(300)},
                  key=lambda r: (str(r[0]), r[1]))
    df = spark.createDataFrame(rows, "k string, o long")
    got = {(r.k, r.o): r.prev_o for r in SEQ.previous_in_order(df, ["k"], "o", width).collect()}
    for k in {r[0] for r in rows}:
        orders = sorted(o for kk, o in rows if kk == k)
        for prev, cur in zip([None] + orders[:-1], orders):
            assert got[(k, cur)] == prev


def test_max_before_and_rank_match_brute_force(spark):
    rng = random.Random(3)
    pts = [(o, rng.randrange(1000)) for o in sorted(rng.sample(range(100000), 500))]
    df = spark.createDataFrame(pts, "o long, v long")
    got = {r.o: r.prior_max for r in SEQ.max_before(df, "o", "v", fine=97, coarse=97 * 13).collect()}
    best = None
    for o, v in pts:
        assert got[o] == best
        best = v if best is None else max(best, v)
    ranks = {r.o: r.rank for r in SEQ.rank_in_order(df.withColumn("k", F.lit("x")), ["k"], "o", width=101).collect()}
    assert [ranks[o] for o, _ in pts] == list(range(1, len(pts) + 1))


def test_quantiles_within_rank_error(spark):
    rng = random.Random(11)
    values = [rng.randrange(100000) for _ in range(5000)]
    rows = [("S", T0 + i, T0 + i + v) for i, v in enumerate(values)]
    df = (spark.createDataFrame(rows, "symbol string, t long, ingest_time long")
          .select("symbol", F.timestamp_millis("t").alias("trade_time"), "ingest_time"))
    r = A.ingest_latency_quantiles(df).first()
    exact = sorted(values)
    for q, got in [(0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)]:
        target = -(-int(q * 1000) * len(exact) // 1000)
        lo, hi = exact.index(got) + 1, len(exact) - exact[::-1].index(got)
        assert min(abs(target - lo), abs(target - hi)) <= 0.01 * len(exact) or lo <= target <= hi
    assert r.max_ms == max(values) and r.trades == len(values)


@pytest.mark.parametrize("values", [[1e-13, 1.2345678901234e-13], [1e-20], [1e16, 1.0, 0.5], [1e300, 1.0], [0.1] * 10, [-2.5, None], [float("nan"), 1.0]])
def test_exact_sum_keeps_small_and_large_values(spark, values):
    total = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v")).first()[0]
    assert total == pytest.approx(math.fsum(v for v in values if v is not None), rel=1e-15, nan_ok=True)
    assert spark.createDataFrame([(None,)], "v double").agg(exact_sum("v")).first()[0] is None


def test_csv_keeps_spaces_and_empty_symbols(spark, tmp_path):
    rows = [(" A",), ("B ",), ("",), (None,), ("001",)]
    table = spark.createDataFrame([(*r, 1.5) for r in rows], "symbol string, open double")
    files.write_csv(table, f"{tmp_path}/csv")
    assert {r.symbol for r in files.read_csv(spark, f"{tmp_path}/csv", table.schema).collect()} == {r[0] for r in rows}


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(
        getCheckpointDir=lambda: SimpleNamespace(isDefined=lambda: False))))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
