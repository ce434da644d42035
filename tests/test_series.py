"""Price series and chart bars against plain loops, with one symbol holding most trades."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from candleworks.operators import candles as C
from candleworks.operators import series as SE
from candleworks.plans import series as plans
from candleworks.sinks import versions

START = dt.datetime(2024, 1, 1)
TRADES = ("symbol string, trade_id long, price double, qty double, quote_qty double, trade_time timestamp, "
          "broker_time timestamp, topic_partition int, msg_offset long")


def trades(spark, rows):
    """Trades from (symbol, trade id, price, quantity, seconds after the start)."""
    return spark.createDataFrame([(s, i, p, q, None if p is None else p * q, START + dt.timedelta(seconds=sec), START, 0, n)
                                  for n, (s, i, p, q, sec) in enumerate(rows)], TRADES)


@pytest.fixture(scope="module")
def candles(spark):
    rng = random.Random(4)
    rows = [("HOT", i, rng.choice([None, 1.5, 2.0, 3.25]), rng.choice([0.5, 1.0]), rng.randrange(3 * 3600)) for i in range(900)]
    rows += [("AAA", 1, 5.0, 1.0, 3595), ("AAA", 2, 6.0, 2.0, 3600), ("AAA", 3, None, 1.0, 3655), ("AAA", 4, 7.0, 1.0, 5 * 3600), (None, 1, 1.0, 1.0, 7)]
    table = C.candles(trades(spark, rows)).persist()
    return table, [r for r in table.collect() if r.symbol is not None]


def test_regular_candles_fill_idle_windows(candles):
    table, rows = candles
    own = {(r.symbol, r.window_start): r for r in rows}
    expected = {}
    for symbol, hour in {(r.symbol, r.window_start.replace(minute=0, second=0)) for r in rows}:
        for slot in range(720):
            at = hour + dt.timedelta(seconds=5 * slot)
            earlier = [r for r in rows if r.symbol == symbol and r.window_start < at and r.last_price is not None]
            price = max(earlier, key=lambda r: r.window_start).last_price if earlier else None
            c = own.get((symbol, at))
            expected[symbol, at] = (c.trade_count, c.volume, c.high, c.first_price, c.last_price, True) if c else (0, 0.0, price, price, price, False)
    got = SE.regular_candles(table).collect()
    assert {(r.symbol, r.window_start): (r.trade_count, r.volume, r.high, r.first_price, r.last_price, r.traded) for r in got} == expected
    assert len(got) == len(expected) == 6 * 720 and all(r.window_end - r.window_start == dt.timedelta(seconds=5) for r in got)


def test_moving_vwap_reaches_across_hours(candles):
    table, rows = candles
    got = {(r.symbol, r.window_start): (r.windows, r.minute_volume, r.minute_vwap) for r in SE.moving_vwap(table).collect()}
    assert len(got) == len(rows)
    for r in rows:
        last = [o for o in rows if o.symbol == r.symbol and dt.timedelta(0) <= r.window_start - o.window_start <= dt.timedelta(seconds=55)]
        quotes, volume = [o.quote_volume for o in last if o.quote_volume is not None], sum(o.volume for o in last)
        vwap = pytest.approx(sum(quotes) / volume) if quotes else None
        assert got[r.symbol, r.window_start] == (len(last), volume, vwap)
    assert got["AAA", START + dt.timedelta(seconds=3600)] == (2, 3.0, pytest.approx(17 / 3))


def test_longer_candles_equal_those_of_the_trades(spark):
    rng = random.Random(8)
    rows = [(rng.choice("AB"), i // 2, rng.choice([None, 0.1, 0.2, 1e12, 3.7]), rng.random(), rng.randrange(7200)) for i in range(600)]
    table = trades(spark, rows).dropDuplicates(["symbol", "trade_id"]).persist()
    hours = C.candles_by_duration(table, (60, 3600)).filter("window_seconds = 3600").drop("window_seconds")
    numbers = [f.name for f in hours.schema if f.dataType.simpleString() == "double"]
    rounded = lambda df: sorted((tuple(float(f"{v:.12g}") if n in numbers and v is not None else v for n, v in r.asDict().items()) for r in df.collect()), key=str)
    assert rounded(hours) == rounded(C.candles(table, "1 hour"))


def test_bars_that_break_a_rule_are_published_and_fail_the_verdict(spark, tmp_path):
    good = trades(spark, [("A", 1, 2.0, 1.0, 1), ("A", 2, 2.5, 1.0, 70)])
    bars, passed = plans.publish_bars(spark, good, str(tmp_path))
    assert passed and bars.count() == 4 and bars.agg(F.max("broken_rules")).first()[0] == 0
    bars, passed = plans.publish_bars(spark, trades(spark, [("A", 1, 2.0, 0.0, 1)]), str(tmp_path))
    assert not passed and [(r.window_seconds, r.broken_rules) for r in bars.orderBy("window_seconds").collect()] == [(60, 1), (3600, 1), (86400, 1)]


def test_a_failed_write_leaves_the_published_version(spark, tmp_path):
    folder = str(tmp_path)
    assert versions.complete_versions(spark, f"{folder}/none") == []
    assert versions.write_version(spark.range(3), folder) == 1
    with pytest.raises(Exception):
        versions.write_version(spark.range(9).select(F.raise_error(F.lit("stop")).alias("id")), folder)
    assert versions.complete_versions(spark, folder) == [1]
    number = versions.write_version(spark.range(5), folder)
    assert versions.complete_versions(spark, folder) == [1, number] and versions.read_versions(spark, folder, [number]).count() == 5
