"""Jobs without exact SQL, checked against exact answers computed here."""

from __future__ import annotations

import math
from collections import defaultdict

from compare import duck
from candleworks.plans import audits, streams, trades
from candleworks.plans.trades import DECODED_CTE


def _within_rank(values: list, got, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)


def test_latency_quantiles_within_one_percent_rank(spark, sf01):
    rows = duck(sf01, "WITH " + DECODED_CTE + """
        SELECT symbol, ingest_time - epoch_ms(trade_time) FROM well_formed
        WHERE trade_time IS NOT NULL AND ingest_time IS NOT NULL""")
    exact = defaultdict(list)
    for sym, d in rows:
        exact[sym].append(d)
    got = audits.ingest_latency_quantiles(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[r.symbol]
        assert r.trades == len(values) and r.max_ms == max(values)
        for q, v in [(0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)]:
            assert _within_rank(values, v, q), (r.symbol, q, v)


def test_hourly_price_quantiles_within_one_percent_rank(spark, sf01):
    rows = duck(sf01, "WITH " + DECODED_CTE + """
        SELECT symbol, date_trunc('hour', trade_time), price FROM well_formed
        WHERE trade_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)""")
    exact = defaultdict(list)
    for sym, hour, p in rows:
        exact[(sym, hour)].append(p)
    got = audits.hourly_price_quantiles(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.symbol, r.hour_start)]
        assert r.trades == len(values) and r.min_price == min(values) and r.max_price == max(values)
        for q, v in [(0.05, r.p05), (0.5, r.p50), (0.95, r.p95)]:
            assert _within_rank(values, v, q), (r.symbol, q, v)


def test_distinct_trade_estimate_within_five_percent(spark, sf01):
    rows = duck(sf01, "WITH " + DECODED_CTE + """
        SELECT symbol, date_trunc('hour', trade_time), COUNT(*), COUNT(DISTINCT trade_id) FROM well_formed
        WHERE trade_time IS NOT NULL GROUP BY ALL""")
    exact = {(s, h): (n, d) for s, h, n, d in rows}
    got = audits.approx_distinct_trades(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r.symbol, r.hour_start)]
        assert r.messages == n and r.distinct_trades <= n
        assert abs(r.distinct_trades - d) <= max(1, 0.05 * d)


def test_stream_dedupe_keeps_one_copy_per_trade(spark, sf01):
    kept = streams.stream_dedupe_trades(spark, sf01)
    keys = [(r.symbol, r.trade_id) for r in kept.select("symbol", "trade_id").collect()]
    assert len(keys) == len(set(keys))
    timed = trades.well_formed(spark, sf01).filter("trade_time IS NOT NULL")
    assert set(keys) == {(r.symbol, r.trade_id) for r in timed.select("symbol", "trade_id").collect()}
