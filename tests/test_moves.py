"""Price moves, candle history and the trade archive on small rows made up for the tests, and against reference SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from candleworks.operators import moves as M
from candleworks.operators import store as S
from candleworks.plans import archive, moves, store
from candleworks.sources.tables import topic_candle_writes, trade_messages
from compare import duck, rows_of, same_rows

START = dt.datetime(2026, 3, 1, 22, 59, 0)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("job", ["return_correlations", "trade_markouts"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_moves_match_reference_sql(spark, request, tables, job):
    folder = request.getfixturevalue(tables)
    got, want = rows_of(getattr(moves, job)(spark, folder)), duck(folder, getattr(moves, f"{job.upper()}_SQL"))
    assert got
    ok, msg = same_rows(got, want, 8)
    assert ok, msg


def test_markouts_look_across_the_hour_and_take_the_highest_id_of_a_time(spark):
    rows = [("A", 1, 100.0, at(30), False), ("A", 3, 110.0, at(90), True), ("A", 2, 105.0, at(90), True), ("A", 4, 50.0, at(91), True),
            ("A", 5, float("nan"), at(92), True), ("A", 6, 55.0, at(151), False), ("B", 1, 5.0, at(0), True)]
    trades = spark.createDataFrame(rows, "symbol string, trade_id long, price double, trade_time timestamp, is_buyer_maker boolean")
    found = {(r.hour_start.hour, r.taker_side): (r.trades, r.gains, round(r.mean_move, 9)) for r in M.trade_markouts(trades).collect()}
    sells = [(110 - 50) / 110, (105 - 50) / 105, (50 - 55) / 50]
    assert found == {(22, "buy"): (1, 1, 0.1), (23, "sell"): (3, 2, round(sum(sells) / 3, 9))}


def test_history_keeps_changes_and_returns_only(spark):
    def write(second: int, batch: int, **fields) -> tuple:
        return "A|x", batch, at(second), json.dumps(fields)

    writes = spark.createDataFrame(
        [write(0, 1, symbol="A", high=1.5), write(5, 2, high=1.5), write(9, 3, high=2.5), write(9, 4, low=1.0), write(12, 5, high=None),
         write(20, 6, high=2.5)], "doc_id string, batch_id long, written_at timestamp, doc string")
    found = sorted((r.valid_from, r.valid_to, r.symbol, r.high, r.low) for r in S.candle_history(writes).collect())
    assert found == [(at(0), at(9), "A", 1.5, None), (at(9), at(12), "A", 2.5, 1.0), (at(12), at(20), "A", None, 1.0), (at(20), None, "A", 2.5, 1.0)]


def test_open_states_are_the_current_documents(spark, sf001):
    current = S.current_documents(S.current_states(topic_candle_writes(spark, sf001))).drop("versions", "last_written_at")
    ok, msg = same_rows(rows_of(store.candle_history(spark, sf001).filter("valid_to is null").drop("valid_from", "valid_to")), rows_of(current), 15)
    assert ok, msg


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_archive_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    ok, msg = same_rows(rows_of(archive.archive_trades(spark, folder)), duck(folder, archive.ARCHIVE_TRADES_SQL), 15)
    assert ok, msg


def test_archiving_again_adds_only_new_trades(spark, sf001, tmp_path):
    messages, folder = trade_messages(spark, sf001), f"{tmp_path}/archive"
    archive.archive(messages.filter("topic_partition < 3"), folder)
    archive.archive(messages, folder)
    once = rows_of(archive.archived_trades(spark, folder))
    archive.archive(messages, folder)
    assert same_rows(rows_of(archive.archived_trades(spark, folder)), once, 15)[0]
    reports = spark.read.parquet(f"{folder}/report").filter(f"messages = {messages.count()}").collect()
    assert len(reports) == 2 and min(r.added for r in reports) == 0 and {r.archived for r in reports} == {len(once)}
    assert {r.quarantined for r in reports} == {spark.read.parquet(f"{folder}/quarantine/v1", f"{folder}/quarantine/v2").count()}


def test_an_empty_topic_gives_an_empty_archive(spark, sf001, tmp_path):
    archive.archive(trade_messages(spark, sf001).limit(0), str(tmp_path))
    assert archive.archived_trades(spark, str(tmp_path)).collect() == []
