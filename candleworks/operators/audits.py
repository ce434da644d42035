"""Feed audits over decoded trades: resends, gaps, lateness, latency and flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.numbers import exact_sum
from candleworks.functions.times import floor_to, millis_between, plus_seconds
from candleworks.operators.sequences import (
    DAY_MICROS, ID_BUCKET, max_before, previous_in_order)
from candleworks.schemas import DECODED_FIELDS

WATERMARK_SECONDS = 10
WINDOW_SECONDS = 5
# Allowed relative error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per (symbol, trade_id): the first copy by broker time, partition, offset.

    A plain aggregate: each map task keeps only its earliest copy per key
    before the shuffle, so a trade resent many times costs one row per task.
    """
    rest = [c for c in DECODED_FIELDS if c not in ("broker_time", "topic_partition", "msg_offset",
                                                   "symbol", "trade_id")]
    first = F.min(F.struct("broker_time", "topic_partition", "msg_offset", *rest)).alias("first")
    return (
        trades.groupBy("symbol", "trade_id").agg(first)
        .select(*[F.col(f"first.{c}").alias(c) if c not in ("symbol", "trade_id") else F.col(c)
                  for c in DECODED_FIELDS])
    )


def duplicate_trade_report(trades: DataFrame) -> DataFrame:
    """Trades published more than once: copies, arrival span, agreement, ingest times."""
    fields = F.struct("price", "qty", "quote_qty", "trade_time", "is_buyer_maker")
    return (
        trades.groupBy("symbol", "trade_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_time").alias("first_arrival"),
            F.max("broker_time").alias("last_arrival"),
            F.min(fields).alias("_lo"),
            F.max(fields).alias("_hi"),
            F.count_distinct("ingest_time").alias("_ingest"),
            F.max(F.col("ingest_time").isNull().cast("int")).alias("_null_ingest"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "symbol", "trade_id", "copies", "first_arrival", "last_arrival",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_trade"),
            (F.col("_ingest") + F.col("_null_ingest")).cast("long").alias("ingest_times"),
        )
    )


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Holes in each symbol's trade id sequence, between its first and last id."""
    ids = trades.filter(F.col("symbol").isNotNull()).select("symbol", "trade_id").distinct()
    seq = previous_in_order(ids, ["symbol"], "trade_id", ID_BUCKET)
    return (
        seq.filter(F.col("trade_id") - F.col("prev_trade_id") > 1)
        .select("symbol", F.col("prev_trade_id").alias("after_id"), F.col("trade_id").alias("before_id"),
                (F.col("trade_id") - F.col("prev_trade_id") - 1).alias("missing"))
    )


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Missing offsets inside each topic partition."""
    offsets = messages.select("topic_partition", "msg_offset").distinct()
    seq = previous_in_order(offsets, ["topic_partition"], "msg_offset", ID_BUCKET)
    return (
        seq.filter(F.col("msg_offset") - F.col("prev_msg_offset") > 1)
        .select("topic_partition",
                (F.col("prev_msg_offset") + 1).alias("gap_from"),
                (F.col("msg_offset") - 1).alias("gap_to"),
                (F.col("msg_offset") - F.col("prev_msg_offset") - 1).alias("missing"))
    )


def _window_end(trade_time: str = "trade_time") -> F.Column:
    return plus_seconds(floor_to(trade_time, WINDOW_SECONDS), WINDOW_SECONDS)


def with_arrival_marks(trades: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Attach the shared watermark each trade met on arrival, and whether it was late.

    ``mark`` = largest trade_time among rows that arrived strictly earlier
    (by broker_time), minus the delay. A trade is late when its 5-second
    window ends at or before its mark. Computed over distinct arrival times
    with bucketed prefix maxima, so no step orders the whole topic in one task.
    """
    rows = (trades.filter(F.col("trade_time").isNotNull())
            .withColumn("_arrival", F.unix_micros("broker_time")))
    points = rows.groupBy("_arrival").agg(F.max(F.unix_micros("trade_time")).alias("_latest"))
    marks = max_before(points, "_arrival", "_latest")
    delay = delay_seconds * 1_000_000
    joined = rows.join(marks, "_arrival", "left")
    mark = F.timestamp_micros(F.col("prior_max") - F.lit(delay))
    return (
        joined.withColumn("window_end", _window_end())
        .withColumn("mark", F.when(F.col("prior_max").isNotNull(), mark))
        .withColumn("late", F.coalesce(F.col("window_end") <= F.col("mark"), F.lit(False)))
        .drop("_arrival", "prior_max")
    )


def late_trade_audit(trades: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Every trade that arrived after the shared watermark had passed its window."""
    marked = with_arrival_marks(trades, delay_seconds)
    behind = F.greatest(millis_between("mark", "window_end"), F.lit(0))
    return marked.filter("late").select(
        "topic_partition", "msg_offset", "symbol", "trade_id", "trade_time", "broker_time",
        "window_end", "mark", behind.alias("behind_ms"))


def late_trades_by_symbol(trades: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Per symbol: trades, late trades, late share, worst lateness and worst delay."""
    marked = with_arrival_marks(trades, delay_seconds)
    behind = F.greatest(millis_between("mark", "window_end"), F.lit(0))
    return (
        marked.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if("late").alias("late_trades"),
            F.max(F.when(F.col("late"), behind)).alias("max_behind_ms"),
            F.max(millis_between("broker_time", "trade_time")).alias("max_delay_ms"),
        )
        .select("symbol", "trades", "late_trades",
                (F.col("late_trades") / F.col("trades")).alias("late_share"),
                "max_behind_ms", "max_delay_ms")
    )


def ingest_latency_quantiles(trades: DataFrame) -> DataFrame:
    """Per symbol: exact count and maximum, approximate p50/p90/p99 of fetch delay."""
    delay = (F.col("ingest_time") - F.unix_millis("trade_time")).alias("delay")
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        trades.filter(F.col("trade_time").isNotNull() & F.col("ingest_time").isNotNull())
        .select("symbol", delay)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trades"), q.alias("q"), F.max("delay").alias("max_ms"))
        .select("symbol", "trades", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                F.col("q")[2].alias("p99_ms"), "max_ms")
    )


def approx_distinct_trades(trades: DataFrame) -> DataFrame:
    """Per symbol and hour: exact messages and a sketch estimate of distinct trade ids."""
    return (
        trades.filter(F.col("trade_time").isNotNull())
        .withColumn("hour_start", floor_to("trade_time", 3_600))
        .groupBy("symbol", "hour_start")
        .agg(F.count(F.lit(1)).alias("messages"),
             F.approx_count_distinct("trade_id", DISTINCT_RSD).alias("_est"))
        .select("symbol", "hour_start", "messages",
                F.least(F.col("_est"), F.col("messages")).alias("distinct_trades"))
    )


def hourly_price_quantiles(trades: DataFrame) -> DataFrame:
    """Per symbol and hour: exact count and range, approximate p05/p50/p95 price."""
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        trades.filter(F.col("trade_time").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
        .withColumn("hour_start", floor_to("trade_time", 3_600))
        .groupBy("symbol", "hour_start")
        .agg(F.count(F.lit(1)).alias("trades"), F.min("price").alias("min_price"), q.alias("q"),
             F.max("price").alias("max_price"))
        .select("symbol", "hour_start", "trades", "min_price", F.col("q")[0].alias("p05"),
                F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"), "max_price")
    )


def taker_side_volume(trades: DataFrame) -> DataFrame:
    """Per symbol and minute: trades and volume by aggressor side."""
    buy = F.col("is_buyer_maker") == F.lit(False)
    sell = F.col("is_buyer_maker") == F.lit(True)

    def side_sum(cond, c):
        return F.coalesce(exact_sum(F.when(cond, F.col(c))), F.lit(0.0))

    return (
        trades.filter(F.col("trade_time").isNotNull())
        .withColumn("minute_start", floor_to("trade_time", 60))
        .groupBy("symbol", "minute_start")
        .agg(
            F.count_if(buy).alias("buy_trades"),
            F.count_if(sell).alias("sell_trades"),
            F.count_if(F.col("is_buyer_maker").isNull()).alias("unknown_trades"),
            side_sum(buy, "qty").alias("buy_qty"),
            side_sum(sell, "qty").alias("sell_qty"),
            side_sum(buy, "quote_qty").alias("buy_quote"),
            side_sum(sell, "quote_qty").alias("sell_quote"),
        )
    )


def realized_volatility(candles_df: DataFrame) -> DataFrame:
    """Per symbol and hour: log returns of consecutive candle closes and their volatility."""
    closes = (candles_df.filter(F.col("symbol").isNotNull() & (F.col("last_price") > 0))
              .select("symbol", F.unix_micros("window_start").alias("start_us"), "last_price"))
    seq = previous_in_order(closes, ["symbol"], "start_us", DAY_MICROS, carry=("last_price",))
    returns = (
        seq.filter(F.col("prev_start_us").isNotNull())
        .select("symbol",
                floor_to(F.timestamp_micros("start_us"), 3_600).alias("hour_start"),
                F.ln(F.col("last_price") / F.col("prev_last_price")).alias("r"))
    )
    return (
        returns.groupBy("symbol", "hour_start")
        .agg(F.count(F.lit(1)).alias("returns"),
             F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("realized_vol"),
             F.max(F.abs("r")).alias("max_abs_return"))
    )


def idle_periods(candles_df: DataFrame, min_empty_windows: int = 12) -> DataFrame:
    """Stretches of at least ``min_empty_windows`` empty windows between a symbol's candles."""
    starts = (candles_df.filter(F.col("symbol").isNotNull())
              .select("symbol", F.unix_micros("window_start").alias("start_us")).distinct())
    seq = previous_in_order(starts, ["symbol"], "start_us", DAY_MICROS)
    step = WINDOW_SECONDS * 1_000_000
    empty = ((F.col("start_us") - F.col("prev_start_us")) / F.lit(step)).cast("long") - 1
    return (
        seq.filter(F.col("prev_start_us").isNotNull())
        .withColumn("empty_windows", empty)
        .filter(F.col("empty_windows") >= min_empty_windows)
        .select("symbol",
                F.timestamp_micros(F.col("prev_start_us") + F.lit(step)).alias("idle_from"),
                F.timestamp_micros("start_us").alias("idle_to"),
                "empty_windows")
    )


def watermark_drops(decoded: DataFrame, batch_seconds: int = WINDOW_SECONDS,
                    delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Trades a candle stream drops as late when the topic arrives in broker-time batches.

    Batch k holds the messages of the k-th non-empty epoch-aligned interval of
    ``batch_seconds`` of broker time. W(k) is the largest trade_time of
    batches 0..k-1 minus the delay, and a trade of batch k is dropped when its
    window ends at or before W(k-1), the watermark of the batch before. This
    is the rule Spark applies to late rows of a windowed aggregation, stated
    over all batches at once; ``decoded`` holds every decoded message.
    """
    step = batch_seconds * 1_000_000
    batch = F.floor(F.unix_micros("broker_time") / F.lit(step)).cast("long")
    rows = decoded.withColumn("_batch", batch)
    trades = rows.filter(F.col("trade_id").isNotNull() & F.col("trade_time").isNotNull())
    batches = rows.groupBy("_batch").agg(
        F.max(F.when(F.col("trade_id").isNotNull(), F.unix_micros("trade_time"))).alias("_latest"))
    per_hour = 3_600 // batch_seconds
    prior = max_before(batches, "_batch", "_latest", fine=per_hour, coarse=per_hour * 24)
    prev = previous_in_order(batches.select("_batch"), [], "_batch", per_hour)
    thresholds = (prev.join(prior.select(F.col("_batch").alias("_pb"), "prior_max"),
                            prev["prev__batch"] == F.col("_pb"), "inner")
                  .filter(F.col("prior_max").isNotNull())
                  .select("_batch", F.timestamp_micros(F.col("prior_max") - F.lit(delay_seconds * 1_000_000))
                          .alias("watermark")))
    return (
        trades.join(thresholds, "_batch")
        .withColumn("window_end", _window_end())
        .filter(F.col("window_end") <= F.col("watermark"))
        .select("topic_partition", "msg_offset", "symbol", "trade_id", "trade_time", "window_end", "watermark")
    )
