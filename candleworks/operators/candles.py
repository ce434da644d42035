"""Candles: event-time OHLC and VWAP per symbol and tumbling window.

The same operator serves batch and streaming input. With a watermark on
``trade_time`` and append output, a streaming query emits each window once,
when the watermark passes its end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.numbers import change_pct, exact_parts, exact_sum, exact_total, safe_ratio
from candleworks.functions.times import floor_to, store_key
from candleworks.schemas import CANDLE_FIELDS

WINDOW = "5 seconds"
WINDOW_SECONDS = 5
WATERMARK_DELAY = "10 seconds"
# Coarser bar lengths offered next to the 5-second candles.
BAR_SECONDS = (60, 3_600, 86_400)


def open_close(price: str = "price", order: str = "trade_id") -> list:
    """Open and close prices: the price at the lowest and highest ``order``.

    When copies of that trade disagree, a non-null price wins, so the result does not depend on which
    copy arrived first; the price is null only when every copy's is null.
    All parts are hash-aggregate friendly.
    """
    p, o = F.col(price), F.col(order)
    priced = F.when(p.isNotNull(), o)
    first = F.when(F.min(priced) == F.min(o), F.min_by(p, priced))
    last = F.when(F.max(priced) == F.max(o), F.max_by(p, priced))
    return [first.alias("first_price"), last.alias("last_price")]


def _candle_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("trade_count"),
        exact_sum("qty").alias("volume"),
        exact_sum("quote_qty").alias("quote_volume"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        *open_close(),
    ]


def _finish(agg: DataFrame, *leading: str) -> DataFrame:
    return agg.select(
        *leading, "symbol", "window_start", "window_end", "trade_count", "volume", "quote_volume",
        safe_ratio(F.col("quote_volume"), F.col("volume")).alias("vwap"),
        "high", "low", "first_price", "last_price",
    )


def _from_windows(agg: DataFrame) -> DataFrame:
    return agg.select(
        "symbol", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        *[safe_ratio(F.col("quote_volume"), F.col("volume")).alias(c) if c == "vwap" else c for c in CANDLE_FIELDS[3:]],
        *[c for c in agg.columns if c not in ("window", *CANDLE_FIELDS)])


def candles(trades: DataFrame, duration: str = WINDOW, also: tuple[Column, ...] = ()) -> DataFrame:
    """Fold trades into one candle per symbol and epoch-aligned window.

    ``trades`` needs symbol, trade_id, price, qty, quote_qty and a timestamp
    ``trade_time``. Rows without event time join no window; a null symbol is
    its own group. Sums are exact (order-independent) and VWAP is null when the
    volume is 0 or null. Works on streaming input once a watermark is set.
    ``also`` adds further aggregates of each window's trades.
    """
    timed = trades.filter(F.col("trade_time").isNotNull())
    return _from_windows(timed.groupBy(F.window("trade_time", duration).alias("window"), "symbol").agg(*_candle_aggregates(), *also))


def candles_once(trades: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Candles in which rows of one window with the same symbol and trade id count as one trade.

    Of such copies the first to reach the topic counts, by broker time, partition and offset. The copies
    are folded per window and trade before the candle is, so that a stream remembers a trade until its window
    closes, and a row is late only when its window has closed.
    """
    first = F.min(F.struct("broker_time", "topic_partition", "msg_offset", "price", "qty", "quote_qty")).alias("first")
    distinct = (trades.filter(F.col("trade_time").isNotNull())
                .groupBy(F.window("trade_time", duration).alias("window"), "symbol", "trade_id").agg(first))
    return _from_windows(distinct.select("window", "symbol", "trade_id", "first.price", "first.qty", "first.quote_qty")
                         .groupBy("window", "symbol").agg(*_candle_aggregates()))


# A candle in parts that merge exactly into longer ones: the fixed-point and double parts of its sums, its lowest and
# highest trade id, and among trades with a price the lowest and highest id with their prices.
_MERGED = {
    "trade_count": F.sum, "volume_fixed": F.sum, "volume_rest": F.sum, "quote_fixed": F.sum, "quote_rest": F.sum,
    "high": F.max, "low": F.min, "first_id": F.min, "last_id": F.max, "first_priced_id": F.min, "last_priced_id": F.max,
    "first_priced": lambda c: F.min_by(c, "first_priced_id"), "last_priced": lambda c: F.max_by(c, "last_priced_id"),
}


def candle_parts(trades: DataFrame, seconds: int) -> DataFrame:
    """Mergeable candles per symbol and window of ``seconds``, from one pass over the trades."""
    volume, quote = exact_parts("qty"), exact_parts("quote_qty")
    priced = F.when(F.col("price").isNotNull(), F.col("trade_id"))
    return (
        trades.filter(F.col("trade_time").isNotNull())
        .groupBy("symbol", floor_to("trade_time", seconds).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trade_count"),
             F.sum(volume[0]).alias("volume_fixed"), F.sum(volume[1]).alias("volume_rest"),
             F.sum(quote[0]).alias("quote_fixed"), F.sum(quote[1]).alias("quote_rest"),
             F.max("price").alias("high"), F.min("price").alias("low"),
             F.min("trade_id").alias("first_id"), F.max("trade_id").alias("last_id"),
             F.min(priced).alias("first_priced_id"), F.max(priced).alias("last_priced_id"),
             F.min_by("price", priced).alias("first_priced"), F.max_by("price", priced).alias("last_priced"))
    )


def merge_parts(parts: DataFrame, *keys: str) -> DataFrame:
    """Merge mergeable candles that agree in ``keys`` and finish them; ``keys`` name the window and the symbol."""
    merged = parts.groupBy(*keys).agg(*[merge(name).alias(name) for name, merge in _MERGED.items()])
    return merged.select(
        *keys, "trade_count",
        exact_total(F.col("volume_fixed"), F.col("volume_rest")).alias("volume"),
        exact_total(F.col("quote_fixed"), F.col("quote_rest")).alias("quote_volume"), "high", "low",
        F.when(F.col("first_priced_id") == F.col("first_id"), F.col("first_priced")).alias("first_price"),
        F.when(F.col("last_priced_id") == F.col("last_id"), F.col("last_priced")).alias("last_price"))


def candles_by_duration(trades: DataFrame, seconds: tuple[int, ...] = BAR_SECONDS) -> DataFrame:
    """Candles at several window lengths from one scan of the trades.

    The trades are folded once, into the longest windows that fit all lengths; only these few rows are
    repeated for each length and merged.
    """
    parts = candle_parts(trades, math.gcd(*seconds)).withColumnRenamed("window_start", "part_start")
    lengths = F.explode(F.array(*[F.lit(s).cast("long") for s in seconds])).alias("window_seconds")
    step = F.col("window_seconds") * F.lit(1_000_000)
    start = F.timestamp_micros(F.floor(F.unix_micros("part_start") / step).cast("long") * step)
    bars = merge_parts(parts.select("*", lengths).withColumn("window_start", start), "window_seconds", "symbol", "window_start")
    return _finish(bars.withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + step))
                   .withColumn("window_seconds", F.col("window_seconds").cast("int")), "window_seconds")


def with_price_change(candles_df: DataFrame) -> DataFrame:
    """Add ``price_change_pct``: open-to-close change in percent, 4 places."""
    return candles_df.withColumn("price_change_pct", change_pct("first_price", "last_price"))


def store_keys(candles_df: DataFrame) -> DataFrame:
    """Each candle's store key ``SYMBOL|yyyy-MM-ddTHH:mm:ss`` (UTC window start)."""
    return candles_df.select("symbol", "window_start",
                             store_key("symbol", "window_start").alias("doc_id"))


def rollup(candles_df: DataFrame, seconds: int = 60) -> DataFrame:
    """Roll candles up into coarser candles without going back to trades.

    Open is the open of the earliest candle, close the close of the latest;
    sums are exact; VWAP is recomputed from the rolled sums.
    """
    agg = (
        candles_df.withColumn("minute_start", floor_to("window_start", seconds))
        .groupBy("symbol", "minute_start")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.sum("trade_count").alias("trade_count"),
            exact_sum("volume").alias("volume"),
            exact_sum("quote_volume").alias("quote_volume"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.min_by("first_price", "window_start").alias("first_price"),
            F.max_by("last_price", "window_start").alias("last_price"),
        )
    )
    return agg.select(
        "symbol", "minute_start", "windows", "trade_count", "volume", "quote_volume",
        safe_ratio(F.col("quote_volume"), F.col("volume")).alias("vwap"),
        "high", "low", "first_price", "last_price",
    )


__all__ = ["candles", "candles_once", "candle_parts", "merge_parts", "candles_by_duration", "with_price_change", "store_keys", "rollup", "open_close",
           "WINDOW", "WINDOW_SECONDS", "WATERMARK_DELAY", "BAR_SECONDS"]
