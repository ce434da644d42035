"""How prices move: together across symbols, and after a trade.

Both operators take trades without resends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.times import floor_to
from candleworks.operators.sequences import HOUR_MICROS

MIN_COMMON_MINUTES = 30
MARKOUT_SECONDS = 60
NO_MOVE = 1e-12


def _real_price(price: Column) -> Column:
    """Above 0 and finite; NaN sorts above infinity."""
    return (price > 0) & (price < float("inf"))


def minute_returns(trades: DataFrame) -> DataFrame:
    """Log return of each symbol's closing price from one minute to the next.

    There is none where either minute has no trade, or a close that is null, not finite or not above 0.
    """
    closes = (trades.filter(F.col("symbol").isNotNull() & F.col("trade_time").isNotNull())
              .groupBy("symbol", F.unix_seconds(floor_to("trade_time", 60)).alias("minute"))
              .agg(F.max_by("price", "trade_id").alias("close")))
    order = Window.partitionBy("symbol").orderBy("minute")  # one row per minute, however many trades it has
    before = F.lag(F.struct("minute", "close")).over(order)
    return (closes.withColumn("before", before)
            .filter((F.col("before.minute") == F.col("minute") - 60) & _real_price(F.col("close")) & _real_price(F.col("before.close")))
            .select("symbol", "minute", F.ln(F.col("close") / F.col("before.close")).alias("gain")))


def return_correlations(trades: DataFrame, min_minutes: int = MIN_COMMON_MINUTES) -> DataFrame:
    """Pearson correlation of the minute returns of every two symbols with enough common minutes.

    Null when a symbol's returns in these minutes are all equal. Symbols meet minute by minute, so the work
    follows the number of symbols and minutes and not that of trades, and no symbol's rows gather in one task.
    """
    returns = minute_returns(trades)
    left = returns.select("minute", F.col("symbol").alias("symbol_a"), F.col("gain").alias("a"))
    right = returns.select("minute", F.col("symbol").alias("symbol_b"), F.col("gain").alias("b"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return (left.join(right, "minute").filter("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
            .agg(F.count(F.lit(1)).alias("minutes"), F.when(varied, F.corr("a", "b")).alias("correlation"))
            .filter(F.col("minutes") >= min_minutes))


def trade_markouts(trades: DataFrame, seconds: int = MARKOUT_SECONDS) -> DataFrame:
    """Relative price move in the ``seconds`` after a trade, per symbol, hour and taker side; gains of the taker are positive.

    The later price is that of the symbol's latest trade by then, which may be the trade itself. Trades too close to
    the symbol's last one are not measured. Each hour of a symbol is ordered on its own, together with the
    first trades of the next hour.
    """
    reach = seconds * 1_000_000
    usable = trades.filter(F.col("symbol").isNotNull() & F.col("trade_time").isNotNull() & F.col("is_buyer_maker").isNotNull()
                           & _real_price(F.col("price"))).withColumn("at", F.unix_micros("trade_time"))
    hour = F.floor(F.col("at") / HOUR_MICROS)
    hours = F.array_compact(F.array(hour, F.when(F.col("at") - hour * HOUR_MICROS <= reach, hour - 1)))
    upto = Window.partitionBy("symbol", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, reach)
    later = F.max_by("price", F.struct("at", "trade_id")).over(upto)
    ends = usable.groupBy("symbol").agg(F.max("at").alias("end"))
    placed = usable.select("symbol", "trade_id", "price", "is_buyer_maker", "at", F.explode(hours).alias("hour"))
    moved = (placed.withColumn("later", later).filter(F.floor(F.col("at") / HOUR_MICROS) == F.col("hour"))
             .join(ends, "symbol").filter(F.col("at") + reach <= F.col("end")))
    side = F.when(F.col("is_buyer_maker"), "sell").otherwise("buy")
    move = (F.col("later") - F.col("price")) / F.col("price") * F.when(F.col("is_buyer_maker"), -1).otherwise(1)
    mean = F.avg("move")
    return (moved.select("symbol", F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("hour_start"), side.alias("taker_side"), move.alias("move"))
            .groupBy("symbol", "hour_start", "taker_side")
            .agg(F.count(F.lit(1)).alias("trades"), F.count_if(F.col("move") > 0).alias("gains"),
                 F.when(F.abs(mean) < NO_MOVE, 0.0).otherwise(mean).alias("mean_move")))
