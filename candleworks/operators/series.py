"""Regular and smoothed price series from candles.

An hour of one symbol has at most 720 candles, so work that needs an order is done per symbol and hour,
and what crosses the border of an hour travels in a row of its own. A symbol with most of the trades is
spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.numbers import exact_sum, safe_ratio
from candleworks.functions.times import floor_to
from candleworks.operators.candles import WINDOW_SECONDS

HOUR = 3_600
PRICES = ("high", "low", "first_price", "last_price")


def regular_candles(candles: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every window of each hour in which a symbol traded; idle ones carry the last price.

    Idle windows have ``traded`` false, count and volumes 0, and as all four prices the close of the symbol's
    latest earlier candle that has one, from any earlier hour; null when there is none. Candles without a symbol are left out.
    Each candle also makes the idle windows up to the next one, so there is no grid to join.
    """
    slots = HOUR // seconds
    own = candles.filter(F.col("symbol").isNotNull()).withColumn("_hour", floor_to("window_start", HOUR)).withColumn(
        "_slot", ((F.unix_micros("window_start") - F.unix_micros("_hour")) / (seconds * 1_000_000)).cast("int"))
    closes = own.groupBy("symbol", "_hour").agg(F.max_by("last_price", F.when(F.col("last_price").isNotNull(), F.col("_slot"))).alias("_close"))
    earlier = Window.partitionBy("symbol").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = closes.select("symbol", "_hour", F.last("_close", ignorenulls=True).over(earlier).alias("_before"))
    order = Window.partitionBy("symbol", "_hour").orderBy("_slot")
    spans = own.join(carried, ["symbol", "_hour"]).select(
        "*",
        F.coalesce(F.last("last_price", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)), "_before").alias("_after"),
        F.when(F.lag("_slot").over(order).isNull(), 0).otherwise(F.col("_slot")).alias("_from"),
        (F.lead("_slot", 1, slots).over(order) - 1).alias("_to"))
    rows = spans.select("*", F.explode(F.sequence("_from", "_to")).alias("_at"))
    traded = F.col("_at") == F.col("_slot")
    idle_price = F.when(F.col("_at") < F.col("_slot"), F.col("_before")).otherwise(F.col("_after"))
    start = F.unix_micros("_hour") + F.col("_at").cast("long") * (seconds * 1_000_000)
    return rows.select(
        "symbol", F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + seconds * 1_000_000).alias("window_end"),
        *[F.when(traded, F.col(c)).otherwise(F.lit(0).cast(kind)).alias(c)
          for c, kind in (("trade_count", "long"), ("volume", "double"), ("quote_volume", "double"))],
        *[F.when(traded, F.col(c)).otherwise(idle_price).alias(c) for c in PRICES],
        traded.alias("traded"))


def moving_vwap(candles: DataFrame, span: int = 60, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Each candle with the VWAP of the ``span`` seconds that end with it.

    Idle windows add nothing and give no row; candles without a symbol are left out. The last candles of an
    hour are also given to the next one, where they count for others but give no row.
    """
    reach = span - seconds
    hour = floor_to("window_start", HOUR)
    at = F.unix_seconds("window_start")
    next_hour = F.when(at - F.unix_seconds(hour) >= HOUR - reach, F.struct((F.unix_seconds(hour) + HOUR).alias("hour"), F.lit(False).alias("own")))
    places = F.array_compact(F.array(F.struct(F.unix_seconds(hour).alias("hour"), F.lit(True).alias("own")), next_hour))
    rows = candles.filter(F.col("symbol").isNotNull()).select(
        "symbol", "window_start", "window_end", "last_price", "volume", "quote_volume", at.alias("at"), F.explode(places).alias("place"))
    last = Window.partitionBy("symbol", "place.hour").orderBy("at").rangeBetween(-reach, 0)
    volume = exact_sum("volume", last)
    return (rows.select("symbol", "window_start", "window_end", "last_price", F.count(F.lit(1)).over(last).alias("windows"),
                        volume.alias("minute_volume"), exact_sum("quote_volume", last).alias("quote"), "place.own")
            .filter("own")
            .select("symbol", "window_start", "window_end", "last_price", "windows", "minute_volume",
                    safe_ratio(F.col("quote"), F.col("minute_volume")).alias("minute_vwap")))
