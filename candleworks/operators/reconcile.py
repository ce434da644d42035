"""Compare the candle store with candles recomputed from the trades, key by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.numbers import exact_avg
from candleworks.functions.times import KEY_TIME_FORMAT, floor_to, store_key
from candleworks.schemas import CANDLE_FIELDS, PRICE_FIELDS

# Doubles agree when they differ by at most this share of the larger one.
TOLERANCE = 1e-9

_KEY = r"(?s)^(.*)\|([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})$"


def is_due(latest: Column, delay_seconds: int = 10) -> Column:
    """Whether a candle's window is final: the newest trade lies the watermark delay beyond its end."""
    return F.coalesce(F.unix_micros("window_end") <= F.unix_micros(latest) - delay_seconds * 1_000_000, F.lit(False))


def coverage(candles: DataFrame, writes: DataFrame, latest: Column) -> DataFrame:
    """Per symbol and hour: due windows with trades, stored documents, and how many of each lack the other.

    ``latest`` is the newest trade time. Symbol and hour come from the store key; keys that aren't a text, a bar and
    a real time are left out. What a document contains and how often it was written change nothing.
    """
    windows = candles.groupBy(store_key("symbol", "window_start").alias("doc_id")).agg(F.count_if(is_due(latest)).alias("due"))
    documents = writes.select("doc_id").distinct().withColumn("stored", F.lit(1))
    both = windows.join(documents, "doc_id", "full").select(
        F.regexp_extract("doc_id", _KEY, 1).alias("symbol"),
        F.try_to_timestamp(F.nullif(F.regexp_extract("doc_id", _KEY, 2), F.lit("")), F.lit(KEY_TIME_FORMAT)).alias("start"), "due", "stored")
    counts = both.filter(F.col("start").isNotNull()).groupBy("symbol", floor_to("start", 3_600).alias("hour_start")).agg(
        F.coalesce(F.sum("due"), F.lit(0)).alias("trade_windows"),
        F.count("stored").alias("documents"),
        F.coalesce(F.sum(F.when(F.col("stored").isNull(), F.col("due"))), F.lit(0)).alias("missing_documents"),
        F.count_if(F.col("due").isNull()).alias("documents_without_trades"))
    return counts.filter((F.col("trade_windows") > 0) | (F.col("documents") > 0))


def vwap_drift(candles: DataFrame, documents: DataFrame) -> DataFrame:
    """Per symbol and hour: how far stored VWAPs lie from recomputed ones, as a share of the latter.

    Only pairs with two finite VWAPs, the recomputed one above 0, are compared.
    """
    finite = lambda c: F.abs(c) < float("inf")
    stored = documents.select("doc_id", F.col("vwap").alias("stored")).filter(finite(F.col("stored")))
    fresh = candles.filter(finite(F.col("vwap")) & (F.col("vwap") > 0)).withColumn("doc_id", store_key("symbol", "window_start"))
    apart = F.abs(F.col("stored") - F.col("vwap")) / F.col("vwap")
    drift = F.when(apart < TOLERANCE, F.lit(0.0)).otherwise(apart).alias("drift")
    return (fresh.join(stored, "doc_id").select("symbol", floor_to("window_start", 3_600).alias("hour_start"), drift)
            .groupBy("symbol", "hour_start")
            .agg(F.count(F.lit(1)).alias("windows"), F.count_if(F.col("drift") > 0).alias("drifted"),
                 exact_avg("drift").alias("mean_drift"), F.max("drift").alias("max_drift")))


def _agrees(name: str) -> Column:
    fresh, stored = F.col(name), F.col(f"stored.{name}")
    if name not in PRICE_FIELDS:
        return fresh.eqNullSafe(stored)
    apart = F.abs(fresh - stored)
    close = (apart < float("inf")) & (apart <= TOLERANCE * F.greatest(F.abs(fresh), F.abs(stored)))
    return fresh.eqNullSafe(stored) | F.coalesce(close, F.lit(False))


def repairs(candles: DataFrame, documents: DataFrame) -> DataFrame:
    """The candles that the store lacks or has differently, with their key and the reason.

    A document differs when any candle field does, beyond the rounding of doubles. Documents without a
    candle give no row.
    """
    stored = documents.select("doc_id", F.struct(*CANDLE_FIELDS).alias("stored"))
    reason = (F.when(F.col("stored").isNull(), F.lit("missing"))
              .when(~F.array_min(F.array(*map(_agrees, CANDLE_FIELDS))), F.lit("differs")))
    return (candles.withColumn("doc_id", store_key("symbol", "window_start")).join(stored, "doc_id", "left")
            .withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("doc_id", "reason", *CANDLE_FIELDS))
