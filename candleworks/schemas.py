"""Schemas of the trade domain: raw records, trade messages, candles, store rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a trade message, as the producer publishes them.
TRADE_MESSAGE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("quote_qty", T.DoubleType()),
    T.StructField("trade_time", T.LongType()),
    T.StructField("is_buyer_maker", T.BooleanType()),
    T.StructField("ingest_time", T.LongType()),
])
TRADE_FIELDS = [f.name for f in TRADE_MESSAGE.fields]

# One raw aggregate-trade record of a REST page. Only the used keys are
# declared: declaring both "m" and "M" would make field access ambiguous.
RAW_RECORD = T.StructType([
    T.StructField("a", T.LongType()),
    T.StructField("p", T.StringType()),
    T.StructField("q", T.StringType()),
    T.StructField("T", T.LongType()),
    T.StructField("m", T.BooleanType()),
])

# Columns carried from the topic envelope next to the decoded fields.
ENVELOPE_FIELDS = ["topic_partition", "msg_offset", "broker_time"]

DECODED_FIELDS = ENVELOPE_FIELDS + [
    "symbol", "trade_id", "price", "qty", "quote_qty", "trade_time",
    "is_buyer_maker", "ingest_time",
]

# The candle schema: eleven fields, all required in the structured table.
CANDLE = T.StructType([
    T.StructField("symbol", T.StringType(), nullable=False),
    T.StructField("window_start", T.TimestampType(), nullable=False),
    T.StructField("window_end", T.TimestampType(), nullable=False),
    T.StructField("trade_count", T.LongType(), nullable=False),
    T.StructField("volume", T.DoubleType(), nullable=False),
    T.StructField("quote_volume", T.DoubleType(), nullable=False),
    T.StructField("vwap", T.DoubleType(), nullable=False),
    T.StructField("high", T.DoubleType(), nullable=False),
    T.StructField("low", T.DoubleType(), nullable=False),
    T.StructField("first_price", T.DoubleType(), nullable=False),
    T.StructField("last_price", T.DoubleType(), nullable=False),
])
CANDLE_FIELDS = [f.name for f in CANDLE.fields]

# Candle fields by the JSON kind the store documents must carry.
TIME_FIELDS = ["window_start", "window_end"]
PRICE_FIELDS = ["volume", "quote_volume", "vwap", "high", "low", "first_price", "last_price"]

STRUCTURED_FIELDS = CANDLE_FIELDS + ["price_change_pct"]
STRUCTURED = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in CANDLE.fields]
    + [T.StructField("price_change_pct", T.DoubleType(), True)]
)

CURSOR_FIELDS = ["symbol", "last_trade_id"]
