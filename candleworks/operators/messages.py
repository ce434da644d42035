"""Trade topic messages: decode, filter, encode and audit message defects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.json import json_object
from candleworks.functions.times import from_epoch_ms
from candleworks.schemas import DECODED_FIELDS, TRADE_FIELDS, TRADE_MESSAGE


def kafka_envelope(raw: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the envelope used here."""
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        "topic", "key", "value",
    )


def _parsed(messages: DataFrame, *carry: str) -> DataFrame:
    """Carried columns plus the eight parsed fields, parsing each value once.

    The parsed struct is unpacked through a one-row generator. A filter on a
    parsed field (such as dropping null trade ids) then stays above the parse
    instead of being pushed below it with a second copy of ``from_json``.
    """
    d = F.from_json(F.col("value").cast("string"), TRADE_MESSAGE)
    return messages.select(*carry, F.inline(F.array(d)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message bytes against the fixed eight-field trade schema.

    The value is read as UTF-8 and parsed as one JSON object. Text that is not
    an object gives null in all eight fields; otherwise each field is parsed on
    its own and a wrong JSON type nulls that field alone. ``trade_time`` becomes
    a timestamp from epoch milliseconds. Envelope columns are carried.
    """
    return _parsed(messages, "topic_partition", "msg_offset", "broker_time").select(
        "topic_partition", "msg_offset", "broker_time", "symbol", "trade_id", "price", "qty", "quote_qty",
        from_epoch_ms(F.col("trade_time")).alias("trade_time"), "is_buyer_maker", "ingest_time",
    )


def decode_values(messages: DataFrame, *carry: str) -> DataFrame:
    """The eight trade fields of each message value, as published (epoch-ms times), and any carried columns."""
    return _parsed(messages, *carry).select(*TRADE_FIELDS, *carry)


def drop_malformed(decoded: DataFrame) -> DataFrame:
    """Keep the decoded messages whose trade_id is not null, and no others."""
    return decoded.filter(F.col("trade_id").isNotNull())


def trades(messages: DataFrame) -> DataFrame:
    """Decoded, well-formed trades of the topic: decode then drop malformed."""
    return drop_malformed(decode_messages(messages))


def parse_symbol_list(text: str) -> list[str]:
    """Split a comma-separated symbol list: trim, upper-case, drop blanks, dedupe."""
    seen: list[str] = []
    for item in text.split(","):
        sym = item.strip().upper()
        if sym and sym not in seen:
            seen.append(sym)
    return seen


def select_symbols(decoded: DataFrame, symbols: str | list[str]) -> DataFrame:
    """Keep rows whose symbol equals one configured symbol exactly.

    The list is normalized, the trade side is not: a lower-case symbol in a
    message is not selected, and a null symbol never is.
    """
    wanted = parse_symbol_list(symbols) if isinstance(symbols, str) else parse_symbol_list(",".join(symbols))
    return decoded.filter(F.col("symbol").isin(wanted))


def encode_messages(trades_df: DataFrame) -> DataFrame:
    """Encode normalized trades as topic messages keyed by symbol.

    ``key`` is the symbol as UTF-8 bytes; ``value`` the UTF-8 JSON object of
    the eight trade fields, with explicit nulls and NaN as the bare token, so
    that decoding it returns the same eight values.
    """
    kinds = {"symbol": "string", "trade_id": "long", "price": "double", "qty": "double",
             "quote_qty": "double", "trade_time": "long", "is_buyer_maker": "boolean",
             "ingest_time": "long"}
    body = json_object([(name, F.col(name), kinds[name]) for name in TRADE_FIELDS])
    return trades_df.select(
        "symbol", "trade_id",
        F.encode(F.col("symbol"), "UTF-8").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
    )


def key_symbol_mismatches(messages: DataFrame) -> DataFrame:
    """Messages whose key text and decoded symbol differ (null-safe, exact)."""
    keyed = messages.withColumn("key_text", F.col("key").cast("string"))
    return (
        _parsed(keyed, "topic_partition", "msg_offset", "key_text")
        .select("topic_partition", "msg_offset", "key_text", "symbol", "trade_id")
        .filter(~F.col("key_text").eqNullSafe(F.col("symbol")))
    )


MALFORMED_REASONS = [
    "messages", "not_object", "no_trade_id", "null_symbol", "null_price", "null_qty",
    "null_quote_qty", "null_trade_time", "lower_case_symbol", "zero_qty", "unknown_field",
]


def malformed_message_counts(messages: DataFrame) -> DataFrame:
    """Count messages per defect in one scan; a message counts under every reason that applies."""
    text = F.col("value").cast("string")
    parsed = messages.select(
        F.from_json(text, "map<string,string>").alias("fields"),
        F.from_json(text, TRADE_MESSAGE).alias("d"),
    )
    is_object = F.col("fields").isNotNull()
    has_id = F.col("d.trade_id").isNotNull()
    known = F.array(*[F.lit(n) for n in TRADE_FIELDS])
    unknown = F.size(F.array_except(F.map_keys("fields"), known)) > 0
    sym = F.col("d.symbol")
    flags = {
        "messages": F.lit(True),
        "not_object": ~is_object,
        "no_trade_id": is_object & ~has_id,
        "null_symbol": has_id & sym.isNull(),
        "null_price": has_id & F.col("d.price").isNull(),
        "null_qty": has_id & F.col("d.qty").isNull(),
        "null_quote_qty": has_id & F.col("d.quote_qty").isNull(),
        "null_trade_time": has_id & from_epoch_ms(F.col("d.trade_time")).isNull(),
        "lower_case_symbol": has_id & (sym != F.upper(sym)),
        "zero_qty": has_id & (F.col("d.qty") == 0),
        "unknown_field": is_object & unknown,
    }
    counts = parsed.agg(*[F.count_if(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in MALFORMED_REASONS)
    return counts.selectExpr(f"stack({len(MALFORMED_REASONS)}, {stack}) as (reason, messages)")


__all__ = [
    "kafka_envelope", "decode_messages", "drop_malformed", "trades", "parse_symbol_list",
    "select_symbols", "encode_messages", "key_symbol_mismatches", "malformed_message_counts",
    "MALFORMED_REASONS", "DECODED_FIELDS",
]
