"""Time column helpers. All bounds are epoch-aligned and all text is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store keys and store documents write times as ISO text without fraction.
KEY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DOC_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# The JSON Lines tail writes times with a space.
TAIL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DOC_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null when out of the timestamp range."""
    c = _col(c)
    in_range = c.between(F.lit(-62135596800000), F.lit(253402300799999))
    return F.when(in_range, F.timestamp_millis(c))


def epoch_ms(c: Column | str) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(_col(c))


def floor_to(c: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds the time."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / F.lit(step)).cast("long") * F.lit(step))


def plus_seconds(c: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(c)) + F.lit(seconds * 1_000_000))


def store_key(symbol: Column | str, window_start: Column | str) -> Column:
    """``SYMBOL|yyyy-MM-ddTHH:mm:ss`` with the window start in UTC.

    A null symbol is written as the text ``None``, as the stream's store writer
    always has, so such a candle still gets a key and fails the schema later.
    """
    sym = F.coalesce(_col(symbol), F.lit("None"))
    return F.concat(sym, F.lit("|"), F.date_format(_col(window_start), KEY_TIME_FORMAT))


def parse_doc_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` (UTC) into a timestamp; null otherwise."""
    text = _col(text)
    return F.when(text.rlike(DOC_TIME_PATTERN), F.try_to_timestamp(text, F.lit(DOC_TIME_FORMAT)))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated toward zero."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.when(micros >= 0, F.floor(micros / 1000)).otherwise(F.ceil(micros / 1000)).cast("long")
