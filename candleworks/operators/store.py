"""The candle store as an append-only write log, folded into current documents.

Every write appends ``(doc_id, batch_id, written_at, doc)``. A document's
current state takes, field by field, the value of the newest write that set
that field, so a replayed batch overwrites and never duplicates, and a write
that omits a field leaves it alone, as a field-wise ``$set`` upsert does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.json import (
    ABSENT, comparable_value, doc_variants, field_state, json_object, lenient_value)
from candleworks.functions.times import DOC_TIME_FORMAT, KEY_TIME_FORMAT, millis_between, floor_to, store_key
from candleworks.schemas import CANDLE_FIELDS

TAIL_LINES = 10_000


def parse_writes(writes: DataFrame) -> DataFrame:
    """Each write with one ``struct(kind, text, num, int)`` column per candle field."""
    return (
        writes.select("doc_id", "batch_id", "written_at", "doc", doc_variants("doc").alias("_v"))
        .select("doc_id", "batch_id", "written_at", "doc",
                *[field_state(F.col(f"_v.`{f}`")).alias(f) for f in CANDLE_FIELDS])
    )


def write_values(parsed: DataFrame) -> DataFrame:
    """Each write's own eleven fields read leniently, without merging."""
    return parsed.select("doc_id", "batch_id", "written_at",
                         *[lenient_value(f, F.col(f)) for f in CANDLE_FIELDS])


def current_states(writes: DataFrame) -> DataFrame:
    """Fold the write log: per doc_id, each field's state from its newest setting write.

    A write is newer by ``written_at``, then ``batch_id``. A field present
    with null counts and sets null; a field never written stays absent.
    """
    parsed = parse_writes(writes)
    version = F.struct("written_at", "batch_id")
    return parsed.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("written_at").alias("last_written_at"),
        *[F.max_by(F.col(f), F.when(F.col(f)["kind"] != ABSENT, version)).alias(f) for f in CANDLE_FIELDS],
    )


def current_documents(states: DataFrame) -> DataFrame:
    """Current documents with the eleven fields read leniently."""
    return states.select("doc_id", "versions", "last_written_at",
                         *[lenient_value(f, F.col(f)) for f in CANDLE_FIELDS])


def candle_history(writes: DataFrame) -> DataFrame:
    """Every state that a document has had, and from when until when it held.

    States are taken after all writes of one instant, folded field by field as in ``current_states``. A write that
    changes nothing adds no row, and a state that returns later gives a new one. ``valid_to`` is null for the current state.
    """
    instants = parse_writes(writes).groupBy("doc_id", "written_at").agg(
        *[F.max_by(F.col(f), F.when(F.col(f)["kind"] != ABSENT, F.col("batch_id"))).alias(f) for f in CANDLE_FIELDS])
    order = Window.partitionBy("doc_id").orderBy("written_at")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    folded = instants.select("doc_id", "written_at", *[F.last(f, ignorenulls=True).over(upto).alias(f) for f in CANDLE_FIELDS])
    states = folded.select("doc_id", "written_at", F.struct(*[lenient_value(f, F.col(f)) for f in CANDLE_FIELDS]).alias("state"))
    new = states.withColumn("before", F.lag("state").over(order)).filter(~F.col("state").eqNullSafe(F.col("before")))
    return new.select("doc_id", F.col("written_at").alias("valid_from"), F.lead("written_at").over(order).alias("valid_to"), "state.*")


def replay_report(writes: DataFrame) -> DataFrame:
    """Keys written more than once: how often, in how many batches, and what changed."""
    parsed = parse_writes(writes)
    changed = sum(
        (F.min(comparable_value(F.col(f))) != F.max(comparable_value(F.col(f)))).cast("int")
        for f in CANDLE_FIELDS
    )
    return (
        parsed.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
            (F.min("doc") == F.max("doc")).alias("identical"),
            changed.alias("changed_fields"),
        )
        .filter(F.col("writes") > 1)
        .withColumn("changed_fields", F.col("changed_fields").cast("int"))
    )


def doc_id_mismatches(writes: DataFrame) -> DataFrame:
    """Writes whose key is not ``symbol|window_start`` of their own document."""
    values = write_values(parse_writes(writes))
    expected = F.concat(F.col("symbol"), F.lit("|"), F.date_format("window_start", KEY_TIME_FORMAT))
    return (
        values.withColumn("expected", expected)
        .filter(F.col("expected").isNull() | (F.col("doc_id") != F.col("expected")))
        .select("doc_id", "batch_id", "written_at", "expected")
    )


def _cut_off(writes: DataFrame, n: int) -> int | None:
    """The latest second with at least ``n`` writes from its start on, in epoch seconds; null when there are fewer.

    Found from counts, first per hour and then per second of one hour.
    """
    at, since, left = F.unix_seconds("written_at"), None, n
    for width in (3_600, 1):
        part = writes if since is None else writes.filter(at.between(since, since + 3_599))
        counts = part.groupBy((F.floor(at / width) * width).alias("start")).agg(F.count(F.lit(1)).alias("n"))
        for row in counts.orderBy(F.desc("start")).toLocalIterator():
            if row.n >= left:
                since = int(row.start)
                break
            left -= row.n
        else:
            return None
    return since


def latest_candles(writes: DataFrame, n: int = TAIL_LINES) -> DataFrame:
    """The ``n`` most recent writes, replays included, ranked newest first.

    Counts of writes by time give a cut-off that goes to the scan, so only about ``n`` documents are read, parsed and sorted.
    """
    since = _cut_off(writes, n)
    recent = writes if since is None else writes.filter(F.col("written_at") >= F.timestamp_seconds(F.lit(since)))
    values = write_values(parse_writes(recent))
    order = [F.col("written_at").desc(), F.col("batch_id").desc(),
             F.col("window_start").desc_nulls_last(), F.col("symbol").asc_nulls_last()]
    top = values.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "doc_id", "batch_id", "written_at")


def emit_latency_by_hour(writes: DataFrame) -> DataFrame:
    """Per UTC hour of writing: how long after a window closed its candle was stored."""
    values = write_values(parse_writes(writes)).filter(F.col("window_end").isNotNull())
    delay = millis_between("written_at", "window_end").alias("delay")
    return (
        values.select(floor_to("written_at", 3_600).alias("hour_start"), delay)
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("writes"), F.min("delay").alias("min_delay_ms"),
             F.max("delay").alias("max_delay_ms"), F.avg("delay").alias("avg_delay_ms"))
    )


def candle_documents(candles_df: DataFrame) -> DataFrame:
    """Candles as store documents: key and the JSON object of all eleven fields.

    Times are written ``yyyy-MM-ddTHH:mm:ssZ``; null fields are written as
    null so that an upsert sets every field.
    """
    doc = json_object(
        [("window_start", F.date_format("window_start", DOC_TIME_FORMAT), "string"),
         ("window_end", F.date_format("window_end", DOC_TIME_FORMAT), "string"),
         ("symbol", F.col("symbol"), "string"),
         ("trade_count", F.col("trade_count"), "long")]
        + [(c, F.col(c), "double") for c in CANDLE_FIELDS[4:]]
    )
    return candles_df.select(store_key("symbol", "window_start").alias("doc_id"), doc.alias("doc"))


__all__ = ["parse_writes", "write_values", "current_states", "current_documents", "candle_history", "replay_report",
           "doc_id_mismatches", "latest_candles", "emit_latency_by_hour", "candle_documents", "TAIL_LINES"]
