"""The candle stream: topic -> decoded trades -> watermarked 5-second candles -> sinks.

One query reads the topic (Kafka, or Parquet files landed from it), decodes
and drops malformed messages, and folds trades into candles under a 10-second
event-time watermark shared by all symbols. A window is emitted once, in
append mode, when the watermark passes its end. Each micro-batch goes to both
sinks from one aggregation: the store write log first, then the JSON Lines
tail. Offsets, the watermark and open windows live in the checkpoint, so a
restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from candleworks.operators import candles as C
from candleworks.operators import messages as M
from candleworks.operators import store as S
from candleworks.sinks import files

QUERY_NAME = "trade-candles"
TRIGGER = "5 seconds"
# Spark reports a query's end right after its last progress; longer silence means the report is lost.
REPORT_SECONDS = 60

# A write of a candle document in the store's log.
STORE_LOG = "doc_id string, batch_id long, written_at timestamp, doc string"


def topic_stream(spark: SparkSession, path: str | None = None, servers: str | None = None,
                 topic: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The trade topic as a stream of envelope rows with ``key`` and ``value``.

    With ``servers`` and ``topic`` it subscribes to Kafka from the earliest
    offset when there is no checkpoint, and skips offsets the broker has lost.
    Otherwise it streams Parquet files of landed messages from ``path``.
    """
    if servers and topic:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic)
               .option("startingOffsets", "earliest")
               .option("failOnDataLoss", "false")
               .load())
        return M.kafka_envelope(raw)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _as_folder(spark, path)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _as_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file source streams folders: a single landed file becomes its folder plus a name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return hpath.getParent().toString(), hpath.getName()


def candle_stream(messages: DataFrame, window: str = C.WINDOW, delay: str = C.WATERMARK_DELAY) -> DataFrame:
    """Final candles of a message stream under a shared event-time watermark."""
    trades = M.trades(messages).withWatermark("trade_time", delay)
    return C.candles(trades, window)


def once_stream(messages: DataFrame, window: str = C.WINDOW, delay: str = C.WATERMARK_DELAY) -> DataFrame:
    """Final candles of a message stream in which each trade counts once, however often it was sent.

    State holds the trades of open windows only. Lateness follows the window, as in :func:`candle_stream`, so a late
    trade whose window is still open is neither lost nor taken for new when it comes again.
    """
    return C.candles_once(M.trades(messages).withWatermark("trade_time", delay), window)


@dataclass
class CandleSinks:
    """``foreachBatch`` writer: upsert into the store log, then append to the tail.

    The batch is persisted once and written twice; an empty batch writes
    nothing. A replayed batch appends the same documents again with a later
    version, which the store fold overwrites, so the store stays idempotent.
    """

    store_path: str
    tail_path: str
    written: dict[int, int] = field(default_factory=dict)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            n = batch.count()
            self.written[batch_id] = n
            if n == 0:
                return
            docs = S.candle_documents(batch).select(
                "doc_id", F.lit(batch_id).cast("long").alias("batch_id"),
                F.current_timestamp().alias("written_at"), "doc")
            files.append_table(docs, self.store_path)
            files.append_jsonl(batch, self.tail_path)
        finally:
            batch.unpersist()


def start(candles: DataFrame, sinks: CandleSinks, checkpoint: str, available_now: bool = False,
          trigger: str = TRIGGER, name: str = QUERY_NAME):
    """Start the candle query: append mode, both sinks, checkpointed, named."""
    writer = (candles.writeStream.queryName(name).outputMode("append")
              .foreachBatch(sinks).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


class ProgressLog(StreamingQueryListener):
    """Keeps the progress of every micro-batch; a query itself remembers only its latest ones."""

    def __init__(self) -> None:
        self.updates: dict[str, list] = {}
        self.ended: set[str] = set()
        self.changed = Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.updates.setdefault(str(event.progress.runId), []).append(event.progress)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.ended.add(str(event.runId))
            self.changed.notify_all()

    def of(self, query) -> list:
        """All progress of a query that has stopped, once its end is reported too."""
        run = str(query.runId)
        with self.changed:
            if not self.changed.wait_for(lambda: run in self.ended, REPORT_SECONDS):
                raise TimeoutError(f"the end of stream {run} was not reported")
        return self.updates.get(run, [])


def run_available(spark: SparkSession, source: str, base: str, checkpoint: str | None = None,
                  sinks: CandleSinks | None = None, max_files_per_trigger: int | None = None,
                  fold: Callable[[DataFrame], DataFrame] = candle_stream):
    """Process everything available at ``source`` and stop; returns (progress of every batch, sinks).

    ``fold`` turns the messages into final candles.

    The store exists afterwards even if no window has closed.
    """
    sinks = sinks or CandleSinks(f"{base}/store", f"{base}/tail")
    files.append_table(spark.createDataFrame([], STORE_LOG), sinks.store_path)
    log = ProgressLog()
    spark.streams.addListener(log)
    try:
        query = start(fold(topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger)), sinks,
                      checkpoint or f"{base}/checkpoint", available_now=True)
        query.awaitTermination()
        return log.of(query), sinks
    finally:
        spark.streams.removeListener(log)


def progress_rows(progress: list, sinks: CandleSinks) -> list[tuple[int, int, int, int]]:
    """Per micro-batch: batch id, rows read, rows dropped as late, windows written."""
    rows = []
    for p in progress:
        bid = int(p["batchId"])
        ops = p.get("stateOperators") or []
        dropped = sum(int(o.get("numRowsDroppedByWatermark", 0)) for o in ops)
        rows.append((bid, int(p["numInputRows"]), dropped, int(sinks.written.get(bid, 0))))
    return rows


def dedupe_stream(messages: DataFrame, delay: str = C.WATERMARK_DELAY) -> DataFrame:
    """Drop repeated trades in the stream, keyed by symbol and trade id.

    A key's state is kept only until the watermark passes its event time plus
    the delay, so state stays bounded on an endless topic.
    """
    trades = M.trades(messages).filter(F.col("trade_time").isNotNull())
    return trades.withWatermark("trade_time", delay).dropDuplicatesWithinWatermark(["symbol", "trade_id"])
