"""Benchmark passages in training documents, found through a positional inverted index.

Any 13 consecutive words of a benchmark item are a window (a shorter item is one window).
Most of a window's words are frequent, so an occurrence is looked up by its rarest term. The
index stores a posting for each occurrence of such terms in the corpus: document, position
and the words around it. Positions less the term's offset in the window are where the window
could begin, and the words around tell whether its other terms stand at their offsets too,
without reading the long lists of frequent terms. The same postings answer proximity queries.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.session import workspace

WINDOW = 13
BROADCAST_ROWS = 200_000
MIN_HIT_PERCENT = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def split_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A to Z in lower case; none for null."""
    plain = F.translate(text, _UPPER + _SEPARATORS, _UPPER.lower() + " " * len(_SEPARATORS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def in_blocks(table: DataFrame, key: str, use: Callable[[DataFrame], DataFrame], rows: int = BROADCAST_ROWS) -> DataFrame:
    """Apply ``use`` to the whole table in blocks of about ``rows`` rows, each small enough to broadcast."""
    n = max(1, -(-table.count() // rows))
    block = F.pmod(F.xxhash64(key), F.lit(n))
    return reduce(DataFrame.unionAll, [use(F.broadcast(table.filter(block == i))) for i in range(n)])


def windows_of(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """``item_id`` and ``window`` (words joined by spaces) with its ``length`` in words."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), split_words(F.col("text")).alias("words")).filter("size(words) > 0")
    last = F.greatest(F.size("words") - width, F.lit(0))
    started = words.select("item_id", "words", F.explode(F.sequence(F.lit(1), last + 1)).alias("at"))
    found = F.slice("words", F.col("at"), F.lit(width))
    return started.select("item_id", F.concat_ws(" ", found).alias("window"), F.size(found).alias("length")).distinct()


def build_index(tokens: DataFrame, windows: DataFrame, width: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Pick each window's rarest term, and post all its occurrences in ``tokens`` (``row``, ``words``).

    Returns the anchored windows (``window``, ``length``, ``term``, ``offset``) and the postings
    (``term``, ``row``, ``position``, ``before``, ``after``); positions count from 0.
    """
    spark = tokens.sparkSession
    folder = workspace(spark, "index")
    terms = (windows.select("window", "length").distinct()
             .select("window", "length", F.posexplode(F.split("window", " ")).alias("offset", "term")))
    frequency = in_blocks(terms.select("term").distinct(), "term", lambda block: tokens.select(
        F.explode("words").alias("term")).join(block, "term").groupBy("term").agg(F.count("*").alias("n")))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "term", "offset")).alias("rarest")
    terms.join(frequency, "term", "left").groupBy("window", "length").agg(rarest).select(
        "window", "length", "rarest.term", "rarest.offset").write.parquet(f"{folder}/windows")
    anchored = spark.read.parquet(f"{folder}/windows")

    at = F.col("position")
    before = F.slice("words", F.greatest(at - width + 2, F.lit(1)), F.least(at, F.lit(width - 1)))
    after = F.slice("words", at + 1, F.lit(width))
    postings = in_blocks(anchored.select("term").distinct(), "term", lambda block: tokens.select(
        "row", "words", F.posexplode("words").alias("position", "term")).join(block, "term").select(
        "term", "row", "position", before.alias("before"), after.alias("after")))
    postings.write.parquet(f"{folder}/postings")
    return anchored, spark.read.parquet(f"{folder}/postings")


def find_phrases(anchored: DataFrame, postings: DataFrame) -> DataFrame:
    """Every occurrence of a window: ``row``, ``start``, ``length`` and ``window``."""
    offset = F.col("offset")
    lead = F.slice("before", F.size("before") - offset + 1, offset)
    rest = F.slice("after", F.lit(1), F.col("length") - offset)
    return (postings.join(anchored, "term").filter(F.size("before") >= offset)
            .filter(F.concat_ws(" ", F.concat(lead, rest)) == F.col("window"))
            .select("row", (F.col("position") - offset).alias("start"), "length", "window"))


def find_near(anchored: DataFrame, postings: DataFrame) -> DataFrame:
    """Postings around which all of a window's words stand, in any order: ``row``, ``position``, ``window``."""
    missing = F.array_except(F.split("window", " "), F.concat("before", "after"))
    return postings.join(anchored, "term").filter(F.size(missing) == 0).select("row", "position", "window")


def contamination(docs: DataFrame, items: DataFrame, min_hit_percent: int = MIN_HIT_PERCENT) -> DataFrame:
    """Add to each document how many words it shares with which items, and whether it is contaminated.

    A word is hit if it lies inside any occurrence of a window, and a document is contaminated
    from ``min_hit_percent`` of hit words. Null and empty texts have no words and are clean; items
    without words have no windows. Repeated items count once. Each row is judged on its own.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "tokens")
    docs.select("doc_id", F.monotonically_increasing_id().alias("row"), split_words(F.col("text")).alias("words")).write.parquet(f"{folder}/docs")
    tokens = spark.read.parquet(f"{folder}/docs")
    windows_of(items).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    find_phrases(*build_index(tokens.select("row", "words"), windows)).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits = (found.select("row", "start", "length").distinct().select("row", F.explode(positions).alias("position")).distinct()
            .groupBy("row").agg(F.count("*").alias("n_hit")))
    shared = (found.select("row", "window").distinct().join(windows, "window").select("row", "item_id").distinct()
              .groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids")))
    n_words, n_hit = F.size("words").cast("long"), F.coalesce("n_hit", F.lit(0))
    return (tokens.select("row", "doc_id", n_words.alias("n_words")).join(hits, "row", "left").join(shared, "row", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias("contaminated")))
