"""Quality rules: repetition and length limits, and perplexity bands for each language.

The language model is an interpolated modified Kneser-Ney model over UTF-8 byte
4-grams. Spark counts the 4-grams of every text and derives the lower orders,
discounts and back-off weights from them. Probabilities are stored as arrays of
values sorted by a 24-bit hash of their n-gram. An array thus has at most 2**24
entries at any corpus size, which bounds what each task receives.

Both ends of a language's perplexity range are suspicious: text that surprises
the model is markup, noise or another language; text that never does is template.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.words import (blocks, bound_batches, counts_by_row, hashes, mix, runs, shingles, sums_by_row, text_bytes,
                                   words)
from candleworks.session import workspace

ORDER = 4
HASH_BITS = 24
MULTIPLIER = 1640531527
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WIDTH = 5
BAND_WIDTH = 1.0
SHORT_TEXT_SPREAD = 1.6

_NEWLINE = 10


class Model(NamedTuple):
    """For each order from 1: sorted hashes with log probabilities, and with log back-off weights."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    backoffs: list[tuple[np.ndarray, np.ndarray]]


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every 4-gram within a row as an integer, and the position of its last byte."""
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    n = max(0, len(data) - ORDER + 1)
    value = np.zeros(n, np.uint32)
    for k in range(ORDER):
        value = (value << np.uint32(8)) | data[k:k + n]
    inside = row[:n] == row[ORDER - 1:] if n else np.empty(0, bool)
    return value[inside], np.flatnonzero(inside) + ORDER - 1


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in blocks(batches, "text"):
        grams, count = np.unique(_grams(*text_bytes(part.column("text")))[0], return_counts=True)
        yield pa.record_batch({"gram": grams.astype(np.int64), "n": count})


def _smoothed(counts: DataFrame, lower: DataFrame | None, bits: int) -> tuple[DataFrame, DataFrame]:
    """Probabilities (gram, n, p) and back-off weights (context, n, p) of one order.

    The three discounts follow from how many n-grams were seen one to four times.
    """
    seen = counts.agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4))).first()
    n1, n2, n3, n4 = (max(1, v) for v in seen)
    y = n1 / (n1 + 2 * n2)
    discounts = [min(k - 0.05, max(0.05, k - (k + 1) * y * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    cut = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    counts = counts.withColumns({"context": F.shiftright("gram", 8), "cut": cut})
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("freed"))
    found = counts.join(contexts, "context")
    own = (F.col("n") - F.col("cut")) / F.col("total")
    if lower is None:
        found = found.withColumn("p", own + F.col("freed") / F.col("total") / 256)
    else:
        suffix = lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below"))
        found = (found.withColumn("suffix", F.col("gram").bitwiseAND((1 << bits - 8) - 1)).join(suffix, "suffix")
                 .withColumn("p", own + F.col("freed") / F.col("total") * F.col("below")))
    return (found.select("gram", "n", "p"),
            contexts.select(F.col("context").alias("gram"), F.col("total").alias("n"), (F.col("freed") / F.col("total")).alias("p")))


def _hash(gram):
    """24 bits of an n-gram's value; the same arithmetic serves columns and arrays."""
    return (gram * MULTIPLIER) % (1 << 32)


def _sorted_array(table: DataFrame, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect hashes and log values. Where two n-grams share a hash, the more frequent one has it."""
    key = F.col("gram") if order < ORDER else F.shiftright(_hash(F.col("gram")), 32 - HASH_BITS)
    rows = table.groupBy(key.alias("key")).agg(F.max(F.struct("n", "p")).getField("p").alias("p")).toArrow()
    keys, values = rows.column("key").to_numpy(), np.log(rows.column("p").to_numpy()).astype(np.float32)
    order_by = np.argsort(keys)
    return keys[order_by].astype(np.uint32), values[order_by]


def fit(docs: DataFrame, text_column: str = "text") -> Model:
    """Count every text's n-grams and smooth them."""
    spark = docs.sparkSession
    bound_batches(spark)
    folder = workspace(spark, "grams")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(_count_grams, "gram long, n long")
    orders = [stored(counted.groupBy("gram").agg(F.sum("n").alias("n")), f"counts-{ORDER}")]
    for order in range(ORDER - 1, 0, -1):  # below the highest order, an n-gram counts once for each byte seen before it
        suffix = F.col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram")
        orders.insert(0, stored(orders[0].groupBy(suffix).agg(F.count("*").alias("n")), f"counts-{order}"))
    grams, backoffs, lower = [], [], None
    for order, counts in enumerate(orders, 1):
        found, contexts = _smoothed(counts, lower, 8 * order)
        lower = stored(found, f"smoothed-{order}")
        grams.append(_sorted_array(lower, order))
        backoffs.append(_sorted_array(contexts, order - 1))
    return Model(grams, backoffs)


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Values of the keys; NaN where the sorted array lacks them."""
    hashed, values = table
    if not len(hashed):
        return np.full(len(keys), np.nan, np.float32)
    at = np.minimum(np.searchsorted(hashed, keys), len(hashed) - 1)
    return np.where(hashed[at] == keys, values[at], np.float32(np.nan))


class Scorer:
    """Looks up log probabilities; the highest order's array is spread out once for direct access."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.direct = np.full(1 << HASH_BITS, np.nan, np.float32)
        self.direct[model.grams[-1][0]] = model.grams[-1][1]

    def score(self, grams: np.ndarray) -> np.ndarray:
        hashed = (grams * np.uint32(MULTIPLIER)) >> np.uint32(32 - HASH_BITS)
        found = self.direct[hashed]
        missing = np.flatnonzero(np.isnan(found))
        penalty = np.zeros(len(missing), np.float32)
        for order in range(ORDER - 1, 0, -1):
            rest = grams[missing]
            context = (rest >> np.uint32(8)) & np.uint32((1 << 8 * order) - 1)
            penalty += np.nan_to_num(_find(self.model.backoffs[order], context))
            found[missing] = penalty + _find(self.model.grams[order - 1], rest & np.uint32((1 << 8 * order) - 1))
            left = np.isnan(found[missing])
            missing, penalty = missing[left], penalty[left]
        found[missing] = penalty - np.log(256)
        return found


def _repeats(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each (row, key)'s first copy, and how often each occurs, for every entry."""
    _, first, inverse, count = np.unique(mix(key + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)),
                                         return_index=True, return_inverse=True, return_counts=True)
    return first[inverse], count[inverse]


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated words of each text."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    found = words(data, offsets)
    word_count = np.diff(np.searchsorted(found.start, offsets))
    in_word = np.zeros(len(data) + 1, np.int8)
    np.add.at(in_word, found.start, 1)
    np.add.at(in_word, found.end, -1)
    characters = (np.cumsum(in_word[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)

    lines = runs(data != _NEWLINE, offsets)
    filled = np.searchsorted(found.start, lines.end) > np.searchsorted(found.start, lines.start)
    start, end, row = (x[filled] for x in lines)
    again = _repeats(row, hashes(data, start, end))[0] != np.arange(len(row))

    first, shingle = shingles(hashes(data, found.start, found.end), found.row, REPEAT_WIDTH)
    repeated = first[_repeats(found.row[first], shingle)[1] > 1]
    cover = np.zeros(len(found.row) + 1, np.int64)
    cover[repeated] += 1
    cover[repeated + REPEAT_WIDTH] -= 1
    return {
        "n_words": word_count, "word_chars": sums_by_row(characters, offsets),
        "n_symbols": sums_by_row(SYMBOLS[data], offsets), "n_dup_lines": counts_by_row(row[again], n),
        "n_repeat_words": counts_by_row(found.row[np.cumsum(cover[:-1]) > 0], n),
    }


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text",
          lang_column: str = "lang") -> DataFrame:
    """Measures and ``log_perplexity`` (nats per byte; null below four bytes) of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for part in blocks(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            grams, at = _grams(data, offsets)
            surprise = np.zeros(len(data), np.float32)
            surprise[at] = -scorer.score(grams)
            n = np.maximum(np.diff(offsets) - ORDER + 1, 0)
            mean = sums_by_row(surprise, offsets) / np.maximum(n, 1)
            yield pa.record_batch({"id": part.column("id"), "lang": part.column("lang")} | measure(part.column("text"))
                                  | {"log_perplexity": pa.array(mean, mask=n == 0)})

    rows = docs.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, f"id {types['id']}, lang {types['lang']}, n_words long, word_chars long, n_symbols long, "
                                "n_dup_lines long, n_repeat_words long, log_perplexity double")


def apply_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                band_width: float = BAND_WIDTH) -> DataFrame:
    """Judge every document: ``base_failed`` by length and repetition, ``kept`` by perplexity as well.

    A language's band reaches ``band_width`` times its interquartile range beyond
    the quartiles of its log perplexities, and further for short texts, whose mean
    varies with the inverse root of their length. Documents without a language
    share a band. A null or empty text has no words and fails. Each row is judged on its own,
    so repeated rows get equal verdicts.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "perplexity")
    score(docs, fit(docs, text_column), id_column, text_column, lang_column).write.parquet(folder)
    scored = spark.read.parquet(folder)
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    bands = scored.filter(~failed).groupBy(F.col("lang").alias("band_lang")).agg(quartiles.alias("q")).select(
        "band_lang", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))
    reach = band_width * (F.col("high") - F.col("low")) + SHORT_TEXT_SPREAD / F.sqrt(F.col("word_chars") + 1)
    inside = F.col("log_perplexity").between(F.col("low") - reach, F.col("high") + reach)
    return (
        scored.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(True))).alias("kept"),
                F.exp("log_perplexity").alias("perplexity"))
    )
