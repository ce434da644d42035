"""A quality classifier co-trained on two views of each document.

One view is the text: which telling words it has, and its make-up of symbols, capitals and
repetition. The other is its metadata: language, source and length. A logistic model is
fitted to each view of the labelled rows. Over several rounds, each model labels the
unlabelled rows it is surest of, and these become training rows of the other one. Weights that
calibrate and combine the two views are fitted to labelled rows that took no part.

At most ``LABELLED_ROWS`` labelled rows are used. All other documents take part in every round:
their features are stored once in compact form, and each task returns only sums over its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.perplexity import measure
from candleworks.llm.words import blocks, bound_batches, hashes, mix, runs, sums_by_row, text_bytes
from candleworks.session import workspace

LABELLED_ROWS = 12_000
TELLING_WORDS = 400
STEM_BYTES = 5
ROUNDS = 5
SHARE_PER_ROUND = 0.02
STEPS_PER_ROUND = 2
SURE = 3.0
METADATA_BINS = 64
TEXT_NUMBERS = 8
SLICE_ROWS = 4096
STANDARD_ROWS = 512
MERGING_TASKS = 8
CHUNK_NUMBERS = 4096

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = (_LOWER >= 97) & (_LOWER <= 122) | (_BYTES >= 128)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57))


class Linear(NamedTuple):
    """Weights of standardised features, with the intercept last."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        slope = self.weights[:-1] / self.scale
        return np.clip(x @ slope + (self.weights[-1] - self.mean @ slope), -30, 30)

    def slopes(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and curvature of the logistic loss, summed over the rows, of which few at a time are standardised."""
        n = len(self.weights)
        gradient, curvature = np.zeros(n), np.zeros((n, n))
        for begin in range(0, len(x), STANDARD_ROWS):
            z = _standard(x[begin:begin + STANDARD_ROWS], self.mean, self.scale)
            p = sigmoid(np.clip(z @ self.weights, -30, 30))
            gradient += z.T @ (p - y[begin:begin + STANDARD_ROWS])
            curvature += (z * (p * (1 - p) + 1e-6)[:, None]).T @ z
        return gradient, curvature


class Classifier(NamedTuple):
    words: np.ndarray
    text: Linear
    metadata: Linear
    combined: Linear


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _standard(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.column_stack(((x - mean) / scale, np.ones(len(x)))).astype(np.float64)


def _squares(x: np.ndarray) -> np.ndarray:
    """Sum of squares of each column."""
    return np.einsum("ij,ij->j", x, x, dtype=np.float64)


def _step(w: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Newton's step, with a quadratic penalty on all weights but the intercept."""
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    return np.linalg.solve(curvature + np.diag(ridge), gradient + ridge * w)


def fit_linear(x: np.ndarray, y: np.ndarray, mean: np.ndarray | None = None, scale: np.ndarray | None = None,
               steps: int = 25) -> Linear:
    """Logistic regression by Newton's method; the rows' own mean and spread unless others are given."""
    if mean is None:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    model = Linear(mean, scale, np.zeros(x.shape[1] + 1))
    for _ in range(steps):
        step = _step(model.weights, *model.slopes(x, y))
        model = model._replace(weights=model.weights - step)
        if np.abs(step).max() < 1e-4:
            break
    return model


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of letters, in lower case, and of the beginnings of longer ones.

    Beginnings stand for all inflected forms of a word.
    """
    data, offsets = text_bytes(column)
    found, lower = runs(_LETTER[data], offsets), _LOWER[data]
    long = found.end - found.start > STEM_BYTES
    stems = mix(hashes(lower, found.start[long], found.start[long] + STEM_BYTES) + np.uint64(1))
    return np.concatenate((found.row, found.row[long])), np.concatenate((hashes(lower, found.start, found.end), stems))


def text_features(column: pa.Array, telling: np.ndarray) -> np.ndarray:
    """Presence of each telling word (their hashes are sorted), then shares of the text's make-up."""
    row, word = _words(column)
    x = np.zeros((len(column), len(telling) + TEXT_NUMBERS), np.float32)
    if len(telling):
        at = np.minimum(np.searchsorted(telling, word), len(telling) - 1)
        hit = telling[at] == word
        x[row[hit], at[hit]] = 1
    data, offsets = text_bytes(column)
    counts = measure(column)
    n_bytes, n_words = np.diff(offsets) + 1, counts["n_words"] + 1
    marks, capitals = sums_by_row(_MARK[data], offsets) / n_bytes, sums_by_row(_CAPITAL[data], offsets) / n_bytes
    repeated = counts["n_repeat_words"] / n_words
    x[:, len(telling):] = np.column_stack((
        marks, marks > 0.08, capitals, capitals > 0.2, repeated, repeated > 0.2,
        np.log(n_words), counts["n_symbols"] / n_bytes > 0.02))
    return x


def metadata_features(lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """Hashed language and source, and the length on a logarithmic scale and in steps."""
    size = np.log1p(np.maximum(np.nan_to_num(n_chars.cast(pa.float64()).to_numpy(zero_copy_only=False)), 0))
    x = np.zeros((len(size), METADATA_BINS + 13), np.float32)
    for salt, column in enumerate((lang, source)):
        data, offsets = text_bytes(column.cast(pa.string()))
        slot = (mix(hashes(data, offsets[:-1], offsets[1:]) + np.uint64(salt)) % np.uint64(METADATA_BINS)).astype(np.int64)
        x[np.arange(len(size)), slot] = 1
    x[np.arange(len(size)), METADATA_BINS + np.minimum(size, 11).astype(np.int64)] = 1
    x[:, -1] = size
    return x


def telling_words(labelled: DataFrame, n: int = TELLING_WORDS) -> np.ndarray:
    """Hashes of the words whose presence says most about the label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text"):
            row, word = _words(part.column("text"))
            _, first = np.unique(mix(word + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), return_index=True)
            good = part.column("good").to_numpy(zero_copy_only=False)[row[first]]
            distinct, inverse = np.unique(word[first], return_inverse=True)
            yield pa.record_batch({"word": distinct.view(np.int64), "good": np.bincount(inverse, good, len(distinct)),
                                   "bad": np.bincount(inverse, 1 - good, len(distinct))})

    total = labelled.agg(F.sum("good"), F.sum(1 - F.col("good"))).first()
    counted = labelled.select("text", "good").mapInArrow(run, "word long, good double, bad double").groupBy("word").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    good, bad = F.col("good") / total[0], F.col("bad") / total[1]
    telling = F.pow(good - bad, F.lit(2)) / (good + bad + 1 / (total[0] + total[1]) ** 0.5)
    rows = counted.filter("good + bad > 4").orderBy(telling.desc(), "word").limit(n).select("word").toArrow()
    return np.sort(rows.column("word").to_numpy().view(np.uint64))


def _packed(x: np.ndarray) -> pa.Array:
    """Each row's bytes as a binary value."""
    x = np.ascontiguousarray(x)
    width = x.shape[1] * x.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(x), [None, pa.py_buffer(x)]).cast(pa.binary())


def _packed_features(part: pa.RecordBatch, telling: np.ndarray) -> dict[str, pa.Array]:
    """Text and metadata features, about 100 bytes for each row: bits for what is present, and numbers."""
    text, metadata = text_features(part.column("text"), telling), _metadata(part)
    present = np.hstack((text[:, :-TEXT_NUMBERS], metadata[:, :-1])).astype(bool)
    return {"present": _packed(np.packbits(present, axis=1)), "numbers": _packed(np.hstack((text[:, -TEXT_NUMBERS:], metadata[:, -1:])))}


def _unpacked(batches: Iterable[pa.RecordBatch], n_telling: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and metadata features of packed rows, a few thousand at a time."""
    n_present = n_telling + METADATA_BINS + 12
    for batch in batches:
        for begin in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(begin, SLICE_ROWS)
            bits = np.frombuffer(b"".join(part.column("present").to_pylist()), np.uint8).reshape(part.num_rows, -1)
            numbers = np.frombuffer(b"".join(part.column("numbers").to_pylist()), np.float32).reshape(part.num_rows, -1)
            present = np.unpackbits(bits, axis=1, count=n_present).astype(np.float32)
            yield (np.hstack((present[:, :n_telling], numbers[:, :-1])), np.hstack((present[:, n_telling:], numbers[:, -1:])))


class Unlabelled:
    """Features of all unlabelled documents, about 100 bytes each, and sums over them."""

    def __init__(self, docs: DataFrame, telling: np.ndarray) -> None:
        self.n_telling = len(telling)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in blocks(batches, "text"):
                yield pa.record_batch(_packed_features(part, telling))

        folder = workspace(docs.sparkSession, "features")
        docs.select("text", "lang", "source", "n_chars").mapInArrow(run, "present binary, numbers binary").write.parquet(folder)
        self.rows = docs.sparkSession.read.parquet(folder)

    def total(self, measure_rows: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """The sum of ``measure_rows(text, metadata)``, an array of ``size`` numbers, over all rows.

        Tasks cut their arrays into chunks. All tasks' values of a chunk are added up in one place, so the driver
        gets a single array in small pieces, however many tasks there are.
        """
        n_telling = self.n_telling

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for text, metadata in _unpacked(batches, n_telling):
                total += measure_rows(text, metadata)
            begins = range(0, size, CHUNK_NUMBERS)
            yield pa.record_batch({"begin": pa.array(begins, pa.int32()),
                                   "total": pa.array([total[begin:begin + CHUNK_NUMBERS].tobytes() for begin in begins], pa.binary())})

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                for begin, value in zip(batch.column("begin").to_pylist(), batch.column("total")):
                    totals[begin] = totals.get(begin, 0) + np.frombuffer(value.as_buffer())
            yield pa.record_batch({"begin": pa.array(list(totals), pa.int32()),
                                   "total": pa.array([total.tobytes() for total in totals.values()], pa.binary())})

        chunks = "begin int, total binary"
        total = np.zeros(size)
        for row in self.rows.mapInArrow(sums, chunks).repartition(MERGING_TASKS, "begin").mapInArrow(merge, chunks).collect():
            total[row.begin:row.begin + CHUNK_NUMBERS] = np.frombuffer(row.total)
        return total


_EDGES = np.linspace(-30, 30, 1201)


def _counts(logit: np.ndarray) -> np.ndarray:
    return np.histogram(logit, _EDGES)[0]


def _bounds(counts: np.ndarray, n_low: float, n_high: float) -> tuple[float, float]:
    """Log odds up to which about ``n_low`` rows lie, and from which ``n_high`` do; rows of one step stay together."""
    low = _EDGES[1:][min(np.searchsorted(np.cumsum(counts), n_low), len(counts) - 1)]
    high = _EDGES[:-1][::-1][min(np.searchsorted(np.cumsum(counts[::-1]), n_high), len(counts) - 1)]
    return min(low, -SURE), max(high, SURE)


def co_train(text: np.ndarray, metadata: np.ndarray, good: np.ndarray, free: Unlabelled,
             rounds: int = ROUNDS, share: float = SHARE_PER_ROUND) -> tuple[Linear, Linear, Linear]:
    """Fit both views, let each teach the other, and fit the weights that combine them.

    In round r, each view labels the ``r * share`` of the unlabelled rows that it is surest of. Together
    these weigh at most as much as the labelled rows. Every fourth labelled row is kept out of training,
    for calibration.
    """
    apart = np.arange(len(good)) % 4 == 3
    views, y = (text[~apart], metadata[~apart]), good[~apart]
    widths = [x.shape[1] for x in views]
    moments = free.total(lambda *x: np.concatenate([[len(x[0])], *(f(v) for v in x for f in (
        lambda v: v.sum(axis=0, dtype=np.float64), _squares))]), 1 + 2 * sum(widths))
    n_free, at, models = moments[0], 1, []
    for x, width in zip(views, widths):
        mean = (moments[at:at + width] + x.sum(axis=0)) / (n_free + len(x))
        square = (moments[at + width:at + 2 * width] + _squares(x)) / (n_free + len(x))
        models.append(fit_linear(x, y, mean, np.sqrt(np.maximum(square - mean ** 2, 0)) + 0.02))
        at += 2 * width
    cuts = np.cumsum([part for width in widths for part in (1, width + 1, (width + 1) ** 2)])
    for number in range(1, rounds + 1 if n_free else 1):
        teachers = list(models)
        counts = free.total(lambda *x: np.concatenate([_counts(m.logit(v)) for m, v in zip(teachers, x)]), 2 * (len(_EDGES) - 1))
        wanted = number * share * n_free
        bounds = [_bounds(c, wanted * (1 - good.mean()), wanted * good.mean()) for c in np.split(counts, 2)]
        for _ in range(STEPS_PER_ROUND):
            def taught(*x: np.ndarray) -> np.ndarray:
                parts = []
                for student in (0, 1):
                    low, high = bounds[1 - student]
                    sure = teachers[1 - student].logit(x[1 - student])
                    taken = (sure <= low) | (sure >= high)
                    model = models[student]
                    gradient, curvature = model.slopes(x[student][taken], sure[taken] > 0)
                    parts += [[taken.sum()], gradient, curvature.ravel()]
                return np.concatenate(parts)

            sums, stepped = np.split(free.total(taught, cuts[-1]), cuts[:-1]), []
            for student, (model, x) in enumerate(zip(models, views)):
                n_taken, gradient, curvature = sums[3 * student:3 * student + 3]
                weight = min(1.0, len(y) / max(1.0, n_taken[0]))
                own_gradient, own_curvature = model.slopes(x, y)
                step = _step(model.weights, own_gradient + weight * gradient,
                             own_curvature + weight * curvature.reshape(own_curvature.shape))
                stepped.append(model._replace(weights=model.weights - step))
            models = stepped
    logits = np.column_stack((models[0].logit(text[apart]), models[1].logit(metadata[apart])))
    return models[0], models[1], fit_linear(logits, good[apart])


def fit(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Classifier | None:
    """Train on labelled rows drawn by the hash of ``doc_id`` and on all other rows; None unless both labels occur."""
    bound_batches(docs.sparkSession)
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("good").cast("double").alias("good")).dropna().dropDuplicates(["labelled"])
    picked = known.orderBy(F.xxhash64("labelled"), "labelled").limit(labelled_rows)
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = docs.select(*columns)
    labelled = docs.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled")).select(*columns, "good")
    if labelled.agg(F.count_distinct("good")).first()[0] < 2:
        return None
    telling = telling_words(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text"):
            yield pa.record_batch({"doc_id": part.column("doc_id"), "good": part.column("good")} | _packed_features(part, telling))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = labelled.mapInArrow(run, f"doc_id {id_type}, good double, present binary, numbers binary").toArrow()
    rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "present", "numbers")])
    text, metadata = (np.concatenate(x) for x in zip(*_unpacked(rows.to_batches(), len(telling))))
    others = docs.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"), "left_anti")
    return Classifier(telling, *co_train(text, metadata, rows.column("good").to_numpy(), Unlabelled(others, telling)))


def _metadata(part: pa.RecordBatch) -> np.ndarray:
    return metadata_features(part.column("lang"), part.column("source"), part.column("n_chars"))


def score(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """``doc_id``, each view's log odds, the combined probability ``quality``, and ``kept`` from one half.

    Nulls in metadata count as a value of their own, and a null text as an empty one. Without a
    classifier every document is kept, with a quality of one half. Each row is scored on its own.
    """
    if classifier is None:
        return docs.select("doc_id", F.lit(0.0).alias("text_log_odds"), F.lit(0.0).alias("metadata_log_odds"), F.lit(0.5).alias("quality"), F.lit(True).alias("kept"))
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in blocks(batches, "text"):
            text, metadata = model.text.logit(text_features(part.column("text"), model.words)), model.metadata.logit(_metadata(part))
            quality = sigmoid(model.combined.logit(np.column_stack((text, metadata))))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "text_log_odds": text.astype(np.float64),
                                   "metadata_log_odds": metadata.astype(np.float64), "quality": quality, "kept": quality >= 0.5})

    return docs.select("doc_id", "text", "lang", "source", "n_chars").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_log_odds double, metadata_log_odds double, quality double, kept boolean")
