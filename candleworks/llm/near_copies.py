"""Near copies among documents, by consistent weighted sampling over TF-IDF shingles.

A text is the weighted set of its five-word runs: how often each occurs, times its
inverse document frequency, so passages that many documents share weigh little.
Document frequencies are counted over the whole corpus in a table of fixed size.

Samples follow S. Ioffe, "Improved consistent weighted sampling, weighted minhash and L1
sketching" (2010): two texts draw the same sample with a probability equal to their
weighted Jaccard similarity. Each shingle competes in one bin of each of four groups, and
an empty bin borrows from another one of its group. A band joins one sample from each
group; texts with an equal band are candidates.

Equal texts are one node from the start. Twice, all texts of each band's bucket are compared with
the best connected one, the hub, unless links found so far join them already, so a group of copies
costs a few comparisons for each text. In buckets that still hold texts of several groups, every text
is then compared with all texts of other groups: pieces of the bucket meet in pairs, and one matrix
product counts what all texts of two pieces share. So every candidate pair is compared or joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.components import connected_components
from candleworks.llm.words import blocks, bound_batches, hashes, mix, shingles, text_bytes, words
from candleworks.session import workspace

SHINGLE_WORDS = 5
THRESHOLD = 0.8
GROUPS = 4
BINS = 32
FREQUENCY_BITS = 20
LEAST_WEIGHT = 2.5
HUB_ROUNDS = 2
BLOCK_BYTES = 1 << 19
PIECE_TEXTS = 1024
PIECE_BYTES = 1 << 20
COLUMNS = 4096

_ROW = np.uint64(0xD6E8FEB86659FD93)
_GROUP_SEEDS = np.random.default_rng(11).integers(0, 2**64, GROUPS, dtype=np.uint64)


class Frequencies(NamedTuple):
    """Documents with words, and how many of them have a shingle in each hash bin."""

    documents: int
    counts: np.ndarray

    def weights(self, shingle: np.ndarray) -> np.ndarray:
        seen = np.maximum(self.counts[shingle >> np.uint64(64 - FREQUENCY_BITS)], 1)
        return np.maximum(np.log1p(self.documents / seen), LEAST_WEIGHT)


class Shingles(NamedTuple):
    """Distinct shingles of each row, ordered by ``key``, which joins row and hash."""

    key: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    count: np.ndarray


def shingle_rows(column: pa.Array) -> Shingles:
    """A text of fewer than five words is one shingle; one without words has none."""
    data, offsets = text_bytes(column)
    found = words(data, offsets)
    first, value = shingles(hashes(data, found.start, found.end), found.row, SHINGLE_WORDS)
    row = found.row[first]
    at = np.searchsorted(found.start, offsets)
    short = np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < SHINGLE_WORDS))
    value = np.concatenate((value, hashes(data, found.start[at[short]], found.end[at[short + 1] - 1])))
    row = np.concatenate((row, short))
    key, where, count = np.unique(mix(value + row.astype(np.uint64) * _ROW), return_index=True, return_counts=True)
    return Shingles(key, row[where], value[where], count)


def count_frequencies(docs: DataFrame) -> Frequencies:
    """Count on the executors; at most one row for each bin comes back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text", BLOCK_BYTES):
            found = shingle_rows(part.column("text"))
            seen, count = np.unique(found.hash >> np.uint64(64 - FREQUENCY_BITS), return_counts=True)
            yield pa.record_batch({"bin": np.append(seen.astype(np.int64), -1), "n": np.append(count, len(np.unique(found.row)))})

    total = docs.select("text").mapInArrow(run, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((1 << FREQUENCY_BITS) + 1, np.int64)
    counts[total.column("bin").to_numpy()] = total.column("n").to_numpy()
    return Frequencies(int(counts[-1]), counts[:-1])


def _uniform(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two uniform numbers between 0 and 1 from each 64-bit value."""
    return ((x >> np.uint64(32)) + 0.5) / 2**32, ((x & np.uint64(0xFFFFFFFF)) + 0.5) / 2**32


def sample(found: Shingles, weight: np.ndarray, n_rows: int) -> np.ndarray:
    """The bands of each row; rows without shingles have arbitrary ones."""
    bands = np.zeros((n_rows, BINS), np.uint64)
    logs = np.log(weight)
    for group in range(GROUPS):
        seed = mix(found.hash ^ _GROUP_SEEDS[group])
        (u1, u2), (u3, u4) = _uniform(mix(seed + np.uint64(1))), _uniform(mix(seed + np.uint64(2)))
        beta = _uniform(mix(seed + np.uint64(3)))[0]
        r = -np.log(u1 * u2)
        t = np.floor(logs / r + beta)
        rank = np.log(-np.log(u3 * u4)) - r * (t - beta + 1)
        slot = found.row * BINS + (seed & np.uint64(BINS - 1)).astype(np.int64)
        lowest = np.full(n_rows * BINS, np.inf)
        np.minimum.at(lowest, slot, rank)
        won = np.flatnonzero(rank == lowest[slot])
        samples = np.zeros(n_rows * BINS, np.uint64)
        samples[slot[won]] = mix(seed[won] ^ t[won].astype(np.int64).view(np.uint64))
        filled = np.isfinite(lowest).reshape(n_rows, BINS)
        samples = samples.reshape(n_rows, BINS)
        rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
        attempt = 0
        while len(rows):
            attempt += 1
            lender = (mix(bins.astype(np.uint64) * np.uint64(1009) + np.uint64(attempt * 31 + group)) % np.uint64(BINS)).astype(np.int64)
            found_one = filled[rows, lender]
            samples[rows[found_one], bins[found_one]] = samples[rows[found_one], lender[found_one]]
            rows, bins = rows[~found_one], bins[~found_one]
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + samples)
    return mix(bands + np.arange(BINS, dtype=np.uint64))


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in each row, weighted by how often shingles occur.

    Document frequencies don't count here: they grow with a group of copies, so what its texts
    share would weigh less the larger the group is, and large groups would fall apart.
    """
    a, b = shingle_rows(left), shingle_rows(right)
    wa, wb = a.count, b.count
    _, ia, ib = np.intersect1d(a.key, b.key, assume_unique=True, return_indices=True)
    shared = np.bincount(a.row[ia], np.minimum(wa[ia], wb[ib]), len(left))
    total = np.bincount(a.row, wa, len(left)) + np.bincount(b.row, wb, len(left))
    return shared / np.maximum(total - shared, 1e-9)


def near_links(texts: pa.Array, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near texts that join all texts connected by near pairs; each text is compared with every other."""
    found, n = shingle_rows(texts), len(texts)
    size = np.bincount(found.row, found.count, n)
    # A shingle that occurs three times is three elements, so texts share the smaller of its counts.
    row, nth = np.repeat(found.row, found.count), np.arange(found.count.sum()) - np.repeat(np.cumsum(found.count) - found.count, found.count)
    _, element, texts_with = np.unique(mix(np.repeat(found.hash, found.count) + nth.astype(np.uint64) * _ROW), return_inverse=True, return_counts=True)
    common = texts_with > 1
    kept = common[element]
    row, column = row[kept], (np.cumsum(common) - 1)[element[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for first in range(0, int(common.sum()), COLUMNS):
        begin, end = np.searchsorted(column, (first, first + COLUMNS))
        has = np.zeros((n, COLUMNS), np.float32)
        has[row[begin:end], column[begin:end] - first] = 1
        shared += has @ has.T
    near = shared / np.maximum(size[:, None] + size - shared, 1e-9) >= threshold

    left, right, unseen = [], [], np.ones(n, bool)
    for start in range(n):
        reached = [start] if unseen[start] else []
        unseen[start] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(near[at] & unseen)
            unseen[new] = False
            left += [at] * len(new)
            right += new.tolist()
            reached += new.tolist()
    return np.array(left, np.int64), np.array(right, np.int64)


def _sketch(docs: DataFrame, shared) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = shared.value
        for part in blocks(batches, "text", BLOCK_BYTES):
            n, found = part.num_rows, shingle_rows(part.column("text"))
            bands = sample(found, found.count * frequencies.weights(found.hash), n).view(np.int64)
            empty = np.bincount(found.row, minlength=n) == 0
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), BINS).cast(pa.list_(pa.int64()))
            yield pa.record_batch({"id": part.column("id"), "node": part.column("node"),
                                   "bands": lists.filter(pa.array(~empty)).take(pa.array(np.cumsum(~empty) - 1, mask=empty))})

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, node binary, bands array<long>")


def _verify(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``a``, ``b`` and whether they are ``near``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text_a", BLOCK_BYTES // 2):
            near = similarity(part.column("text_a"), part.column("text_b")) >= threshold
            yield pa.record_batch({"a": part.column("a"), "b": part.column("b"), "near": near})

    of = lambda end: texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a binary, b binary, near boolean")


def _compare_groups(placed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between texts of a bucket with different labels, each such pair being compared.

    A bucket's first label is mostly that of a large group, whose texts needn't meet each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                left, right = near_links(members.values.field("text"), threshold)
                nodes = members.values.field("node")
                yield pa.record_batch({"a": nodes.take(pa.array(left)), "b": nodes.take(pa.array(right))})

    sized = placed.join(texts.select("node", F.octet_length("text").alias("size")), "node")
    groups = sized.groupBy("band").agg(F.min("label").alias("first"), F.max("label").alias("last")).filter("first != last")
    sized = sized.join(groups.select("band", "first"), "band").withColumn("other", F.expr("label != first"))
    pieces = lambda chosen: F.greatest(F.ceil(F.count_if(chosen) / PIECE_TEXTS), F.ceil(F.sum(F.when(chosen, F.col("size"))) / PIECE_BYTES))
    counts = sized.groupBy("band").agg(pieces(F.col("other")).alias("others"), pieces(~F.col("other")).alias("firsts"))
    # Pieces of other groups come first and meet all pieces; those of the first group meet only them.
    piece = F.expr("if(other, pmod(xxhash64(node), others), others + pmod(xxhash64(node), firsts))")
    meets = F.expr("explode(filter(sequence(0L, if(other, others + firsts, others) - 1), x -> x != piece))")
    dealt = sized.join(counts, "band").withColumn("piece", piece).select("band", "node", "piece", meets.alias("with"))
    return (dealt.join(texts, "node").groupBy("band", F.least("piece", "with").alias("i"), F.greatest("piece", "with").alias("j"))
            .agg(F.collect_list(F.struct("node", "text")).alias("members")).select("members").mapInArrow(run, "a binary, b binary"))


def _link(buckets: DataFrame, texts: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Links that join all texts which near candidate pairs connect.

    Texts with equal labels are known to be linked, directly or through others. A label names a
    text by its degree and node, the best connected first, so that a hub's copies take its label at once.
    """
    spark = buckets.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sizes = buckets.groupBy("band").agg(F.count("*").alias("n"))
    named = F.struct((-F.sum("n")).alias("rank"), F.col("node").alias("name"))
    labels = stored(buckets.join(sizes, "band").groupBy("node").agg(named.alias("own")).withColumn("label", F.col("own")), "labels-0")
    state, known = buckets, None
    for number in range(1, HUB_ROUNDS + 1):
        placed = state.join(labels, "node")
        hubs = placed.groupBy("band").agg(F.min(F.struct("own", "label")).alias("hub"), F.min("label").alias("first"),
                                          F.max("label").alias("last")).filter("first != last")
        # The hub is done with once all others were compared with it.
        placed = stored(placed.join(hubs, "band").filter("own != hub.own"), f"placed-{number}")
        pairs = (placed.filter("label != hub.label").select("node", F.col("hub.own.name").alias("other"))
                 .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
        pairs = pairs if known is None else pairs.join(known, ["a", "b"], "left_anti")
        tested = stored(_verify(pairs, texts, threshold), f"tested-{number}")
        known = tested if known is None else known.union(tested)
        state = placed.select("band", "node")

        of = lambda end: labels.select(F.col("node").alias(end), F.col("label").alias(f"of_{end}"))
        joined = tested.filter("near").join(of("a"), "a").join(of("b"), "b").filter("of_a != of_b")
        better = joined.groupBy(F.greatest("of_a", "of_b").alias("label")).agg(F.min(F.least("of_a", "of_b")).alias("better"))
        labels = stored(labels.join(better, "label", "left").select("node", "own", F.coalesce("better", "label").alias("label")), f"labels-{number}")
    rest = stored(_compare_groups(state.join(labels, "node").select("band", "node", "label"), texts, threshold), "rest")
    return known.filter("near").select("a", "b").union(rest)


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``class_id`` for every document: the smallest id among those it is linked to, and the class's size.

    Texts without words, null ones included, are copies of nothing and form classes of their
    own. Repeated rows share a class.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = workspace(spark, "near-copies")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("node"))
    shared = spark.sparkContext.broadcast(count_frequencies(rows))
    _sketch(rows, shared).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    once = sketches.filter("bands is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    banded = once.select("node", F.explode("bands").alias("band"))
    common = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    banded.join(common, "band").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    (rows.join(buckets.select("node").distinct(), "node").groupBy("node").agg(F.first("text").alias("text"))
     .write.parquet(f"{folder}/texts"))
    links = _link(buckets, spark.read.parquet(f"{folder}/texts"), threshold, folder)

    linked = connected_components(links).withColumnRenamed("component", "joined")
    node = F.when(F.col("bands").isNotNull(), F.col("node"))
    placed = sketches.select("id", node.alias("node")).join(linked, "node", "left").select("id", F.coalesce("joined", "node").alias("class"))
    classes = placed.filter("class is not null").groupBy("class").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    return placed.join(classes.filter("n > 1"), "class", "left").select(
        F.col("id").alias(id_column), F.coalesce("first", "id").alias("class_id"), F.coalesce("n", F.lit(1)).alias("class_size"))
