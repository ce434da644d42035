"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Candidates are dealt into blocks, and each block becomes a cover tree. An added coordinate gives all
of its vectors the same length, so that the larger of two inner products with an anchor belongs to
the nearer vector. Every node holds one vector and covers its descendants within a radius that at
least halves from level to level. Anchor, vector and radius bound the inner products below a node
from both sides. A search opens the node with the highest bound first, scores its children exactly,
and never opens nodes whose bounds lie outside the wanted window or below the best scores so far.

Trees stay on the executors. Anchors are passed to them in parts of a fixed size, so the work, but
no task's memory, grows with the number of anchors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.llm.vectors import matrix
from candleworks.session import workspace

BLOCK_ROWS = 4096
LEAF_ROWS = 32
ANCHORS_AT_ONCE = 32_768

# Bounds are doubles; they exclude a node only beyond this share.
SLACK = 1e-9

TREE = "ids array<long>, labels array<int>, points array<long>, width long, radius array<double>, begin array<int>, end array<int>"
POSITIVES = "anchor_id long, other_id long, score long"
NEGATIVES = "anchor_id long, positive_score long, other_id long, score long"


class Tree(NamedTuple):
    """Vectors with ids and labels, parents before children; node ``i`` has the children ``begin[i]`` to ``end[i]``."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    radius: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def exact_products(points: np.ndarray) -> np.ndarray:
    """The integers as doubles, which multiply faster, if all sums of products still come out exactly."""
    largest = int(np.abs(points).max(initial=0))
    return points.astype(float) if largest**2 * max(1, points.shape[1]) < 2**53 else points


def _cover(points: np.ndarray, members: np.ndarray, radius: float) -> list[tuple[int, np.ndarray]]:
    """Centres among the members, each with the others that it covers; every member is in one place."""
    lengths = np.einsum("ij,ij->i", points, points)
    free, groups = np.ones(len(points), bool), []
    for i in range(len(points)):
        if free[i]:
            free[i] = False
            covered = free & (lengths - 2 * (points @ points[i]) <= radius**2 - lengths[i])
            free &= ~covered
            groups.append((members[i], members[covered]))
    return groups


def build(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> Tree:
    """The cover tree of one block, which has a row at least."""
    lengths = np.einsum("ij,ij->i", points, points)
    raised = np.column_stack([points, np.sqrt((lengths.max() - lengths).astype(float))])
    order, radius, begin, end = [0], [0.0], [0], [0]
    waiting = [(0, np.arange(1, len(ids)))]
    for node, members in waiting:
        apart = raised[members] - raised[order[node]]
        radius[node] = float(np.sqrt(np.einsum("ij,ij->i", apart, apart).max(initial=0)))
        begin[node] = len(order)
        if len(members) <= LEAF_ROWS or radius[node] == 0:
            groups = [(member, members[:0]) for member in members]
        else:
            groups = _cover(raised[members], members, radius[node] / 2)
        for centre, below in groups:
            if len(below):
                waiting.append((len(order), below))
            order.append(int(centre))
            radius.append(0.0)
            begin.append(0)
            end.append(0)
        end[node] = len(order)
    return Tree(ids[order], labels[order], points[order], np.array(radius), np.array(begin), np.array(end))


class Search:
    """Searches of one tree from one anchor; nodes opened for one window need no new products for the next."""

    def __init__(self, tree: Tree, products: np.ndarray, longest: int, anchor: np.ndarray) -> None:
        self.tree, self.products, self.anchor = tree, products, anchor.astype(products.dtype)
        self.total = float(anchor @ anchor) + longest
        self.opened: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _scores(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inner products of some nodes' own vectors, and bounds on those of all vectors below them."""
        if begin not in self.opened:
            scores = self.products[begin:end] @ self.anchor
            apart, radius = np.sqrt(np.maximum(self.total - 2.0 * scores, 0)), self.tree.radius[begin:end]
            spare = SLACK * (1 + self.total)
            self.opened[begin] = (scores.astype(np.int64), (self.total - (apart + radius) ** 2) / 2 - spare,
                                  (self.total - np.maximum(apart - radius, 0) ** 2) / 2 + spare)
        return self.opened[begin]

    def best(self, wanted: np.ndarray, lowest: float, highest: float, found: list[tuple[int, int]], count: int) -> list[tuple[int, int]]:
        """The ``count`` best of ``found`` and the tree's ``wanted`` vectors with scores in the window, as (-score, id)."""
        queue = [(0.0, 0, 1)]
        while queue:
            bound, begin, end = heapq.heappop(queue)
            least = max(lowest, -found[-1][0]) if len(found) == count else lowest
            if begin and -bound < least:
                break
            scores, below, above = self._scores(begin, end)
            hits = np.flatnonzero(wanted[begin:end] & (scores >= least) & (scores <= highest))
            if len(hits):
                hits = hits[np.lexsort((self.tree.ids[begin + hits], -scores[hits]))[:count]]
                found = sorted([*found, *zip((-scores[hits]).tolist(), self.tree.ids[begin + hits].tolist())])[:count]
            for node in np.flatnonzero((self.tree.end[begin:end] > 0) & (above >= least) & (below <= highest)):
                heapq.heappush(queue, (-float(above[node]), int(self.tree.begin[begin + node]), int(self.tree.end[begin + node])))
        return found


def _trees(vectors: DataFrame, path: str) -> DataFrame:
    """The vectors as cover trees, written to ``path``; each row is one tree."""
    n_blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    blocks = vectors.select("id", "label", "point", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"))

    def plant(block: pa.Table) -> pa.Table:
        column = block.column("point").combine_chunks()
        width = max(map(len, column.to_pylist()), default=0) if len(set(np.diff(column.offsets))) > 1 else len(column[0])
        tree = build(block.column("id").to_numpy(), block.column("label").to_numpy(), matrix(column, width))
        columns = [tree.ids, tree.labels.astype(np.int32), tree.points.ravel(), width, tree.radius,
                   tree.begin.astype(np.int32), tree.end.astype(np.int32)]
        return pa.table({field.split()[0]: [value] for field, value in zip(TREE.split(", "), columns)})

    blocks.repartition(n_blocks, "block").groupBy("block").applyInArrow(plant, TREE).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _each_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Tree, np.ndarray, int]]:
    for batch in batches:
        for i in range(batch.num_rows):
            part = {name: batch.column(name)[i] for name in batch.schema.names}
            values = {name: part[name].values.to_numpy() for name in Tree._fields}
            points = values["points"].reshape(len(values["ids"]), part["width"].as_py())
            yield Tree(**values | {"points": points}), exact_products(points), int(np.einsum("ij,ij->i", points, points).max())


def _fit_width(vector: np.ndarray, width: int) -> np.ndarray:
    """The vector cut or filled with zeros, which changes no product with vectors of that width."""
    return np.pad(vector[:width], (0, max(0, width - len(vector))))


def _search(anchors: list, windows: dict[int, list[int]] | None, count: int, percent: int):
    """A task that searches its trees from each anchor: without windows for positives, else below each positive score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int | None], list[tuple[int, int]]] = {}
        for tree, products, longest in _each_tree(batches):
            for anchor_id, label, point in anchors:
                full = np.array(point, np.int64)
                search = Search(tree, products, longest, _fit_width(full, tree.points.shape[1]))
                if windows is None:
                    wanted = (tree.labels == label) & (tree.ids != anchor_id)
                    best[anchor_id, None] = search.best(wanted, -np.inf, np.inf, best.get((anchor_id, None), []), count)
                    continue
                for score in windows.get(anchor_id, []):
                    key = (anchor_id, score)
                    best[key] = search.best(tree.labels != label, -(-percent * score // 100), score, best.get(key, []), count)
        rows = [(anchor_id, score, other_id, -negated) for (anchor_id, score), found in best.items() for negated, other_id in found]
        columns = dict(zip(("anchor_id", "positive_score", "other_id", "score"), zip(*rows) if rows else [()] * 4))
        names = [field.split()[0] for field in (POSITIVES if windows is None else NEGATIVES).split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(columns[name], pa.int64()) for name in names], names)

    return run


def _first(found: DataFrame, count: int, *keys: str) -> DataFrame:
    """The best rows of all tasks for each key, ranked from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its first positives, the first hard negatives.

    Both tables have a long ``id``, an int ``label`` and a ``point`` of integers, none null. Scores are inner products, higher
    ones first and equal ones by smaller id; shorter vectors count as if filled with zeros. Positives are rows with the anchor's label and
    another id. Negatives have another label and a score from ``percent`` of the positive's up to the positive's
    own, so positives with a negative score have none. Rows that repeat an id are candidates of their own; an
    anchor that occurs twice is searched once. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    folder = workspace(spark, "negatives")
    trees = _trees(vectors, f"{folder}/trees")
    once = anchors.groupBy("id").agg(F.min(F.struct("label", "point")).alias("a")).select("id", "a.*")
    once.write.parquet(f"{folder}/anchors")
    once = spark.read.parquet(f"{folder}/anchors")
    n_parts = max(1, -(-once.count() // ANCHORS_AT_ONCE))
    for part in range(n_parts):
        rows = [tuple(row) for row in once.filter(F.pmod(F.xxhash64("id"), F.lit(n_parts)) == part).collect()]
        near = _first(trees.mapInArrow(_search(rows, None, positives, percent), POSITIVES), positives, "anchor_id")
        near.write.parquet(f"{folder}/positives/part={part}")
        near = spark.read.parquet(f"{folder}/positives/part={part}")
        windows: dict[int, list[int]] = {}
        for row in near.filter("score >= 0").select("anchor_id", "score").distinct().collect():
            windows.setdefault(row.anchor_id, []).append(row.score)
        hard = _first(trees.mapInArrow(_search(rows, windows, negatives, percent), NEGATIVES), negatives, "anchor_id", "positive_score")
        near = near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
        hard.join(near, ["anchor_id", "positive_score"]).select(
            "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{folder}/found/part={part}")
    return spark.read.parquet(f"{folder}/found").drop("part")
