"""Clusters of vectors around centroids, by exact k-means in integers.

Each vector carries an upper bound on the distance to its centroid, a lower bound on the distance to
any other, and the number of its second-nearest centroid. When centroids move, the bounds widen by
how far they moved, and a vector whose bounds still don't meet keeps its centroid without any
distance being computed. The others measure both remembered centroids and start from the closer
one, through its neighbours in order of distance, until the next neighbour lies outside a ball that
shrinks with every nearer centroid found. Distances that decide are squared ones of integers, so no
result depends on rounding or on the order of rows.

Only the centroids and their sums pass through the driver: a number that the caller fixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.tables import Steps
from candleworks.llm.vectors import matrix

# Bounds are doubles; they count as apart only beyond this share.
SLACK = 1e-9

STATE = "id long, point array<long>, before int, cluster int, second int, upper double, lower double, distance long"
RESULT = "id long, cluster int, distance long"


class Places(NamedTuple):
    """What is known of each vector: its centroid, the second-nearest, and bounds on the distances to the first and to all others."""

    cluster: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the centroid in the same row."""
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


def widen(places: Places, moved: np.ndarray) -> Places:
    """Bounds that hold after the centroids have moved by the given distances."""
    others = np.full(len(moved), moved.max())
    if len(moved) > 1:
        others[moved.argmax()] = np.partition(moved, -2)[-2]
    return places._replace(upper=places.upper + moved[places.cluster], lower=places.lower - others[places.cluster])


class Centroids:
    """The centroids of one round, with each one's neighbours in order of distance."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        gaps = np.sqrt(np.stack([squared(points, np.broadcast_to(p, points.shape)) for p in points]).astype(float))
        np.fill_diagonal(gaps, -1)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1)
        self.free = self.gaps[:, 1] / 2 if len(points) > 1 else np.full(1, np.inf)

    def assign(self, points: np.ndarray, places: Places) -> Places:
        """The nearest centroid of each point, of equally near ones that with the smaller number.

        Points that have none yet (-1) start from the first two centroids.
        """
        new = places.cluster < 0
        places = places._replace(cluster=np.where(new, 0, places.cluster), second=np.where(new, min(1, len(self.points) - 1), places.second))
        unsure = np.flatnonzero(places.upper * (1 + SLACK) >= np.maximum(places.lower, self.free[places.cluster]))
        cluster, second, upper, lower = (values.copy() for values in places)
        cluster[unsure], second[unsure], near, far = self._search(points[unsure], cluster[unsure], second[unsure])
        upper[unsure], lower[unsure] = np.sqrt(near), np.sqrt(far)
        return Places(cluster, second, upper, lower)

    def _search(self, points: np.ndarray, first: np.ndarray, second: np.ndarray):
        """The two nearest centroids of each point and the squared distances to them, from two guesses."""
        near, far = (squared(points, self.points[guess]) for guess in (first, second))
        swap = (far < near) | ((far == near) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        if len(self.points) == 1:
            return first, second, near, np.full(len(points), np.inf)
        start, guess, start_distance = first.copy(), second.copy(), np.sqrt(near)
        left = np.arange(len(points))
        for rank in range(1, len(self.points)):
            reach = start_distance[left] + np.sqrt(far[left])
            left = left[self.gaps[start[left], rank] <= reach * (1 + SLACK)]
            if not len(left):
                break
            other = self.order[start[left], rank]
            new = other != guess[left]
            rows, other = left[new], other[new]
            found = squared(points[rows], self.points[other])
            nearest = (found < near[rows]) | ((found == near[rows]) & (other < first[rows]))
            nearer = ~nearest & (found < far[rows])
            moved = rows[nearest]
            second[moved], far[moved] = first[moved], near[moved]
            first[moved], near[moved] = other[nearest], found[nearest]
            second[rows[nearer]], far[rows[nearer]] = other[nearer], found[nearer]
        return first, second, near, far


def _reassign(centroids: np.ndarray, moved: np.ndarray, last: bool):
    """A task that places its vectors anew; in the last round it measures all distances too."""
    names = [column.split()[0] for column in STATE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = Centroids(centroids)
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch.column("point"), centroids.shape[1])
            before = batch.column("cluster").to_numpy()
            places = current.assign(points, widen(Places(*(batch.column(c).to_numpy() for c in Places._fields)), moved))
            distance = squared(points, centroids[places.cluster]) if last else np.zeros(len(points), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("point"), pa.array(before, pa.int32()),
                                              pa.array(places.cluster, pa.int32()), pa.array(places.second, pa.int32()),
                                              pa.array(places.upper), pa.array(places.lower), pa.array(distance)], names)

    return run


def _changes(n_centroids: int, width: int):
    """A task that adds up the vectors that came to each centroid and takes off those that left it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_centroids, width + 1), np.int64)
        for batch in batches:
            rows = np.column_stack([matrix(batch.column("point"), width), np.ones(batch.num_rows, np.int64)])
            before = batch.column("before").to_numpy()
            np.add.at(sums, batch.column("cluster").to_numpy(), rows)
            np.subtract.at(sums, before[before >= 0], rows[before >= 0])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_centroids), pa.int32()), pa.array(list(sums))], ["cluster", "sums"])

    return run


def cluster(vectors: DataFrame, first: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """``id``, ``cluster`` and squared ``distance`` of each row of ``vectors``, and the final centroids.

    ``vectors`` has a long ``id`` and a ``point`` of as many integers as each of the ``first`` centroids. In each round
    every vector joins the nearest centroid, and each centroid with vectors moves to their mean, rounded down.
    At the end the vectors are assigned once more. Repeated rows count as often as they occur. Without
    centroids there are no clusters, and no rows.
    """
    spark = vectors.sparkSession
    if not first:
        return spark.createDataFrame([], RESULT), []
    centroids = np.array(first, np.int64)
    k, width = centroids.shape
    steps = Steps(spark, "clusters")
    state = steps.store(vectors.select(
        "id", "point", F.lit(-1).alias("before"), F.lit(-1).alias("cluster"), F.lit(-1).alias("second"),
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"), F.lit(0).cast("long").alias("distance")))
    sums, moved = np.zeros((k, width + 1), np.int64), np.zeros(k)
    for number in range(rounds + 1):
        state = steps.store(state.mapInArrow(_reassign(centroids, moved, number == rounds), STATE))
        if number == rounds:
            break
        changed = state.filter("cluster != before").select("point", "before", "cluster").mapInArrow(
            _changes(k, width), "cluster int, sums array<long>")
        totals = changed.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
        for row in totals.collect():
            sums[row.cluster, row.pos] += row.total
        filled = sums[:, width] > 0
        new = centroids.copy()
        new[filled] = sums[filled, :width] // sums[filled, width:]
        moved, centroids = np.sqrt(squared(new, centroids).astype(float)), new
    return state.select("id", "cluster", "distance"), centroids.tolist()
