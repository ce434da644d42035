"""Clusters and hard negatives against plain versions, with ties, repeated rows and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleworks.llm import clusters, hard_negatives, vectors

POINTS = "id long, point array<long>"
LABELLED = "id long, label int, point array<long>"


def plain_clusters(points, first, rounds):
    centroids = np.array(first)
    nearest = lambda: ((points[:, None] - centroids[None]) ** 2).sum(2)
    for _ in range(rounds):
        of = nearest().argmin(1)
        centroids = np.array([points[of == c].sum(0) // (of == c).sum() if (of == c).any() else centroids[c] for c in range(len(first))])
    return nearest().argmin(1), nearest().min(1), centroids


@pytest.mark.parametrize("k, width, spread", [(1, 3, 5), (2, 1, 3), (9, 2, 4), (12, 6, 1000)])
def test_clusters_equal_a_plain_version(spark, k, width, spread):
    rng = np.random.default_rng(k)
    points = rng.integers(-spread, spread, (300, width))
    points[100:200] = points[0]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], POINTS).repartition(5)
    placed, centroids = clusters.cluster(table, points[::25][:k].tolist(), 4)
    of, distance, expected = plain_clusters(points, points[::25][:k], 4)
    assert sorted(map(tuple, placed.collect())) == [(i, of[i], distance[i]) for i in range(300)]
    assert centroids == expected.tolist()


def test_a_centroid_without_vectors_stays(spark):
    table = spark.createDataFrame([(1, [0]), (1, [0]), (None, [4])], POINTS)
    placed, centroids = clusters.cluster(table, [[0], [0], [900]], 3)
    assert centroids == [[4], [0], [900]]
    assert sorted(map(tuple, placed.collect()), key=str) == [(1, 1, 0), (1, 1, 0), (None, 0, 0)]


def test_no_vectors_give_no_clusters(spark):
    empty = spark.createDataFrame([], POINTS)
    assert clusters.cluster(empty, [], 5)[0].collect() == []
    assert clusters.cluster(empty, [[1, 2]], 5)[1] == [[1, 2]]


def plain_negatives(rows, anchors):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor_id, label, point in {row[0]: row for row in anchors}.values():
        scored = sorted((-score(point, p), i, other == label) for i, other, p in rows if other != label or i != anchor_id)
        for positive, positive_id, _ in [s for s in scored if s[2]][:5]:
            window = [s for s in scored if not s[2] and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            found += [(anchor_id, positive_id, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(window[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("width, spread, centres", [(2, 3, 1), (5, 40, 6), (16, 200, 12)])
def test_hard_negatives_equal_a_plain_version(spark, monkeypatch, width, spread, centres):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 10)
    rng = np.random.default_rng(width)
    middle = rng.integers(-spread, spread, (centres, width))
    points = middle[rng.integers(0, centres, 600)] * 8 + rng.integers(-3, 4, (600, width))
    points[:200] = points[0]  # one large group of equal vectors
    rows = [(i, int(rng.integers(0, 3)), p.tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, LABELLED)
    mined = hard_negatives.mine(table, table.filter("id % 25 = 0"))
    assert mined.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, mined.collect())) == plain_negatives(rows, rows[::25])


def test_hard_negatives_of_few_odd_rows(spark):
    rows = [(1, 0, [3, 1]), (2, 0, [3]), (3, 1, [3, 0, 7]), (4, 1, []), (5, 2, [-9, 0]), (6, 0, [0, 0])]
    table = spark.createDataFrame(rows, LABELLED)
    assert sorted(map(tuple, hard_negatives.mine(table, table.union(table)).collect())) == plain_negatives(rows, rows)
    none = table.limit(0)
    assert hard_negatives.mine(none, none).collect() == [] and hard_negatives.mine(table, none).collect() == []


def test_vectors_become_integers_only_when_all_components_are_finite(spark):
    rows = [([0.5, -0.001],), ([],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],)]
    table = spark.createDataFrame(rows, "v array<float>").select(vectors.is_finite(F.col("v")).alias("whole"), vectors.to_integers(F.col("v")).alias("i"))
    assert [row.whole for row in table.select("whole").collect()] == [True, True, False, False, False, False]
    assert [row.i for row in table.filter("whole").collect()] == [[128, -1], []]
