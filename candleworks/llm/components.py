"""Connected components of a graph held in tables.

Each round, every node takes the name of whichever of itself and its neighbours has
the lowest hash, and edges are rewritten to the new names. Stars collapse in one round,
and a chain loses a constant share of its edges, so the rounds grow with the logarithm
of the longest path. Each round's tables are written to the shared folder, so lost
executors cost no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.session import workspace


def connected_components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for each node with an edge.

    Edges have no direction. Repeated edges, loops and edges with a null end change nothing.
    """
    spark = edges.sparkSession
    folder = workspace(spark, "components")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    a, b = F.col("a"), F.col("b")
    left = stored(edges.select(F.col(first).alias("a"), F.col(second).alias("b")).filter(a != b)
                  .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "edges-0")
    names, number = None, 0
    while not left.isEmpty():
        ranked = lambda node: F.struct(F.xxhash64(node, F.lit(number)).alias("rank"), node.alias("node"))
        both = left.union(left.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(ranked(b)).alias("other"))
        renamed = stored(lowest.select(a.alias("node"), F.least("other", ranked(a)).getField("node").alias("name")), f"names-{number}")
        if names is None:
            names = renamed
        else:
            newer = renamed.select(F.col("node").alias("name"), F.col("name").alias("newer"))
            names = stored(names.join(newer, "name", "left").select("node", F.coalesce("newer", "name").alias("name")), f"all-{number}")
        of = lambda end: renamed.select(F.col("node").alias(end), F.col("name").alias(f"{end}_name"))
        na, nb = F.col("a_name"), F.col("b_name")
        number += 1
        left = stored(left.join(of("a"), "a").join(of("b"), "b").filter(na != nb)
                      .select(F.least(na, nb).alias("a"), F.greatest(na, nb).alias("b")).distinct(), f"edges-{number}")
    if names is None:
        return left.select(a.alias("node"), b.alias("component"))
    smallest = names.groupBy("name").agg(F.min("node").alias("component"))
    return names.join(smallest, "name").select("node", "component")
