"""Shards cut from documents in the order of a Hilbert curve over their metadata.

The curve visits cells that are close in all dimensions one after another. A run of it
covers a small range of each dimension, so the minima and maxima in the files' footers
let readers skip most files whichever dimension they filter by.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.session import workspace

BITS = 4
PARTS = 4096


def _string_cuts(values: DataFrame, name: str, steps: list[float]) -> list[str]:
    """The strings at the given shares of the rows in string order, whole values compared.

    Each distinct value is counted once and sorted with the others over all partitions. Only the
    partitions' totals, one row each, are added up in one place.
    """
    spark = values.sparkSession
    folder = workspace(spark, "values")
    counted = values.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).count()
    counted.orderBy("value").withColumn("run", F.spark_partition_id()).write.parquet(folder)
    counted = spark.read.parquet(folder)
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = counted.groupBy("run").agg(F.sum("count").alias("size")).select(
        "run", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy()).alias("total"))
    upto = F.sum("count").over(Window.partitionBy("run").orderBy("value")) + F.col("before")
    ranked = counted.join(F.broadcast(runs), "run").select("value", "total", upto.alias("upto"))
    cuts = ranked.agg(*(F.min(F.when(F.col("upto") >= F.col("total") * step, F.col("value"))) for step in steps)).first()
    return [cut for cut in cuts if cut is not None]


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def hilbert_index(cells: DataFrame, axes: list[str], bits: int) -> DataFrame:
    """Add ``curve``, the position on the curve of the cell that the axes' integers name.

    Follows J. Skilling, "Programming the Hilbert curve" (2004).
    """
    n = len(axes)
    step = "named_struct('q', {}, 'i', {})"
    undo = [step.format(1 << k, i) for k in range(bits - 1, 0, -1) for i in range(n)]

    def turn(x: Column, s: Column) -> Column:
        q, i, first = s["q"], s["i"], x[0]
        own = F.element_at(x, i + 1)
        hit = own.bitwiseAND(q) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(q - 1)
        new_first = F.when(hit, first.bitwiseXOR(q - 1)).otherwise(first.bitwiseXOR(swap))
        return F.transform(x, lambda value, k: F.when(k == 0, new_first).when((k == i) & ~hit, value.bitwiseXOR(swap)).otherwise(value))

    def untwist(x: Column) -> Column:
        turns = F.lit(0)
        for k in range(bits - 1, 0, -1):
            turns = turns.bitwiseXOR(F.when(x[n - 1].bitwiseAND(1 << k) != 0, (1 << k) - 1).otherwise(0))
        return F.transform(x, lambda value: value.bitwiseXOR(turns))

    def interleave(x: Column) -> Column:
        order = F.expr(f"array({', '.join(step.format(1 << k, i) for k in range(bits - 1, -1, -1) for i in range(n))})")
        return F.aggregate(order, F.lit(0).cast("long"), lambda total, s: total * 2 + F.when(
            F.element_at(x, s["i"] + 1).bitwiseAND(s["q"]) != 0, 1).otherwise(0))

    x = F.array(*(F.col(a).cast("int") for a in axes))
    if undo:
        x = F.aggregate(F.expr(f"array({', '.join(undo)})"), x, turn)
    gray = _bind(x, lambda x: F.array(*(reduce(Column.bitwiseXOR, [x[j] for j in range(i + 1)]) for i in range(n))))
    return cells.withColumn("curve", _bind(_bind(gray, untwist), interleave))


def cut_runs(rows: DataFrame, axes: dict[str, Column], n_shards: int, order: list[str], bits: int = BITS) -> DataFrame:
    """Add ``shard`` and ``slot``: runs along the curve whose row counts differ by one at most.

    ``axes`` names numbers or strings of metadata. Each is quantised at its own quantiles, so
    its steps hold about equally many rows; strings are ordered by all their bytes. Rows of a cell are spread over parts by the hash
    of the ``order`` columns and sorted by these columns; only rows equal in all of them may swap
    places. Nulls in an axis take its lowest step. An empty table gives no rows.
    """
    spark = rows.sparkSession
    folder = workspace(spark, "curve")
    strings = {name for name, value in axes.items() if rows.select(value).schema[0].dataType.typeName() == "string"}
    rows.withColumns({f"_{name}": value if name in strings else value.cast("double") for name, value in axes.items()}
                     ).write.parquet(f"{folder}/rows")
    keyed = spark.read.parquet(f"{folder}/rows")
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    numbers = [name for name in axes if name not in strings]
    found = keyed.agg(F.count("*"), *(F.percentile_approx(f"_{name}", steps, 10_000) for name in numbers)).first()
    total, cuts = found[0], dict(zip(numbers, found[1:])) | {name: _string_cuts(keyed, f"_{name}", steps) for name in strings}
    quantised = {f"_{name}": sum((F.when(F.col(f"_{name}") > cut, 1).otherwise(0) for cut in sorted(set(cuts[name] or []))), F.lit(0))
                 for name in axes}
    cells = keyed.withColumns(quantised)

    names = list(quantised)
    counted = hilbert_index(cells.groupBy(*names).count(), names, bits)  # at most 2**(bits * axes) rows
    parts = F.ceil(F.col("count") * PARTS / F.lit(max(1, total))).cast("int")
    placed = (cells.join(F.broadcast(counted.select(*names, "curve", parts.alias("parts"))), names)
              .withColumn("part", F.pmod(F.xxhash64(*order), "parts")).drop("parts", *names))

    sizes = placed.groupBy("curve", "part").count()  # at most PARTS rows more than there are cells
    before = Window.orderBy("curve", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("curve", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("curve", "part").orderBy(*order)) - 1
    shard = F.expr(f"(rank * {n_shards}) div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return (placed.withColumn("rank", rank).join(F.broadcast(offsets), ["curve", "part"])
            .withColumn("rank", F.col("rank") + F.col("before")).withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("rank") - first).drop("before", "rank", "part"))


def write_shards(sharded: DataFrame, path: str, n_shards: int) -> None:
    """Write a folder of files for each shard, in the order of their slots."""
    (sharded.repartitionByRange(n_shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
