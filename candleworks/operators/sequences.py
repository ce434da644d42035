"""Order-based operators that stay balanced when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a hot symbol becomes one huge task, and a window without any
partition moves the whole table into one task. These helpers split the order
axis into fixed-width buckets instead. Work inside a bucket is bounded by the
bucket width (for distinct integer orders) and the per-bucket summaries, one
row per bucket, carry the result across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket widths for the order columns used in this library.
ID_BUCKET = 1 << 20                 # trade ids and topic offsets
DAY_MICROS = 86_400 * 1_000_000     # window starts, as epoch microseconds
SECOND_MICROS = 1_000_000
HOUR_MICROS = 3_600 * 1_000_000


def _bucket(c: Column, width: int) -> Column:
    return F.floor(c / F.lit(width)).cast("long")


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> list[Column]:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def previous_in_order(df: DataFrame, keys: list[str], order: str, width: int,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Attach the previous row's order value (and carried columns) within ``keys``.

    ``df`` must be distinct on ``keys + [order]`` and ``order`` must be a long.
    Adds ``prev_<order>`` and ``prev_<c>`` for each carried column, null for
    the first row of a key. Rows of one key are split into buckets of
    ``width`` order values; each bucket is ordered on its own and a bucket's
    first row takes the last row of the nearest earlier non-empty bucket.
    """
    o = F.col(order)
    b = df.withColumn("_bucket", _bucket(o, width))
    inner_w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    inner = b.select(
        "*",
        F.lag(o).over(inner_w).alias("_prev_in"),
        *[F.lag(c).over(inner_w).alias(f"_prev_in_{c}") for c in carry],
    )
    summary = b.groupBy(*keys, "_bucket").agg(
        F.max(o).alias("_last"),
        *[F.max_by(c, order).alias(f"_last_{c}") for c in carry],
    )
    # One row per non-empty bucket: bounded by the order span, not the rows.
    bucket_w = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_k_bucket"),
        F.lag("_last").over(bucket_w).alias("_prev_b"),
        *[F.lag(f"_last_{c}").over(bucket_w).alias(f"_prev_b_{c}") for c in carry],
    )
    cond = [inner[k].eqNullSafe(summary[f"_k_{k}"]) for k in keys] + [inner["_bucket"] == summary["_k_bucket"]]
    joined = inner.join(summary, cond, "left")
    first_in_bucket = F.col("_prev_in").isNull()
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(first_in_bucket, F.col("_prev_b")).otherwise(F.col("_prev_in")).alias(f"prev_{order}"),
        *[F.when(first_in_bucket, F.col(f"_prev_b_{c}")).otherwise(F.col(f"_prev_in_{c}")).alias(f"prev_{c}")
          for c in carry],
    )


def max_before(points: DataFrame, order: str, value: str,
               fine: int = SECOND_MICROS, coarse: int = HOUR_MICROS) -> DataFrame:
    """For each distinct ``order`` value, the largest ``value`` at strictly smaller orders.

    ``points`` must be distinct on ``order`` (a long). Returns ``order`` and
    ``prior_max`` (null for the first point). Three levels keep every window
    bounded: points within a ``fine`` bucket, fine buckets within a ``coarse``
    bucket, and coarse buckets overall; the last level has one row per coarse
    bucket of the order span, not per row of data.
    """
    before = (Window.unboundedPreceding, -1)
    p = points.select(
        F.col(order), F.col(value),
        _bucket(F.col(order), fine).alias("_b1"),
        _bucket(F.col(order), coarse).alias("_b2"),
    )
    level1 = p.select(
        order, "_b1", "_b2",
        F.max(value).over(Window.partitionBy("_b1").orderBy(order).rowsBetween(*before)).alias("_p1"),
    )
    fine_buckets = p.groupBy("_b1", "_b2").agg(F.max(value).alias("_m1"))
    level2 = fine_buckets.select(
        F.col("_b1").alias("_j1"), "_m1", F.col("_b2").alias("_g2"),
        F.max("_m1").over(Window.partitionBy("_b2").orderBy("_b1").rowsBetween(*before)).alias("_p2"),
    )
    coarse_buckets = fine_buckets.groupBy("_b2").agg(F.max("_m1").alias("_m2"))
    level3 = coarse_buckets.select(
        F.col("_b2").alias("_j2"),
        F.max("_m2").over(Window.orderBy("_b2").rowsBetween(*before)).alias("_p3"),
    )
    out = (
        level1.join(level2.select("_j1", "_p2"), level1["_b1"] == F.col("_j1"), "left")
        .join(level3, level1["_b2"] == F.col("_j2"), "left")
    )
    return out.select(order, F.greatest("_p1", "_p2", "_p3").alias("prior_max"))


def rank_in_order(df: DataFrame, keys: list[str], order: str, width: int = ID_BUCKET,
                  max_rank: int | None = None) -> DataFrame:
    """1-based rank of each row by ``order`` within ``keys`` (``df`` distinct on them).

    Rows are ranked inside their bucket and shifted by the row count of all
    earlier buckets of the key. With ``max_rank``, buckets that start beyond
    it are dropped before the in-bucket sort, so a deep backlog costs only the
    rows that can still be ranked within it.
    """
    o = F.col(order)
    b = df.withColumn("_bucket", _bucket(o, width))
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    bucket_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_k_bucket"),
        F.coalesce(F.sum("_n").over(bucket_w), F.lit(0)).alias("_offset"),
    )
    if max_rank is not None:
        offsets = offsets.filter(F.col("_offset") < max_rank)
    cond = [b[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys] + [b["_bucket"] == offsets["_k_bucket"]]
    joined = b.join(offsets, cond, "inner")
    inner_w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    ranked = joined.select(*[F.col(c) for c in df.columns],
                           (F.col("_offset") + F.row_number().over(inner_w)).alias("rank"))
    if max_rank is not None:
        ranked = ranked.filter(F.col("rank") <= max_rank)
    return ranked
