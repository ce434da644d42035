"""Embedding vectors as integers, so that distances and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS_PER_UNIT = 256
# Larger components could overflow the 64-bit sums of 64 products.
LARGEST = 2**27


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has no null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def to_integers(vector: Column) -> Column:
    """Each component in whole steps of 1/256, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT).cast("long"))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A list column as rows of ``width`` integers; shorter vectors end in zeros."""
    values, offsets = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    if len(values) and max(-int(values.min()), int(values.max())) > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // STEPS_PER_UNIT}, too large for exact sums")
    sizes = np.diff(offsets)
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
