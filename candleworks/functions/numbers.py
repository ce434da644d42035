"""Numeric column helpers that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Fixed-point type used to sum doubles exactly. Sums of doubles depend on the
# order of addition; summing their decimal forms does not, so a candle is the
# same whatever the partitioning or arrival order of its trades.
EXACT_SUM_TYPE = "decimal(38,18)"

# Magnitude below which a value's decimal digits are summed exactly. A total of such
# values fits the fixed-point type up to 1e11 rows.
_EXACT_LIMIT = 1e9


def exact_parts(c: Column | str) -> tuple[Column, Column]:
    """A double column in two parts whose sums can be added up again: a fixed-point one and the rest.

    The first holds the first 18 decimals of values below 1e9, as ``decimal(38,18)``. The second holds what
    this type can't: further decimals, larger values, NaN and infinities; it is null where the value is.
    """
    c = F.col(c) if isinstance(c, str) else c
    fixed = F.when(F.abs(c) < F.lit(_EXACT_LIMIT), c.cast(EXACT_SUM_TYPE))
    return fixed, F.when(fixed.isNotNull(), c - fixed.cast("double")).otherwise(c)


def exact_total(fixed: Column, rest: Column) -> Column:
    """The double that the summed parts stand for; null when all values were null."""
    return F.coalesce(fixed.cast("double"), F.lit(0.0)) + rest


def exact_sum(c: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum of a double column, as a double, that keeps very small and very large values.

    The fixed-point parts add up to the same result in any order. Nulls are skipped; all nulls give null.
    With ``over``, the sum of that window.
    """
    sums = [F.sum(part) if over is None else F.sum(part).over(over) for part in exact_parts(c)]
    return exact_total(*sums)


def exact_avg(c: Column | str) -> Column:
    """Order-independent mean of a double column (exact sum over the count)."""
    c = F.col(c) if isinstance(c, str) else c
    return exact_sum(c) / F.count(c)


def round_half_away(c: Column | str, places: int) -> Column:
    """Round half away from zero on the double's shortest decimal form.

    Spark's ``round`` on a double rounds its shortest decimal text, so 1.00005
    gives 1.0001 at four places. NaN and infinities pass through.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, places)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    return F.try_divide(numerator, denominator)


def change_pct(first: Column | str, last: Column | str) -> Column:
    """Open-to-close change in percent, rounded to 4 places; null when open is 0."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return round_half_away(F.try_divide(last - first, first) * F.lit(100), 4)


# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent; or NaN. Empty text, "abc" and "1,25" do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"


def parse_decimal_text(c: Column | str) -> Column:
    """Parse price or quantity text into a double, null when it is not a number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
