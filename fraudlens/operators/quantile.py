"""Exact and approximate order statistics without a single-task sort.

``exact_percentile`` narrows a band around the wanted rank with
``percentile_approx`` (rank error at most ``n / accuracy``) and counts, and only
sorts once the band is small.  Exact ``percentile`` would buffer every distinct
value of the column in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SORT_LIMIT = 1_000_000
ACCURACY = 100_000


def kth_values(df: DataFrame, col: str, k: int, count: int = 2,
               accuracy: int = ACCURACY, sort_limit: int = SORT_LIMIT) -> list[float]:
    """Values at 0-based ascending ranks ``k .. k + count - 1`` of non-null ``col``."""
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n <= sort_limit:
        return [r["v"] for r in values.orderBy("v").offset(max(0, k)).limit(count).collect()]
    return [_value_at(values, n, rank, accuracy, sort_limit) for rank in range(max(0, k), min(n, k + count))]


def _value_at(values: DataFrame, n: int, rank: int, accuracy: int, sort_limit: int) -> float:
    """The value at one rank.  Rows equal to a bound are counted and left out of the
    next band, so each step gets smaller however many values are equal."""
    while n > sort_limit:
        around = [min(1.0, max(0.0, rank / n + step / accuracy)) for step in (-2.0, 2.0)]
        low, high = values.agg(F.percentile_approx("v", around, accuracy).alias("q")).first()["q"]
        v = F.col("v")
        bands = [v < low, v == low, (v > low) & (v < high), (v == high) & (v > low), v > high]
        counts = values.agg(*[F.count_if(band) for band in bands]).first()
        for band, size, bound in zip(bands, counts, (None, low, None, high, None)):
            if rank < size:
                break
            rank -= size
        if bound is not None:
            return bound
        values, n = values.where(band), size
    return values.orderBy("v").offset(rank).limit(1).first()["v"]


def exact_percentile(df: DataFrame, col: str, q: float) -> float | None:
    """The ``q`` quantile interpolated linearly at position ``(n - 1) * q`` (0-based)."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    pos = Fraction(n - 1) * Fraction(str(q))
    i = math.floor(pos)
    frac = float(pos - i)
    vals = kth_values(df, col, i, 2)
    lo = vals[0]
    hi = vals[1] if len(vals) > 1 else lo
    return lo + (hi - lo) * frac


def approx_percentile(df: DataFrame, col: str, q: float, accuracy: int = 10_000) -> float | None:
    """A value of ``col`` whose rank is within ``n / accuracy`` of ``q * n``."""
    return df.agg(F.percentile_approx(col, q, accuracy).alias("v")).first()["v"]
