"""Reproducible sampling and splitting that do not depend on partitioning.

Every draw comes from a 53-bit hash of (seed, purpose, row key), so the same
seed and rows give the same result on any cluster layout, and different
purposes (sample, split) stay independent.  No operator ranks a whole class in
one task: exact cut-offs are found from bucket counts and a rank inside one
bucket only.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.schema import KEY, LABEL

HASH_BITS = 53
BUCKET_BITS = 16
COPY_BLOCK = 10_000  # copies of a row that are written out at once


def draw(seed: int, purpose: str, *cols) -> Column:
    """A deterministic 53-bit non-negative integer for the given columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return h.bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def uniform(seed: int, purpose: str, *cols) -> Column:
    """A deterministic uniform value in [0, 1) for the given columns."""
    return draw(seed, purpose, *cols).cast("double") / F.lit(float(1 << HASH_BITS))


def stratified_sample(clean: DataFrame, target: int = 500_000, seed: int = 42,
                      label: str = LABEL, key: str = KEY) -> DataFrame:
    """Keep each row labelled 0 or 1 independently with ``f = min(1, target / N)``.

    ``N`` counts every clean row (all labels); rows with other labels are
    never kept.  Class shares are preserved in expectation.
    """
    n = clean.count()
    if n == 0:
        return clean.where(F.lit(False))
    f = min(1.0, target / n)
    keep = F.col(label).isin(0, 1)
    if f < 1.0:
        keep = keep & (uniform(seed, "sample", F.col(key)) < F.lit(f))
    return clean.where(keep)


def _kth_key(df: DataFrame, k: int, sort_limit: int = 1_000_000, rows: int | None = None) -> tuple | None:
    """The k-th smallest (1-based) sort key ``(__d, __knull, __k)`` of ``df``.

    The 53-bit draws are narrowed level by level: a histogram of 2^16 buckets
    over the current draw range (one partial aggregation, at most 65,536 rows
    back) locates the bucket holding the k-th row, until the range holds at
    most ``sort_limit`` rows; only those are sorted.  ``rows`` is their number, if known.
    """
    if k <= 0:
        return None
    n = df.count() if rows is None else rows
    lo, width_bits = 0, HASH_BITS
    cur = df
    while True:
        if n <= sort_limit or width_bits <= BUCKET_BITS:
            last = (cur.orderBy("__d", "__knull", "__k").offset(k - 1).limit(1)
                    .select("__d", "__knull", "__k").first())
            return None if last is None else tuple(last)
        shift = width_bits - BUCKET_BITS
        bucket = F.shiftright(F.col("__d") - F.lit(lo), shift)
        counts = cur.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).orderBy("b").collect()
        seen = 0
        for row in counts:
            if seen + row["n"] >= k:
                lo = lo + (row["b"] << shift)
                width_bits = shift
                k, n = k - seen, row["n"]
                cur = cur.where((F.col("__d") >= F.lit(lo)) & (F.col("__d") < F.lit(lo + (1 << shift))))
                break
            seen += row["n"]
        else:
            return None


def stratified_split(labelled: DataFrame, test_size: float = 0.2, seed: int = 42,
                     label: str = LABEL, key: str = KEY) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping each class's share in both.

    The test set has exactly ``ceil(test_size * n)`` rows.  Each class gets
    ``floor(test_size * n_c)`` test rows plus one more for the classes with the
    largest remainders, and within a class the rows with the smallest draws
    are the test rows.
    """
    share = Fraction(str(test_size))
    counts = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    n_test = math.ceil(share * total)
    base = {c: math.floor(share * n) for c, n in counts.items()}
    left = n_test - sum(base.values())
    by_remainder = sorted(counts, key=lambda c: (-(share * counts[c] - base[c]), c))
    for c in by_remainder[:left]:
        base[c] += 1
    keyed = labelled.withColumns({
        "__d": draw(seed, "split", F.col(key)),
        "__knull": F.col(key).isNull(),
        "__k": F.coalesce(F.col(key).cast("string"), F.lit("")),
    })
    cond = F.lit(False)
    for c, k in base.items():
        if k <= 0:
            continue
        in_class = F.col(label) == F.lit(c)
        if k >= counts[c]:
            cond = cond | in_class
            continue
        cut = _kth_key(keyed.where(in_class), k, rows=counts[c])
        sort_key = F.struct("__d", "__knull", "__k")
        bound = F.struct(F.lit(cut[0]).cast("bigint").alias("__d"), F.lit(cut[1]).alias("__knull"),
                         F.lit(cut[2]).alias("__k"))
        cond = cond | (in_class & (sort_key <= bound))
    out = keyed.withColumn("split", F.when(cond, "test").otherwise("train"))
    return out.drop("__d", "__knull", "__k")


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, each row a separate item.

    Identical rows are counted once with their multiplicity ``m``; each copy gets
    its own draw, rows whose draw is below a cut-off just above ``n / rows`` are
    kept, and the ``n`` smallest draws win.  Many copies are written out in blocks,
    so that no row holds a long array.  The result depends only on the seed and the rows.
    """
    total = df.count()
    if n >= total:
        return df
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__m"))
    last = F.col("__m") - 1
    blocks = grouped.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / COPY_BLOCK))).alias("__block"))
    start = F.col("__block") * COPY_BLOCK
    copies = blocks.select(*cols, F.explode(F.sequence(start, F.least(start + COPY_BLOCK - 1, last))).alias("__copy"))
    keyed = copies.withColumn("__u", uniform(seed, "rows", *[F.col(c) for c in cols], F.col("__copy")))
    margin = 6.0
    while True:
        cut = min(1.0, (n + margin * math.sqrt(n) + 10) / total)
        candidates = keyed.where(F.col("__u") < F.lit(cut))
        if cut >= 1.0 or candidates.count() >= n:
            break
        margin *= 2
    order = [F.col("__u")] + [F.col(c).asc_nulls_last() for c in cols] + [F.col("__copy")]
    return candidates.orderBy(*order).limit(n).select(*cols)
