"""Deduplication of the transaction feed and data-quality counts.

Deduplication keeps the first row of each ``transaction_id`` by the other columns
(nulls last).  Rows are sorted once, after the shuffle that brings equal ids together:
ids hardly repeat, so a sort before it removes next to nothing, and where a task reads
a large part of a file it doesn't fit in memory.  Rows without an id may be many and
form one group; only the smallest of them is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.schema import KEY


def deduplicate(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per ``key`` (null keys form one group).

    The survivor is the smallest row by the other columns in table order,
    strings by code point, numbers by value, nulls last.  Values are copied
    unchanged; running it twice changes nothing.
    """
    others = [c for c in df.columns if c != key]
    order = [F.col(c).asc_nulls_last() for c in others]
    rows = df.where(F.col(key).isNotNull()).unionByName(df.where(F.col(key).isNull()).orderBy(*order).limit(1))
    # Unlike a rank, "no row before this one" isn't planned with a sort before the shuffle as well.
    before = F.lag(F.lit(1)).over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("__first", before.isNull()).where("__first").drop("__first")


def labelled(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows whose label is 0 or 1."""
    return df.where(F.col(label).isin(0, 1))


def data_quality_counts(df: DataFrame, key: str = KEY) -> DataFrame:
    """Missing and duplicate entry counts of a feed before deduplication.

    Rows ``rows``, ``repeated_rows``, ``repeated_ids``, ``conflicting_ids`` and
    ``null:<column>`` for every column; one (check, value) row each.  Two
    aggregations: distinct rows with their multiplicity, then per key.
    """
    columns = df.columns
    # 1) distinct rows with multiplicity (nulls compare equal in grouping).
    variants = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    # 2) per key: how many rows and how many different rows.
    per_key = variants.groupBy(key).agg(
        F.sum("__n").alias("__rows"),
        F.count(F.lit(1)).alias("__variants"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("__n")).otherwise(0)).alias(f"__null_{i}")
          for i, c in enumerate(columns)],
    )
    totals = per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("__variants"), F.lit(0)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("__rows"))), F.lit(0)).alias("id_rows"),
        F.count(F.col(key)).alias("distinct_ids"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("__variants") > 1), True)).alias("conflicting_ids"),
        *[F.coalesce(F.sum(f"__null_{i}"), F.lit(0)).alias(f"__null_{i}") for i in range(len(columns))],
    )
    checks = [
        ("rows", F.col("rows")),
        ("repeated_rows", F.col("rows") - F.col("distinct_rows")),
        ("repeated_ids", F.col("id_rows") - F.col("distinct_ids")),
        ("conflicting_ids", F.col("conflicting_ids")),
    ] + [(f"null:{c}", F.col(f"__null_{i}")) for i, c in enumerate(columns)]
    entries = F.array(*[F.struct(F.lit(name).alias("check"), value.cast("bigint").alias("value"))
                        for name, value in checks])
    return totals.select(F.inline(entries))
