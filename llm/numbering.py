"""Running totals and gapless numbers over tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def place(rows: DataFrame, part: str, order: list[Column], size: Column, name: str,
          group: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the total of ``size`` over all earlier rows of the group.

    Rows are in order of ``part``, then ``order``.  Only the totals of the parts
    are lined up in one window; the rows themselves are lined up part by part, so
    a group may hold any share of the table if its parts are small.  ``part`` and
    ``group`` hold no nulls.
    """
    keys = [*group, part]
    totals = rows.groupBy(*keys).agg(F.sum(size).alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy(*group).orderBy(part)) - F.col("_sum")
    inside = F.sum(size).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - size
    return (rows.join(totals.select(*keys, earlier.alias("_before")), keys)
            .withColumn(name, (F.col("_before") + inside).cast("long")).drop("_before"))
