"""Customers whose segment changes once newly exported transactions count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import aggregates as agg
from fraudlens.plans.merging import merge_new_exports
from fraudlens.plans.segments import own_customer_profiles, put_into_saved_segments


def compare_segments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Segment and number of transactions of every customer of either table of segmented profiles.

    ``moved`` is true only for a customer with two different segments; null ids are one customer.
    """
    sides = [rows.select("customer_id", "segment", "transaction_count", F.lit(name).alias("side"))
             for name, rows in (("before", before), ("after", after))]
    found = {f"{column}_{name}": F.max(F.when(F.col("side") == name, F.col(column)))
             for column in ("segment", "transaction_count") for name in ("before", "after")}
    both = sides[0].unionByName(sides[1]).groupBy("customer_id").agg(*[c.alias(name) for name, c in found.items()])
    return both.select(
        "customer_id", "segment_before", "segment_after",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("transaction_count_before", "transaction_count_after")],
        F.coalesce(F.col("segment_before") != F.col("segment_after"), F.lit(False)).alias("moved"))


def track_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of the bank's own customers before and after merging the new exports, under
    the segmentation that ``segment_from_transactions`` saved."""
    profiles = own_customer_profiles(spark, data_dir), agg.customer_profiles(merge_new_exports(spark, data_dir))
    return compare_segments(*[put_into_saved_segments(spark, data_dir, p) for p in profiles])
