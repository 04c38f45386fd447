"""Drift of the fraud models' inputs: whether new transactions still look like those learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.operators.classification import numeric_features
from fraudlens.plans.common import labelled_transactions, stored
from fraudlens.plans.ingest import clean_export
from fraudlens.schema import CATEGORY_COLUMNS, FRAUD_NUMERIC_FEATURES


def _inputs(rows: DataFrame, is_new: bool) -> DataFrame:
    """(feature, number, category, is_new): one row for each model input of each transaction."""
    numbers = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"),
                        F.lit(None).cast("string").alias("category")) for c in FRAUD_NUMERIC_FEATURES]
    categories = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"),
                           F.col(c).alias("category")) for c in CATEGORY_COLUMNS]
    return numeric_features(rows).select(F.inline(F.array(*numbers, *categories)), F.lit(is_new).alias("is_new"))


def measure_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """(feature, old_rows, new_rows, drift) of the fifteen model inputs, 0 for equal distributions.

    The drift of a number is the greatest difference between the shares of old and new rows
    up to any value, that of a category half the sum of the differences between its values'
    shares; null if either set is empty.  Distinct values are counted once, sorted in ranges
    over all tasks, and summed up within each range after the totals of the ranges before it.
    """
    counts = _inputs(old, False).unionByName(_inputs(new, True)).groupBy("feature", "number", "category").agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    ranges = counts.repartitionByRange("feature", "number", "category").withColumn("range", F.spark_partition_id())
    counts = stored(ranges, "value-counts")
    totals = counts.groupBy("feature", "range").agg(F.sum("old").alias("range_old"), F.sum("new").alias("range_new"))
    feature = Window.partitionBy("feature")
    before = feature.orderBy("range")
    totals = totals.select("feature", "range", *[c for s in ("old", "new") for c in (
        F.sum(f"range_{s}").over(feature).alias(f"{s}_rows"),
        (F.sum(f"range_{s}").over(before) - F.col(f"range_{s}")).alias(f"{s}_before"))])
    within = Window.partitionBy("feature", "range").orderBy("number")
    shares = counts.join(totals, ["feature", "range"]).select("feature", "number", "old_rows", "new_rows", *[
        c for s in ("old", "new") for c in (
            F.try_divide(s, f"{s}_rows").alias(f"{s}_share"),
            F.try_divide(F.col(f"{s}_before") + F.sum(s).over(within), f"{s}_rows").alias(f"{s}_up_to"))])
    is_category = F.col("feature").isin(CATEGORY_COLUMNS)
    found = shares.groupBy("feature").agg(
        F.max("old_rows").alias("old_rows"), F.max("new_rows").alias("new_rows"),
        F.max(F.abs(F.col("old_up_to") - F.col("new_up_to"))).alias("of_number"),
        F.sum(F.abs(F.col("old_share") - F.col("new_share")) / 2).alias("of_category"))
    names = old.sparkSession.createDataFrame([(c,) for c in FRAUD_NUMERIC_FEATURES + CATEGORY_COLUMNS], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("old_rows", "new_rows")],
        F.when(~is_category, F.col("of_number")).when(F.col("of_category") > 1, 1.0)  # sums of shares are rounded
        .otherwise(F.col("of_category")).alias("drift"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every model input between the labelled feed and the newly exported transactions."""
    return measure_drift(labelled_transactions(spark, data_dir), clean_export(spark, data_dir))
