"""Customers to review: what the segments, labels, forest and classifiers say about each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.rounding import sum_money
from fraudlens.operators import classification as clf
from fraudlens.operators import isolation_forest as iso
from fraudlens.operators.decision import risk_level
from fraudlens.plans.anomalies import anomaly_model
from fraudlens.plans.common import clean_transactions
from fraudlens.plans.fraud import fraud_models
from fraudlens.plans.segments import own_customer_segments
from fraudlens.schema import ANOMALY_FEATURES


def score_both(rows: DataFrame, models: clf.FraudModels, forest: iso.IsolationForestModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` (as ``row_<name>``), the best classifier's ``fraud_probability`` and the
    forest's ``anomaly_score``: both score a row in the same pass over the same features."""
    kept = {f"row_{c}": F.col(c) for c in keep}  # features replace nulls under the columns' own names
    rated = models.score(clf.codes_and_features(models, rows.withColumns(kept)), models.best)
    rated = rated.select(*kept, "fraud_probability", *[F.col(c).cast("double").alias(c) for c in ANOMALY_FEATURES])
    scored = forest.raw_scores(forest.scaled(rated), [*kept, "fraud_probability"])
    return scored.withColumn("anomaly_score", F.col("raw") - F.lit(forest.offset)).drop("raw")


def count_risks(clean: DataFrame, models: clf.FraudModels, forest: iso.IsolationForestModel) -> DataFrame:
    """Per customer: transactions, their value, labelled frauds, anomalies and high-risk ones.
    The counts are combined before the shuffle."""
    scored = score_both(clean, models, forest, ["customer_id", "amount", "is_fraud"])
    return scored.groupBy(F.col("row_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        sum_money("row_amount").cast("double").alias("total_transaction_amount"),
        F.count_if(F.col("row_is_fraud") == 1).alias("fraud_count"),
        F.count_if(F.col("anomaly_score") < 0).alias("anomaly_count"),
        F.count_if(risk_level(F.col("fraud_probability")) == "High").alias("high_risk_count"))


def customer_risk_report(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Segment, frauds, anomalies and high-risk transactions of every customer, from saved models."""
    clean = clean_transactions(spark, data_dir, clean)
    risks = count_risks(clean, fraud_models(spark, data_dir), anomaly_model(spark, data_dir))
    segments = own_customer_segments(spark, data_dir).withColumnRenamed("customer_id", "_customer")
    return risks.join(segments, F.col("customer_id").eqNullSafe(F.col("_customer")), "left").select(
        "customer_id", "segment", "transaction_count", "total_transaction_amount", "fraud_count", "anomaly_count", "high_risk_count")
