"""Alerts on suspicious transactions while export files land.

A transaction has an alert if the saved fraud model rates it high-risk or the saved
forest flags it.  Each counts once, by the row that deduplication would keep
(``streaming.changes``); if a later row takes its place, the alert is corrected or
withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators.classification import FraudModels
from fraudlens.operators.decision import risk_level
from fraudlens.operators.isolation_forest import IsolationForestModel
from fraudlens.plans.customers import score_both
from fraudlens.schema import KEY
from fraudlens.streaming.batches import start_batches, write_batch
from fraudlens.streaming.changes import OTHERS, row_changes

ALERT_COLUMNS = [KEY, "customer_id", "amount", "fraud_probability", "risk_level", "anomaly_score", "anomaly_label"]


def find_alerts(rows: DataFrame, models: FraudModels, forest: IsolationForestModel) -> DataFrame:
    """The suspicious ones among transaction rows, with what the models say."""
    p, score = F.col("fraud_probability"), F.col("anomaly_score")
    scored = score_both(rows, models, forest, [KEY, "customer_id", "amount"])
    rated = scored.select(
        *[F.col(f"row_{c}").alias(c) for c in ALERT_COLUMNS[:3]], F.round(p, 4).alias("fraud_probability"),
        risk_level(p).alias("risk_level"), score, F.when(score < 0, -1).otherwise(1).cast("int").alias("anomaly_label"))
    return rated.where("risk_level = 'High' or anomaly_label = -1")


def start_alerts(rows: DataFrame, models: FraudModels, forest: IsolationForestModel, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the alert table at ``out`` current from a stream of transaction rows."""
    def alert(changes: DataFrame, batch: int) -> None:
        changes.persist()
        try:
            new = changes.where("sign = 1").select(KEY, F.from_json("row", OTHERS).alias("row")).select(KEY, "row.*")
            replaced = changes.where("sign = -1").select(KEY, F.lit(False).alias("stands"))
            write_batch(find_alerts(new, models, forest).withColumn("stands", F.lit(True))
                        .unionByName(replaced, allowMissingColumns=True), out, batch)
        finally:
            changes.unpersist()

    return start_batches(row_changes(rows), alert, checkpoint, available_now, "update")


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that stand after the last finished micro-batch, also while the stream runs."""
    newest = Window.partitionBy(KEY).orderBy(F.col("batch").desc(), F.col("stands").desc())
    rows = spark.read.parquet(out).withColumn("age", F.row_number().over(newest))
    return rows.where("age = 1 and stands").select(*ALERT_COLUMNS)
