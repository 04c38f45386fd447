"""Continuous fraud scoring of arriving transactions with Structured Streaming.

Transactions land as Parquet files with the feed's schema; every row is scored
with a saved classifier (the best one unless named) exactly as the batch
scoring does, and the result rows are appended to a Parquet table.  Scoring is
a stateless projection, so late rows need no watermark; the checkpoint and the
sink's commit log make restarts neither lose nor repeat a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators.classification import FraudModels, score_table
from fraudlens.schema import TRANSACTION_SCHEMA


def transaction_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of transactions from Parquet files under ``path``."""
    reader = spark.readStream.schema(TRANSACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def start_transaction_scoring(spark: SparkSession, models: FraudModels, path: str, out: str, checkpoint: str,
                              model_name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start scoring transactions landing under ``path`` into the Parquet table at ``out``."""
    scored = score_table(models, transaction_stream(spark, path), model_name)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out)


def score_arrived(spark: SparkSession, models: FraudModels, path: str, out: str, checkpoint: str,
                  model_name: str | None = None) -> None:
    """Score every transaction file that has landed so far, then stop."""
    query = start_transaction_scoring(spark, models, path, out, checkpoint, model_name, available_now=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
