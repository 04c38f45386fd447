"""Continuous scoring of prediction requests with Structured Streaming.

Requests arrive as Parquet files of raw rows.  Each micro-batch is read and parsed
once, scored with the saved models exactly as in the batch job and appended to a
Parquet table.  No row depends on others, so late rows need no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators.classification import FraudModels
from fraudlens.plans.fraud import score_requests
from fraudlens.sources.requests import parse_requests
from fraudlens.streaming.batches import start_batches, write_batch

REQUEST_SCHEMA = ("request_id bigint, sent_at timestamp, received_at timestamp, model string, body string")


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of raw requests from Parquet files under ``path``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def start_request_scoring(spark: SparkSession, models: FraudModels, path: str, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start scoring requests landing under ``path`` into the Parquet table at ``out``."""
    def score(requests: DataFrame, batch: int) -> None:
        parsed = parse_requests(requests).persist()  # shared by all models
        try:
            write_batch(score_requests(models, parsed), out, batch)
        finally:
            parsed.unpersist()

    return start_batches(request_stream(spark, path), score, checkpoint, available_now)


def score_available(spark: SparkSession, models: FraudModels, path: str, out: str, checkpoint: str) -> None:
    """Score every request file that has landed so far, then stop; a failed stream raises its error."""
    start_request_scoring(spark, models, path, out, checkpoint).awaitTermination()
