"""Shared inputs of the named jobs: the clean table, labelled rows and model homes."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.cleaning import deduplicate, labelled
from fraudlens.session import fresh_dir, job_dir
from fraudlens.sources.tables import read_transactions


def clean_transactions(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The deduplicated transaction table (one row per transaction_id).

    Jobs that run one after another pass each other the table as ``clean``, so that the
    feed is deduplicated once for all of them.
    """
    return deduplicate(read_transactions(spark, data_dir)) if clean is None else clean


def labelled_transactions(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean rows whose label is 0 or 1."""
    return labelled(clean_transactions(spark, data_dir, clean))


def data_tag(data_dir: str) -> str:
    """A short, stable folder name for everything derived from one data folder."""
    norm = os.path.normpath(data_dir)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(norm)) or "data"
    return f"{base}-{digest}"


# Bumped whenever the saved layout of a model bundle changes.
MODEL_LAYOUT = "v3"


def model_home(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Where the models of ``kind`` trained on ``data_dir`` are kept."""
    return job_dir(spark, "models", MODEL_LAYOUT, data_tag(data_dir), kind)


def output_home(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a job writes its tables and reports for ``data_dir``."""
    return job_dir(spark, "outputs", data_tag(data_dir), job)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the work folder and return the stored table.

    Jobs that pass over an input several times (counts, cut-offs, then the
    result) read the stored copy instead of recomputing its lineage, such as
    the deduplication shuffle; the written table also survives lost executors.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
