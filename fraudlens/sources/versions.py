"""A transaction table that is changed in versions, in parts by id hash.

``home/data`` holds folders of rows, each partitioned by bucket (the hash of the
transaction id).  ``home/versions`` lists, for every version, the folders that make up
each bucket.  A version counts from the moment its list appears, which is one file, so
readers see either the old table or the new one; what a stopped run has written before
that is never read.  One writer at a time may change a table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fraudlens.schema import KEY, TRANSACTION_SCHEMA

LIST_SCHEMA = "version long, buckets int, reports string, bucket int, folder string"


@dataclass
class Version:
    """The folders of each bucket (relative to the table's home) and the reports of one version."""

    number: int = 0
    buckets: int = 64
    reports: str = ""
    folders: dict[int, list[str]] = field(default_factory=dict)


def bucket_of(version: Version, key: str = KEY) -> Column:
    """The bucket of each id; all null ids share one."""
    return F.pmod(F.xxhash64(key), F.lit(version.buckets)).cast("int")


def latest_version(spark: SparkSession, home: str) -> Version | None:
    """The newest version of the table at ``home``, None if there is none yet."""
    try:
        lists = spark.read.schema(LIST_SCHEMA).parquet(f"{home}/versions")
        newest = lists.agg(F.max("version")).first()[0]
    except AnalysisException:  # no such folder
        return None
    if newest is None:
        return None
    found = None
    for row in lists.where(F.col("version") == newest).orderBy("bucket", "folder").collect():  # a few rows for each bucket
        found = found or Version(row["version"], row["buckets"], row["reports"])
        if row["bucket"] is not None:
            found.folders.setdefault(row["bucket"], []).append(row["folder"])
    return found


def read_version(spark: SparkSession, home: str, version: Version, buckets: set[int] | None = None) -> DataFrame:
    """The rows of a version, or only those of some buckets."""
    paths = [f"{home}/{folder}/bucket={bucket}" for bucket, folders in version.folders.items()
             if buckets is None or bucket in buckets for folder in folders]
    if not paths:
        return spark.createDataFrame([], TRANSACTION_SCHEMA)
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(*paths)


def write_rows(rows: DataFrame, home: str, version: Version, folder: str) -> None:
    """Write rows as a new folder; large buckets are split among tasks and small ones share a task."""
    keyed = rows.withColumn("bucket", bucket_of(version)).hint("rebalance", "bucket")
    keyed.write.partitionBy("bucket").parquet(f"{home}/{folder}")


def publish(spark: SparkSession, home: str, version: Version) -> None:
    """Make ``version`` the one that readers get."""
    rows = [(version.number, version.buckets, version.reports, bucket, folder)
            for bucket, folders in version.folders.items() for folder in folders]
    rows = rows or [(version.number, version.buckets, version.reports, None, None)]
    spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{home}/versions")
