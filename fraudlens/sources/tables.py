"""Parquet, CSV and JSON readers and writers for tables and reports.

Outputs are written with Spark's commit protocol in overwrite mode, so a rerun
replaces an earlier output and a stopped run never leaves a committed half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from fraudlens.schema import PROFILE_SCHEMA, TRANSACTION_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a named Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str, name: str = "bank_txns") -> DataFrame:
    """The transaction feed with its fixed column order and types."""
    df = read_table(spark, data_dir, name)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields])


def read_profiles(spark: SparkSession, data_dir: str, name: str = "cust_profiles") -> DataFrame:
    """Customer profiles with the fixed column order and types."""
    df = read_table(spark, data_dir, name)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in PROFILE_SCHEMA.fields])


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV of transactions, bound by position to the fixed schema."""
    return (spark.read.option("header", True).option("mode", "PERMISSIVE")
            .option("enforceSchema", True).schema(TRANSACTION_SCHEMA).csv(path))


def read_first_profiles(spark: SparkSession, sources: dict[str, str]) -> tuple[str, DataFrame]:
    """The profiles of the first source that exists, and its name.

    ``sources`` gives each name its path in order of preference: header CSV files if it
    ends in ``csv``, else a Parquet table.  Columns are found by name, whatever their
    order; CSV cells that aren't numbers are null.
    """
    for name, path in sources.items():
        try:
            is_csv = path.rstrip("/").endswith("csv")
            found = spark.read.option("header", True).csv(path) if is_csv else spark.read.parquet(path)
        except AnalysisException:  # no such path: the next source is tried
            continue
        return name, found.select([found[f"`{f.name}`"].try_cast(f.dataType).alias(f.name) for f in PROFILE_SCHEMA.fields])
    raise FileNotFoundError("no profile table found: " + ", ".join(sources.values()))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing an earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as header CSV files at ``path``, replacing an earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_report(df: DataFrame, path: str) -> str:
    """Write a bounded report table as JSON lines in one file."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by ``write_report`` with its schema."""
    return spark.read.schema(schema).json(path)
