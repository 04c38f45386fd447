"""Ingestion jobs for raw CSV export lines and the preprocessing of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.cleaning import deduplicate
from fraudlens.plans.common import output_home, stored
from fraudlens.schema import TRANSACTION_COLUMNS
from fraudlens.sources.csv_export import find_problems, parse_lines
from fraudlens.sources.tables import read_table, write_parquet


def ingest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every data line of the export files (bad cells null), from the
    Parquet table that they are written to."""
    return stored(parse_lines(read_table(spark, data_dir, "txn_csv_lines")), "typed-export")


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed export rows deduplicated on transaction_id (15 columns)."""
    return deduplicate(ingest_csv_export(spark, data_dir).select(*TRANSACTION_COLUMNS))


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of the export files that parsing passes over in silence, with its line,
    for the sender to correct; kept as a quarantine table that each run replaces."""
    lines = read_table(spark, data_dir, "txn_csv_lines").select("line_id", "source_file", "line_no", "line")
    found = find_problems(lines).select("line_id", "source_file", "line_no", "problem", "column_name", "value", "line")
    out = f"{output_home(spark, data_dir, 'quarantine_export_lines')}/problems"
    write_parquet(found, out)
    return spark.read.parquet(out)
