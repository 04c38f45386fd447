"""End-to-end jobs: preprocessing a feed or an export, and training every model.

Preprocessing writes the clean table once and derives every report from the
written table, so the deduplication shuffle runs once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import aggregates as agg
from fraudlens.operators.cleaning import deduplicate
from fraudlens.operators.sampling import stratified_sample
from fraudlens.plans import anomalies, fraud, segments
from fraudlens.plans.common import clean_transactions, model_home, output_home, stored
from fraudlens.plans.ingest import ingest_csv_export
from fraudlens.schema import TRANSACTION_COLUMNS
from fraudlens.session import fresh_dir
from fraudlens.sources.csv_export import parse_lines, read_export_lines
from fraudlens.sources.tables import read_profiles, read_transactions, write_csv, write_parquet, write_report

# Reports by name, each a section of the fraud report.
REPORTS = {
    "fraud_by_type": "transaction_type",
    "fraud_by_payment_method": "payment_method",
    "fraud_by_location": "location",
    "fraud_by_device": "device_type",
    "monthly_trend": "month",
    "daily_trend": "day",
}


def prepare(spark: SparkSession, raw: DataFrame, out: str, with_sample: bool = True,
            sample_target: int = 500_000, seed: int = 42) -> DataFrame:
    """Deduplicate ``raw`` into ``out/clean`` and write every report beside it.

    Outputs: the clean table (Parquet), the summary, four breakdowns and two
    trends (JSON reports), customer profiles (Parquet and header CSV) and,
    optionally, the stratified training sample (Parquet).  Each output replaces
    an earlier one through Spark's commit protocol.
    """
    write_parquet(deduplicate(raw.select(*TRANSACTION_COLUMNS)), f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    write_reports(clean, out)
    if with_sample:
        write_parquet(stratified_sample(clean, sample_target, seed), f"{out}/sample")
    return clean


def write_reports(clean: DataFrame, out: str) -> None:
    """Write the summary, breakdowns, trends and customer profiles of a clean table below ``out``."""
    write_report(agg.summary(clean), f"{out}/summary")
    report = stored(agg.fraud_report(clean), "fraud-report")  # one pass over the table for all six
    for name, section in REPORTS.items():
        write_report(agg.report_section(report, section), f"{out}/{name}")
    profiles = agg.customer_profiles(clean)
    write_parquet(profiles, f"{out}/customer_profiles")
    write_csv(clean.sparkSession.read.parquet(f"{out}/customer_profiles"), f"{out}/customer_profiles_csv")


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the transaction feed: the clean table and all dashboard reports."""
    return prepare(spark, read_transactions(spark, data_dir), output_home(spark, data_dir, "prepare_transactions"))


def prepare_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess raw CSV exports: parse by position, deduplicate, write table and reports."""
    parsed = ingest_csv_export(spark, data_dir).select(*TRANSACTION_COLUMNS)
    return prepare(spark, parsed, output_home(spark, data_dir, "prepare_csv_export"), with_sample=False)


def prepare_csv_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Preprocess all CSV export files below the folder ``root`` into tables and reports at ``out``."""
    parsed = stored(parse_lines(read_export_lines(spark, root)), "typed-export")
    return prepare(spark, parsed, out)


def training_rows_fallback(spark: SparkSession, data_dir: str, max_rows: int = 500_000) -> DataFrame:
    """The saved training sample of the prepared feed, else the first raw rows undeduplicated."""
    sample = f"{output_home(spark, data_dir, 'prepare_transactions')}/sample"
    return fraud.training_rows(spark, sample, data_dir, max_rows)


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud classifiers, segment the profile export and fit the anomaly forest.

    Returns one row per training with where its models and reports went.
    """
    clean = stored(clean_transactions(spark, data_dir), "clean")  # deduplicated once for both trainings
    fraud_home = model_home(spark, data_dir, "fraud")
    models = fraud.train_fraud(spark, data_dir, fraud_home, clean=clean)
    seg_out = output_home(spark, data_dir, "customer_segmentation")
    assigned = segments.segment_profiles(spark, read_profiles(spark, data_dir),
                                         model_home(spark, data_dir, "segments"), seg_out)
    n_customers = assigned.count()
    anomaly_home = model_home(spark, data_dir, "anomaly")
    anomaly_out = output_home(spark, data_dir, "detect_anomalies")
    _, flagged = anomalies.fit_anomalies(spark, clean, anomaly_home, fresh_dir(spark, "anomaly-fit"))
    flagged = anomalies.publish_anomalies(spark, flagged, anomaly_out)
    n_flagged = flagged.where(F.col("anomaly_label") == -1).count()
    rows = [
        ("fraud_classifiers", fraud_home, f"best model {models.best}"),
        ("customer_segmentation", seg_out, f"{n_customers} customers in 4 segments"),
        ("anomaly_detection", anomaly_out, f"{n_flagged} anomalies flagged"),
    ]
    return spark.createDataFrame(rows, "training string, output string, detail string")
