"""Anomaly detection jobs: fit the Isolation Forest, score, flag and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fraudlens.operators import aggregates as agg
from fraudlens.operators import isolation_forest as iso
from fraudlens.operators.encoding import StandardScaler
from fraudlens.plans.common import clean_transactions, model_home, output_home, stored
from fraudlens.plans.ingest import clean_export
from fraudlens.schema import ANOMALY_FEATURES, KEY
from fraudlens.session import fresh_dir
from fraudlens.sources.tables import write_parquet, write_report


def anomaly_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven zero-filled features of every clean row, standardized over all clean rows."""
    feats = stored(iso.anomaly_features(clean_transactions(spark, data_dir)), "anomaly-features")
    scaler = StandardScaler.fit(feats, ANOMALY_FEATURES)
    return scaler.transform(feats, ANOMALY_FEATURES).select(KEY, *ANOMALY_FEATURES)


def fit_anomalies(spark: SparkSession, clean: DataFrame, home: str, out: str, trees: int = 100,
                  max_samples: int = 256, seed: int = 42, contamination: float = 0.025):
    """Fit the forest on ``clean`` rows, store raw scores and the offset; returns (model, flagged).

    The investigator's columns ride along with the features, so the flagged
    table already holds what the top-anomaly list shows and needs no join back.
    """
    carry = iso.TOP_COLUMNS + ["is_fraud"]
    feats = iso.anomaly_features(clean, carry)
    write_parquet(feats, f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    scaler = StandardScaler.fit(feats, ANOMALY_FEATURES)
    scaled = scaler.transform(feats, ANOMALY_FEATURES)
    model = iso.fit_forest(scaled, scaler, trees, max_samples, seed)
    keep = [KEY] + ["row_" + c for c in carry if c != KEY]
    write_parquet(model.raw_scores(scaled, keep), f"{out}/raw")
    raw = spark.read.parquet(f"{out}/raw")
    iso.set_offset(model, raw, contamination)
    model.save(spark, home)
    return model, iso.flag(raw, model.offset)


def publish_anomalies(spark: SparkSession, flagged: DataFrame, out: str) -> DataFrame:
    """Write the scores and the anomaly report (summary, 10-bin histogram, top fifty); returns the stored scores."""
    write_parquet(flagged, f"{out}/scores")
    stored_scores = spark.read.parquet(f"{out}/scores")
    write_report(iso.anomaly_summary(stored_scores), f"{out}/summary")
    write_report(iso.score_histogram(stored_scores), f"{out}/histogram")
    write_report(iso.top_anomalies(stored_scores, prefix="row_"), f"{out}/top_anomalies")
    return stored_scores


def detect_anomalies(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Isolation Forest over all clean rows: scores, flags and the anomaly report."""
    home = model_home(spark, data_dir, "anomaly")
    out = output_home(spark, data_dir, "detect_anomalies")
    clean = clean_transactions(spark, data_dir, clean)
    _, flagged = fit_anomalies(spark, clean, home, fresh_dir(spark, "anomaly-fit"))
    flagged = publish_anomalies(spark, flagged, out)
    return flagged.select(KEY, "anomaly_score", "anomaly_label")


def forest_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly view of the scores that ``detect_anomalies`` stored: summary, histogram and top fifty."""
    try:
        scores = spark.read.parquet(f"{output_home(spark, data_dir, 'detect_anomalies')}/scores")
    except AnalysisException:
        raise FileNotFoundError("no anomaly scores: run detect_anomalies first") from None
    return iso.anomaly_report(scores, prefix="row_")


def anomaly_model(spark: SparkSession, data_dir: str) -> iso.IsolationForestModel:
    """The forest that ``detect_anomalies`` saved for ``data_dir``."""
    home = model_home(spark, data_dir, "anomaly")
    if not iso.IsolationForestModel.exists(spark, home):
        raise FileNotFoundError(f"no anomaly forest at {home}: run detect_anomalies first")
    return iso.IsolationForestModel.load(spark, home)


def score_with(model: iso.IsolationForestModel, rows: DataFrame) -> DataFrame:
    """Score transaction rows with a saved forest, its training scaler and offset."""
    feats = iso.anomaly_features(rows)
    raw = model.raw_scores(model.scaled(feats), [KEY])
    return iso.flag(raw, model.offset).select(KEY, "anomaly_score", "anomaly_label")


def score_new_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the clean rows of new CSV exports with the saved forest, without refitting."""
    model = anomaly_model(spark, data_dir)
    return score_with(model, clean_export(spark, data_dir))


def overview_with_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline figures plus the forest's count of anomalous clean rows."""
    model = anomaly_model(spark, data_dir)
    clean = stored(clean_transactions(spark, data_dir), "clean")
    flagged = score_with(model, clean)
    return agg.overview(clean, flagged.select(F.col("anomaly_label")))
