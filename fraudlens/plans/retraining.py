"""Retrain the fraud models with new exports and compare them with the saved ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import classification as clf
from fraudlens.operators.cleaning import labelled
from fraudlens.operators.encoding import CategoryCodes
from fraudlens.operators.sampling import stratified_sample, stratified_split
from fraudlens.plans.common import labelled_transactions, model_home, stored
from fraudlens.plans.fraud import MAX_TRAIN_ROWS, fraud_models
from fraudlens.plans.ingest import clean_export
from fraudlens.schema import KEY
from fraudlens.sources.tables import read_transactions, write_report

VERSIONS = ["saved", "retrained"]
SCHEMA = ("model string, version string, test_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
          "precision double, recall double, f1 double, roc_auc double, is_best boolean")


def _new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled exported transactions that the feed doesn't have; null ids are one id."""
    known = read_transactions(spark, data_dir).select(F.col(KEY).alias("_id"))
    return labelled(clean_export(spark, data_dir)).join(known, F.col(KEY).eqNullSafe(F.col("_id")), "left_anti")


def _mark_best(rows: list[dict]) -> list[dict]:
    """The highest unrounded F1 is best; on ties the saved version, then the earlier model."""
    def f1(row: dict) -> float:
        return 2 * row["tp"] / (2 * row["tp"] + row["fp"] + row["fn"]) if row["tp"] else 0.0

    best = max(rows, key=f1)  # the first of equal ones
    return [{**row, "is_best": row is best} for row in rows]


def retrain_fraud_models(spark: SparkSession, data_dir: str, settings: dict | None = None,
                         clean: DataFrame | None = None) -> DataFrame:
    """Fit the fraud models again with new exports and compare both versions on rows that neither has seen.

    Each set of rows is split by itself, the feed as it was for the saved models, so their
    training rows stay training rows.  The retrained models are saved apart with their codes,
    scaler and this comparison; the saved ones stay as they are.
    """
    saved, home = fraud_models(spark, data_dir), model_home(spark, data_dir, "retrained_fraud")
    parts = [stratified_split(stored(rows, "labelled"))
             for rows in (labelled_transactions(spark, data_dir, clean), _new_rows(spark, data_dir))]
    rows = stored(parts[0].unionByName(parts[1]), "split-rows")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    codes = CategoryCodes.fit(rows)
    matrix = stored(clf.fraud_feature_matrix(stratified_sample(train, MAX_TRAIN_ROWS), codes), "features")
    retrained = clf.train_models(matrix, codes, settings=settings)
    found = []
    for version, models in zip(VERSIONS, (saved, retrained)):
        features = stored(clf.fraud_feature_matrix(test, models.codes), "features")
        models.comparison = clf.evaluate(models, matrix, features)
        found += [{**row, "version": version} for row in models.comparison]
    found = _mark_best(found)
    retrained.save(spark, home)
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    report = spark.createDataFrame([tuple(row[c] for c in names) for row in found], SCHEMA)
    write_report(report, f"{home}/version_comparison")
    return report
