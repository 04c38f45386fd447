"""Fraud classification jobs: features, codes, weights, splits, training and scoring.

Training writes the feature matrix once (cutting the lineage before the fits)
and saves a bundle per data folder; scoring jobs load that bundle and never
refit.  Without a saved bundle they raise an error that names the training job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fraudlens.functions.rounding import percent_text
from fraudlens.operators import classification as clf
from fraudlens.operators.decision import prediction, risk_level
from fraudlens.operators.cleaning import labelled
from fraudlens.operators.encoding import CategoryCodes, fit_category_codes
from fraudlens.operators.metrics import threshold_report
from fraudlens.operators.sampling import stratified_sample as draw_sample
from fraudlens.operators.sampling import stratified_split as split_rows
from fraudlens.plans.common import clean_transactions, labelled_transactions, model_home, stored
from fraudlens.plans.ingest import clean_export
from fraudlens.plans.sql_parts import CLEAN_CTE
from fraudlens.schema import CATEGORY_COLUMNS, KEY, LABEL, MODEL_NAMES
from fraudlens.sources.requests import parse_requests
from fraudlens.sources.tables import read_table, read_transactions, write_report


# Rows that the classifiers are fitted on at most: a stratified sample of the
# training split.  Deep forests gain little from more; evaluation uses all test rows.
MAX_TRAIN_ROWS = 500_000


# -- inputs of training ----------------------------------------------------

def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of the five categorical columns, fitted on labelled clean rows."""
    return fit_category_codes(labelled_transactions(spark, data_dir)).select("column_name", "value", "code")


ENCODE_CATEGORIES_SQL = f"""
WITH {CLEAN_CTE},
l AS (SELECT * FROM clean WHERE is_fraud IN (0, 1)),
v AS (""" + "\nUNION\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, coalesce({c}, 'None') AS value FROM l" for c in CATEGORY_COLUMNS) + """)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code FROM v
"""


def fraud_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen ordered fraud features and the label of every labelled clean row."""
    rows = stored(labelled_transactions(spark, data_dir), "labelled")
    return clf.fraud_feature_matrix(rows, CategoryCodes.fit(rows))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the labelled clean rows."""
    return clf.class_weights(labelled_transactions(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
WITH {CLEAN_CTE},
c AS (SELECT is_fraud, count(*) AS rows FROM clean WHERE is_fraud IN (0, 1) GROUP BY is_fraud)
SELECT is_fraud, rows::BIGINT AS rows,
       (SELECT sum(rows) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * rows)::DOUBLE AS weight
FROM c ORDER BY is_fraud
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test assignment of the labelled clean rows, class shares kept."""
    rows = stored(labelled_transactions(spark, data_dir).select(KEY, LABEL), "split-input")
    return split_rows(rows).select(KEY, LABEL, "split")


def stratified_sample(spark: SparkSession, data_dir: str, target: int = 500_000, seed: int = 42) -> DataFrame:
    """The reproducible training sample of about ``target`` labelled clean rows."""
    return draw_sample(stored(clean_transactions(spark, data_dir), "clean"), target, seed)


# -- training --------------------------------------------------------------

def training_sample(train: DataFrame, max_rows: int = MAX_TRAIN_ROWS) -> DataFrame:
    """About ``max_rows`` rows of the training split as a table of its own.

    The fits pass over it many times, and every task of a tree level sends the statistics of
    all nodes: both must depend on the size of the sample, not of the table it is drawn from.
    """
    sample = stored(draw_sample(train, max_rows), "training-sample")
    return sample.coalesce(train.sparkSession.sparkContext.defaultParallelism)


def train_fraud(spark: SparkSession, data_dir: str, out: str, which: list[str] = MODEL_NAMES,
                settings: dict | None = None, clean: DataFrame | None = None,
                max_train_rows: int = MAX_TRAIN_ROWS) -> clf.FraudModels:
    """Train and evaluate the classifiers, save the bundle and its comparison report at ``out``.

    ``clean`` may pass an already deduplicated table; otherwise the feed of
    ``data_dir`` is deduplicated.  The models are fitted on about
    ``max_train_rows`` rows of the training split, or on all of them if it has fewer.
    """
    rows = labelled_transactions(spark, data_dir, clean)
    codes, train, test = clf.prepare_training(rows, f"{out}/matrix")
    train = training_sample(train, max_train_rows)
    models = clf.train_models(train, codes, which, settings)
    models.comparison = clf.evaluate(models, train, test)
    models.save(spark, out)
    write_report(clf.comparison_frame(spark, models.comparison), f"{out}/model_comparison")
    return models


def fraud_models(spark: SparkSession, data_dir: str) -> clf.FraudModels:
    """The bundle that ``train_fraud_classifiers`` saved for ``data_dir``."""
    home = model_home(spark, data_dir, "fraud")
    if not clf.FraudModels.exists(spark, home):
        raise FileNotFoundError(f"no fraud models at {home}: run train_fraud_classifiers first")
    return clf.FraudModels.load(spark, home)


def train_fraud_classifiers(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Train all three classifiers, compare them on held-out rows and mark the best."""
    models = train_fraud(spark, data_dir, model_home(spark, data_dir, "fraud"), clean=clean)
    return clf.comparison_frame(spark, models.comparison)


def _split_matrix(spark: SparkSession, data_dir: str, models: clf.FraudModels, clean: DataFrame | None = None) -> DataFrame:
    """The feature matrix of the feed under the saved codes, split as it was for training."""
    matrix = stored(clf.fraud_feature_matrix(labelled_transactions(spark, data_dir, clean), models.codes), "features")
    return split_rows(matrix)


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved fraud models, evaluated without refitting on the held-out rows of the feed."""
    models = fraud_models(spark, data_dir)
    split = _split_matrix(spark, data_dir, models)
    train = draw_sample(split.where("split = 'train'"), MAX_TRAIN_ROWS)
    return clf.comparison_frame(spark, clf.evaluate(models, train, split.where("split = 'test'")))


EVALUATION_SCHEMA = ("model string, row_set string, rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
                     "accuracy double, precision double, recall double, f1 double, roc_auc double")


def evaluate_saved_models(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The saved fraud models on the held-out rows of the feed and on newly exported labelled
    rows, side by side: whether they still hold.  Nothing is refitted."""
    models = fraud_models(spark, data_dir)
    row_sets = {
        "held_out": _split_matrix(spark, data_dir, models, clean).where("split = 'test'"),
        "new_exports": stored(clf.fraud_feature_matrix(labelled(clean_export(spark, data_dir)), models.codes), "features"),
    }
    names = [c.split()[0] for c in EVALUATION_SCHEMA.split(", ")]
    found = [{**row, "row_set": name, "rows": row["test_rows"]} for name, rows in row_sets.items()
             for row in clf.evaluate(models, rows, rows)]
    return spark.createDataFrame([tuple(row[c] for c in names) for row in found], EVALUATION_SCHEMA)


def fraud_threshold_report(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Frauds caught and false alarms of each saved model on the held-out rows, at every
    threshold from 0 to 100 percent.  All models score a row in the same pass."""
    models = fraud_models(spark, data_dir)
    rows, columns = clf.score_with_all(models, _split_matrix(spark, data_dir, models, clean).where("split = 'test'"))
    scores = [F.struct(F.lit(name).alias("model"), F.col(column).alias("fraud_probability")) for name, column in columns.items()]
    return threshold_report(rows.select(LABEL, "amount", F.inline(F.array(*scores))))


def _fit_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    out = model_home(spark, data_dir, name.lower().replace(" ", "_"))
    rows = labelled_transactions(spark, data_dir)
    codes, train, test = clf.prepare_training(rows, f"{out}/matrix")
    models = clf.train_models(training_sample(train), codes, [name])
    models.save(spark, out)
    return clf.test_predictions(models, test, name)


def fit_logistic_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the balanced logistic regression and score the held-out test rows."""
    return _fit_one(spark, data_dir, clf.LOGISTIC)


def fit_tree_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the balanced depth-12 decision tree and score the held-out test rows."""
    return _fit_one(spark, data_dir, clf.TREE)


def fit_forest_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the balanced 100-tree random forest and score the held-out test rows."""
    return _fit_one(spark, data_dir, clf.FOREST)


# -- scoring ---------------------------------------------------------------

def score_transactions(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """Score every clean transaction with the saved model (the best unless named)."""
    models = fraud_models(spark, data_dir)
    return clf.score_table(models, clean_transactions(spark, data_dir), model_name)


def parse_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields, defaults and errors of the raw prediction requests."""
    return parse_requests(read_table(spark, data_dir, "predict_requests"))


def _request_features(parsed: DataFrame) -> DataFrame:
    valid = parsed.where(F.col("error").isNull())
    return clf.numeric_features(valid)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten numeric fraud features of every valid request, nulls as 0."""
    feats = _request_features(parse_predict_requests(spark, data_dir))
    return feats.select("request_id", "received_at", *clf.FEATURE_TYPES)


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of valid requests, from codes fitted on labelled transactions."""
    codes = CategoryCodes.fit(labelled_transactions(spark, data_dir))
    valid = parse_predict_requests(spark, data_dir).where(F.col("error").isNull())
    return codes.transform(valid).select("request_id", "received_at",
                                         *[f"{c}_encoded" for c in codes.columns])


RESULT_COLUMNS = ["request_id", "received_at", "model_used", "fraud_probability", "fraud_probability_pct",
                  "prediction", "risk_level", "error"]


def score_requests(models: clf.FraudModels, parsed: DataFrame) -> DataFrame:
    """Score parsed requests; each row uses its requested model or the best one.

    Rows are split by model and each part is scored once, so the work stays a
    projection per row.  Invalid rows keep their error and get null results.
    """
    best = models.best
    valid = parsed.where(F.col("error").isNull())
    chosen = F.coalesce(F.when(F.col("model_requested").isin(*models.models), F.col("model_requested")),
                        F.lit(best))
    feats = models.codes.transform(clf.numeric_features(valid)).withColumn("__model", chosen)
    parts = []
    for name in models.models:
        scored = models.score(feats.where(F.col("__model") == name), name)
        p = F.col("fraud_probability")
        parts.append(scored.select(
            "request_id", "received_at", F.lit(name).alias("model_used"),
            F.round(p, 4).alias("fraud_probability"), percent_text(p).alias("fraud_probability_pct"),
            prediction(p, F.col("model_fraud")).alias("prediction"), risk_level(p).alias("risk_level"),
            F.lit(None).cast("string").alias("error")))
    invalid = parsed.where(F.col("error").isNotNull()).select(
        "request_id", "received_at", F.lit(None).cast("string").alias("model_used"),
        F.lit(None).cast("double").alias("fraud_probability"),
        F.lit(None).cast("string").alias("fraud_probability_pct"),
        F.lit(None).cast("string").alias("prediction"), F.lit(None).cast("string").alias("risk_level"), "error")
    out = invalid
    for part in parts:
        out = out.unionByName(part)
    return out.select(*RESULT_COLUMNS)


def predict_fraud_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a batch of prediction requests with the saved models."""
    models = fraud_models(spark, data_dir)
    parsed = stored(parse_predict_requests(spark, data_dir), "parsed-requests")  # once for all models
    return score_requests(models, parsed)


def training_rows(spark: SparkSession, sample_path: str | None, data_dir: str,
                  max_rows: int = 500_000) -> DataFrame:
    """The saved training sample when it exists, else the first ``max_rows`` raw rows."""
    if sample_path:
        try:
            sample = spark.read.parquet(sample_path)
            sample.schema
            return sample
        except AnalysisException:
            pass
    return read_transactions(spark, data_dir).limit(max_rows)

