"""Whole modelling jobs over the smallest tables, checked by what their results must satisfy."""

import pytest
from pyspark.sql import functions as F

from fraudlens.plans import anomalies, fraud
from fraudlens.plans.common import clean_transactions, labelled_transactions, output_home
from fraudlens.schema import ANOMALY_FEATURES, KEY


@pytest.fixture(scope="module")
def detected(spark, sf0001):
    return anomalies.detect_anomalies(spark, sf0001)


def test_detected_anomalies_are_the_lowest_scores(spark, sf0001, detected):
    rows = detected.collect()
    flagged = [r["anomaly_score"] for r in rows if r["anomaly_label"] == -1]
    others = [r["anomaly_score"] for r in rows if r["anomaly_label"] == 1]
    assert len(rows) == clean_transactions(spark, sf0001).count() == len(flagged) + len(others)
    assert max(flagged) < min(others) and 0.015 * len(rows) <= len(flagged) <= 0.025 * len(rows) + 1
    out = output_home(spark, sf0001, "detect_anomalies")
    assert sum(r["count"] for r in spark.read.json(f"{out}/histogram").collect()) == len(rows)
    assert spark.read.json(f"{out}/top_anomalies").count() == min(50, len(rows))


def test_saved_forest_scores_new_exports_and_the_overview(spark, sf0001, detected):
    flagged = detected.where("anomaly_label = -1").count()
    assert anomalies.overview_with_anomalies(spark, sf0001).first()["detected_anomalies"] == flagged
    new = anomalies.score_new_anomalies(spark, sf0001)
    assert new.count() > 0 and new.where("anomaly_score is null or anomaly_label not in (-1, 1)").isEmpty()


def test_anomaly_features_are_standardized(spark, sf0001):
    matrix = anomalies.anomaly_feature_matrix(spark, sf0001)
    found = matrix.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ANOMALY_FEATURES for f in (F.avg, F.stddev_pop)]).first()
    for c in ANOMALY_FEATURES:
        assert abs(found[f"avg_{c}"]) < 1e-6 and found[f"stddev_pop_{c}"] == pytest.approx(1, abs=1e-6)


def test_feature_matrix_has_a_full_row_for_each_labelled_transaction(spark, sf0001):
    matrix = fraud.fraud_feature_matrix(spark, sf0001)
    assert matrix.count() == labelled_transactions(spark, sf0001).count()
    assert matrix.where(" or ".join(f"`{c}` is null" for c in matrix.columns if c != KEY)).isEmpty()


@pytest.mark.parametrize("fit", [fraud.fit_logistic_fraud, fraud.fit_tree_fraud])
def test_single_fits_score_the_test_rows(spark, sf0001, fit):
    rows = fit(spark, sf0001)
    labelled = labelled_transactions(spark, sf0001).count()
    assert abs(rows.count() - 0.2 * labelled) <= 2
    assert rows.where("not fraud_probability between 0 and 1").isEmpty()


def test_encoded_requests_have_a_code_in_every_column(spark, sf0001):
    rows = fraud.encode_requests(spark, sf0001)
    valid = fraud.parse_predict_requests(spark, sf0001).where("error is null").count()
    codes = [c for c in rows.columns if c.endswith("_encoded")]
    assert rows.count() == valid and len(codes) == 5
    assert rows.where(" or ".join(f"{c} is null" for c in codes)).isEmpty()
