"""Bursts, drift and lost export cells, on made-up rows and on the smallest tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.operators.bursts import find_bursts
from fraudlens.operators.classification import numeric_features
from fraudlens.plans.bursts import TRANSACTION_BURSTS_SQL, transaction_bursts
from fraudlens.plans.common import labelled_transactions
from fraudlens.plans.drift import feature_drift_report, measure_drift
from fraudlens.plans.ingest import clean_export, ingest_csv_export, quarantine_export_lines
from fraudlens.schema import CATEGORY_COLUMNS, FRAUD_NUMERIC_FEATURES, TRANSACTION_SCHEMA
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_bursts_equal_the_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(transaction_bursts(spark, folder), folder, TRANSACTION_BURSTS_SQL)


def test_bursts_pass_midnight_and_end_after_the_gap(spark):
    """Made-up card use: a series over midnight, one that a second ends, and rows that count for nothing."""
    times = [(1, "2025-01-31", "23:50:00", 1.1), (1, "2025-1-31", "23:59:59", None), (1, "2025-02-01", "0:9:59", 2.2),
             (1, "2025-02-01", "00:20:00", 9.0), (1, "2025-02-01", "00:20:00", 9.0),
             (2, "2025-02-30", "10:00:00", 1.0), (2, "2025-02-03", "noon", 1.0), (2, "2025-02-03", None, 1.0),
             (None, "2025-02-03", "10:00:00", 1.0), (None, "2025-02-03", "10:00:00", 1.0), (None, "2025-02-03", "10:00:00", 1.0),
             *[(3, "2025-02-03", "10:00:00", None)] * 3]
    rows = spark.createDataFrame([(*t, 1) for t in times],
                                 "customer_id int, transaction_date string, transaction_time string, amount double, is_fraud int")
    assert sorted(map(tuple, find_bursts(rows).collect())) == [
        (1, "2025-01-31 23:50:00", "2025-02-01 00:09:59", 3, 3.3, 3),
        (3, "2025-02-03 10:00:00", "2025-02-03 10:00:00", 3, None, 3)]
    assert find_bursts(rows.limit(0)).count() == 0


def plain_drift(old, new, feature):
    if feature in CATEGORY_COLUMNS:
        shares = [rows[feature].fillna("(null)").value_counts(normalize=True) for rows in (old, new)]
        return shares[0].subtract(shares[1], fill_value=0).abs().sum() / 2
    a, b = (np.sort(rows[feature].to_numpy(dtype=float)) for rows in (old, new))
    points = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, points, "right") / len(a) - np.searchsorted(b, points, "right") / len(b)).max()


def test_drift_equals_a_plain_comparison(spark, sf0001):
    sides = [numeric_features(rows).select(*FRAUD_NUMERIC_FEATURES, *CATEGORY_COLUMNS).toPandas()
             for rows in (labelled_transactions(spark, sf0001), clean_export(spark, sf0001))]
    report = feature_drift_report(spark, sf0001).collect()
    assert sorted(r["feature"] for r in report) == sorted(FRAUD_NUMERIC_FEATURES + CATEGORY_COLUMNS)
    for row in report:
        assert (row["old_rows"], row["new_rows"]) == tuple(map(len, sides))
        assert row["drift"] == pytest.approx(plain_drift(*sides, row["feature"]), abs=1e-12)


def test_equal_rows_have_no_drift_and_empty_ones_none(spark, odd_dir):
    rows = labelled_transactions(spark, odd_dir)
    assert all(r["drift"] == 0 for r in measure_drift(rows, rows).collect())
    none = measure_drift(rows, rows.limit(0)).collect()
    assert len(none) == 15 and all(r["drift"] is None and r["old_rows"] > 0 == r["new_rows"] for r in none)


def test_quarantine_explains_every_missing_number(spark, sf0001):
    problems = quarantine_export_lines(spark, sf0001)
    assert problems.count() == problems.select("line_id", "problem", "column_name").distinct().count() > 0
    bad = problems.where("problem = 'bad value'").groupBy("column_name").count().collect()
    rows = ingest_csv_export(spark, sf0001)
    nulls = rows.select([F.count_if(F.col(f.name).isNull()).alias(f.name) for f in TRANSACTION_SCHEMA.fields]).first()
    assert all(0 < r["count"] <= nulls[r["column_name"]] for r in bad)
