"""Metrics on hand-made scored rows, checked against brute-force definitions."""

import itertools
import math
import random

from fraudlens.operators.decision import risk_decision


def _counts_frame(spark, tn, fp, fn, tp):
    return spark.createDataFrame([(tn, fp, fn, tp)], "tn long, fp long, fn long, tp long")


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    total = 0.0
    for p, n in itertools.product(pos, neg):
        total += 1.0 if p > n else 0.5 if p == n else 0.0
    return total / (len(pos) * len(neg))


def test_risk_bands_and_decision(spark):
    df = spark.createDataFrame([(0.35,), (0.36,), (0.5,), (0.70,), (0.71,)], "p double")
    rows = risk_decision(df, "p").collect()
    assert [r["risk_level"] for r in rows] == ["Low", "Medium", "Medium", "Medium", "High"]
    assert [r["prediction"] for r in rows] == ["Legitimate", "Legitimate", "Fraud", "Fraud", "Fraud"]
    assert [r["fraud_probability_pct"] for r in rows] == ["35.0%", "36.0%", "50.0%", "70.0%", "71.0%"]


def own_count(rows, flagged, label):
    return sum(f == flagged and y == label for f, y, _ in rows)
