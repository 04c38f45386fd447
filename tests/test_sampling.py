"""Sampling and splitting: bounds, exact sizes and independence from partitioning."""

import math

from pyspark.sql import functions as F

from fraudlens.operators.cleaning import deduplicate
from fraudlens.operators.sampling import sample_rows, stratified_sample, stratified_split
from fraudlens.sources.tables import read_profiles, read_transactions


def _clean(spark, d):
    return deduplicate(read_transactions(spark, d))


def test_stratified_sample_bounds_and_labels(spark, sf001):
    clean = _clean(spark, sf001)
    n = clean.count()
    target = 5000
    f = target / n
    sample = stratified_sample(clean, target, 42)
    got = {r["is_fraud"]: r["count"] for r in sample.groupBy("is_fraud").count().collect()}
    assert set(got) <= {0, 1}
    for c, n_c in {r["is_fraud"]: r["count"] for r in clean.groupBy("is_fraud").count().collect()}.items():
        if c not in (0, 1):
            continue
        assert abs(got.get(c, 0) - n_c * f) <= 4 * math.sqrt(n_c * f * (1 - f)) + 1
    again = stratified_sample(clean.repartition(5), target, 42)
    assert sorted(r[0] for r in sample.select("transaction_id").collect()) == \
        sorted(r[0] for r in again.select("transaction_id").collect())


def test_stratified_sample_keeps_every_labelled_row_when_small(spark):
    rows = [(f"T{i}", i % 4) for i in range(20)] + [(None, None)]
    df = spark.createDataFrame([(t, 2 if lab == 3 else lab) for t, lab in rows], "transaction_id string, is_fraud int")
    out = stratified_sample(df, 1000, 42)
    assert sorted(r["is_fraud"] for r in out.collect()) == sorted(lab for _, lab in rows if lab in (0, 1))


def test_stratified_split_exact_sizes(spark, sf001):
    rows = _clean(spark, sf001).where(F.col("is_fraud").isin(0, 1)).select("transaction_id", "is_fraud")
    split = stratified_split(rows, 0.2, 42)
    n = rows.count()
    test = split.where(F.col("split") == "test")
    assert test.count() == math.ceil(0.2 * n)
    per_class = {r["is_fraud"]: r["count"] for r in rows.groupBy("is_fraud").count().collect()}
    test_class = {r["is_fraud"]: r["count"] for r in test.groupBy("is_fraud").count().collect()}
    for c, n_c in per_class.items():
        assert abs(test_class.get(c, 0) - 0.2 * n_c) < 1
    again = stratified_split(rows.repartition(3), 0.2, 42).where(F.col("split") == "test")
    assert sorted(r[0] for r in test.select("transaction_id").collect()) == \
        sorted(r[0] for r in again.select("transaction_id").collect())


def test_sample_rows_exact_count_and_repeats(spark, odd_dir):
    profiles = read_profiles(spark, odd_dir)
    total = profiles.count()
    out = sample_rows(profiles, 50, 42)
    assert out.count() == 50
    again = sample_rows(profiles.repartition(4), 50, 42)
    assert sorted(repr(tuple(r)) for r in out.collect()) == sorted(repr(tuple(r)) for r in again.collect())
    assert sample_rows(profiles, total + 10, 42).count() == total


def test_sample_rows_counts_copies_separately(spark):
    df = spark.createDataFrame([(1,)] * 30 + [(2,)] * 5, "x int")
    out = sample_rows(df, 20, 7)
    assert out.count() == 20
    counts = {r["x"]: r["count"] for r in out.groupBy("x").count().collect()}
    assert counts.get(1, 0) <= 30 and counts.get(2, 0) <= 5


def test_kth_key_narrowing_matches_sort(spark):
    from fraudlens.operators.sampling import _kth_key, draw
    df = spark.range(5000).select(F.col("id").cast("string").alias("k")).select(
        draw(7, "t", F.col("k")).alias("__d"), F.lit(False).alias("__knull"), F.col("k").alias("__k"))
    ordered = sorted(tuple(r) for r in df.collect())
    for k in (1, 17, 2500, 5000):
        assert _kth_key(df, k, sort_limit=50) == ordered[k - 1]
