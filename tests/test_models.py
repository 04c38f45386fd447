"""Model invariants: clusters, isolation forest, classifiers and saved bundles."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.operators import isolation_forest as iso
from fraudlens.operators.encoding import StandardScaler
from fraudlens.schema import ANOMALY_FEATURES


def _brute_silhouette(x, c):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(n):
        own = c == c[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, c == k].mean() for k in set(c) if k != c[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def _cloud(spark, n=600, outliers=5):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 1, (n, len(ANOMALY_FEATURES)))
    x[:outliers] += 12
    rows = [(f"T{i:04d}", *map(float, r)) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "transaction_id string, " + ", ".join(f"{f} double" for f in ANOMALY_FEATURES))


def test_isolation_forest_ranks_planted_outliers_first(spark):
    df = _cloud(spark)
    scaler = StandardScaler({f: (0.0, 1.0) for f in ANOMALY_FEATURES})
    model = iso.fit_forest(df, scaler, trees=50, max_samples=128, seed=7)
    raw = model.raw_scores(df, ["transaction_id"])
    iso.set_offset(model, raw, 0.025)
    flagged = iso.flag(raw, model.offset).orderBy("anomaly_score").limit(5).collect()
    assert {r["transaction_id"] for r in flagged} == {f"T{i:04d}" for i in range(5)}
    scores = [r["anomaly_score"] for r in iso.flag(raw, model.offset).collect()]
    assert all(-1 < s < 1 for s in scores)
    share = sum(1 for s in scores if s < 0) / len(scores)
    assert 0.015 <= share <= 0.026


def test_isolation_forest_reload_scores_identically(spark, tmp_path):
    df = _cloud(spark, 300, 3)
    scaler = StandardScaler({f: (0.0, 1.0) for f in ANOMALY_FEATURES})
    model = iso.fit_forest(df, scaler, trees=20, max_samples=64, seed=3)
    raw = model.raw_scores(df, ["transaction_id"])
    iso.set_offset(model, raw, 0.025)
    model.save(spark, str(tmp_path / "forest"))
    again = iso.IsolationForestModel.load(spark, str(tmp_path / "forest"))
    a = {r[0]: r[1] for r in iso.flag(raw, model.offset).select("transaction_id", "anomaly_score").collect()}
    raw2 = again.raw_scores(df, ["transaction_id"])
    b = {r[0]: r[1] for r in iso.flag(raw2, again.offset).select("transaction_id", "anomaly_score").collect()}
    assert a == b


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,)], "anomaly_score double")
    rows = iso.score_histogram(df).collect()
    assert len(rows) == 10 and rows[0]["count"] == 1 and rows[-1]["count"] == 1
    assert sum(r["count"] for r in rows) == 2
    const = spark.createDataFrame([(0.2,), (0.2,)], "anomaly_score double")
    rows = iso.score_histogram(const).collect()
    assert rows[0]["bin_start"] == -0.3 and rows[-1]["bin_end"] == 0.7
    assert sum(r["count"] for r in rows) == 2


def test_anomaly_summary_known_case(spark):
    df = spark.createDataFrame([(-1,)] * 12493 + [(1,)] * (499696 - 12493), "anomaly_label int")
    row = iso.anomaly_summary(df, 15_000_000).first()
    assert (row["total_transactions"], row["total_anomalies"], row["anomaly_percentage"]) == (15_000_000, 375018, 2.5)


def test_reloaded_bundle_scores_identically(spark, sf001, fraud_bundle):
    from fraudlens.operators.classification import FraudModels, score_table
    from fraudlens.plans.common import clean_transactions
    models, out = fraud_bundle
    again = FraudModels.load(spark, out)
    clean = clean_transactions(spark, sf001)
    for name in models.models:
        a = sorted(map(tuple, score_table(models, clean, name).collect()), key=repr)
        b = sorted(map(tuple, score_table(again, clean, name).collect()), key=repr)
        assert a == b
    assert again.resolve("random forest") == models.best


def test_the_forest_scores_many_rows_as_mllib_does(spark, fraud_bundle):
    """Rows on a threshold, without a value and of any order; no row passes through MLlib's tree objects."""
    from pyspark.ml.functions import vector_to_array
    from fraudlens.operators.classification import FOREST, forest_nodes
    models, out = fraud_bundle
    rows = spark.read.parquet(f"{out}/matrix/features").limit(2000)
    nodes = forest_nodes(spark, f"{out}/random_forest")
    split = nodes[nodes["feature"] == models.features.index("amount")].iloc[0]
    edge = float(np.nextafter(split["threshold"], -np.inf))
    rows = rows.unionByName(rows.limit(200).withColumn("amount", F.lit(edge)))
    rows = rows.unionByName(rows.limit(200).withColumn("amount", F.lit(None).cast("double")))
    scored = models.score(rows, FOREST)
    assert "RandomForest" not in scored._jdf.queryExecution().toString() and "ArrowEvalPython" in scored._jdf.queryExecution().toString()
    probs = vector_to_array("probability")
    both = models.models[FOREST].transform(models.prepare(scored, FOREST)).select(
        "fraud_probability", "model_fraud", probs[1].alias("p"), (probs[1] > probs[0]).alias("call")).collect()
    assert len(both) == 2400 and len({r["p"] for r in both}) > 100
    assert all(r["fraud_probability"] == r["p"] and r["model_fraud"] == r["call"] for r in both)


def test_fits_read_a_small_table_however_large_the_split_is(spark):
    from fraudlens.plans.fraud import training_sample
    rows = spark.range(0, 20_000, 1, 60).select(F.col("id").cast("string").alias("transaction_id"),
                                                (F.col("id") % 2).cast("int").alias("is_fraud"))
    sample = training_sample(rows, 1_000)
    assert 800 < sample.count() < 1_200 and len(sample.inputFiles()) > 0
    assert sample.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_training_is_bounded_and_a_single_model_reloads(spark, sf0001, tmp_path):
    from fraudlens.operators.classification import TREE, FraudModels
    from fraudlens.plans.fraud import train_fraud
    out = str(tmp_path / "tree")
    row = train_fraud(spark, sf0001, out, [TREE], max_train_rows=500).comparison[0]
    assert 350 < row["train_rows"] < 650 and row["test_rows"] > 0
    again = FraudModels.load(spark, out)
    assert list(again.models) == [TREE] and again.models[TREE].depth > 0


def test_scoring_without_saved_models_names_the_training_job(spark, odd_dir):
    from fraudlens.plans import anomalies, fraud
    with pytest.raises(FileNotFoundError, match="train_fraud_classifiers"):
        fraud.predict_fraud_batch(spark, odd_dir)
    with pytest.raises(FileNotFoundError, match="detect_anomalies"):
        anomalies.score_new_anomalies(spark, odd_dir)


def test_anomaly_scores_follow_the_trees_and_are_computed_once(spark):
    df = _cloud(spark, 200, 3)
    model = iso.fit_forest(df, StandardScaler({f: (0.0, 1.0) for f in ANOMALY_FEATURES}), trees=10, max_samples=64, seed=3)
    trees = [tree.set_index("node") for _, tree in model.nodes.groupby("tree")]

    def path(row, tree):
        node = tree.loc[0]
        while node["feature"] >= 0:
            node = tree.loc[node["left" if row[ANOMALY_FEATURES[int(node["feature"])]] < node["threshold"] else "right"]]
        return node["value"]
    found = {r["transaction_id"]: r["raw"] for r in model.raw_scores(df, ["transaction_id"]).collect()}
    for row in df.limit(20).collect():
        mean = np.mean([path(row, tree) for tree in trees])
        assert found[row["transaction_id"]] == pytest.approx(-2 ** (-mean / iso.average_path([64])[0]))
    low = iso.flag(model.raw_scores(df, ["transaction_id"]), -0.5).where("anomaly_label = -1")
    assert low._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_all_models_score_the_held_out_rows_in_one_pass(spark, fraud_bundle):
    from fraudlens.operators.classification import evaluate
    models, out = fraud_bundle
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def read(label):
        seen.add(1)
        return label
    rows = spark.read.parquet(f"{out}/matrix/features")
    found = evaluate(models, rows, rows.withColumn("is_fraud", read("is_fraud")))
    assert [r["test_rows"] for r in found] == [rows.count()] * 3 and seen.value == rows.count()
