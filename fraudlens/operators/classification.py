"""Fraud classifiers: feature matrix, class weights, training, evaluation and scoring.

Three class-balanced MLlib models are trained on one stratified split:
logistic regression on standardized features, a decision tree of depth 12 and
a random forest of 100 trees of depth 15.  The category codes are fitted on all
labelled rows and the scaler on training rows only.  A saved bundle holds the
models, codes, scaler, feature order and the comparison, and scoring reloads it
without refitting.
"""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fraudlens.functions.features import with_transaction_features
from fraudlens.operators.encoding import CategoryCodes, StandardScaler
from fraudlens.operators.decision import prediction, risk_level
from fraudlens.operators.metrics import confusion_counts, roc_auc_value
from fraudlens.operators.sampling import stratified_split
from fraudlens.operators.tree_walk import PackedTrees
from fraudlens.schema import FRAUD_FEATURES, KEY, LABEL, MODEL_NAMES
from fraudlens.session import fresh_dir

FEATURE_TYPES = {
    "amount": "double", "balance_before": "double", "balance_after": "double", "balance_change": "double",
    "hour": "int", "day_of_week": "int", "day_of_month": "int", "is_unusual_time": "int",
    "zero_balance_after": "int", "amount_to_balance_ratio": "double",
}
LOGISTIC, TREE, FOREST = MODEL_NAMES
_DIRS = {LOGISTIC: "logistic_regression", TREE: "decision_tree", FOREST: "random_forest"}
_LOADERS = {LOGISTIC: LogisticRegressionModel, TREE: DecisionTreeClassificationModel,
            FOREST: RandomForestClassificationModel}


def numeric_features(df: DataFrame) -> DataFrame:
    """Add the ten numeric fraud features, nulls replaced by 0."""
    feats = with_transaction_features(df)
    return feats.withColumns({c: F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)) for c, t in FEATURE_TYPES.items()})


def fraud_feature_matrix(labelled: DataFrame, codes: CategoryCodes, key: str = KEY,
                         label: str = LABEL) -> DataFrame:
    """key, label and the fifteen fraud features in model order (unscaled, no nulls)."""
    feats = codes.transform(numeric_features(labelled))
    return feats.select(key, label, *FRAUD_FEATURES)


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Per class present: rows and the balanced weight ``n / (k * n_c)``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    rows = counts.collect()  # one row per class
    n = sum(r["rows"] for r in rows)
    k = len(rows)
    spark = train.sparkSession
    data = [(r[label], r["rows"], n / (k * r["rows"])) for r in rows]
    return spark.createDataFrame(data, f"{label} int, rows bigint, weight double").orderBy(label)


def weight_column(weights: DataFrame, label: str = LABEL) -> Column:
    """The class weight of each row as a literal expression (no join)."""
    expr = F.lit(0.0)
    for r in weights.collect():
        expr = F.when(F.col(label) == r[label], F.lit(r["weight"])).otherwise(expr)
    return expr


def _assemble(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol=out, handleInvalid="keep").transform(df)


class _SavedModels(dict):
    """Model name to fitted model, each read from storage on first use."""

    def __init__(self, paths: dict[str, str]):
        super().__init__({name: None for name in paths})
        self.paths = paths

    def __getitem__(self, name):
        model = super().__getitem__(name)
        if model is None:
            model = _LOADERS[name].load(self.paths[name])
            super().__setitem__(name, model)
        return model

    def items(self):
        return [(name, self[name]) for name in self]


def forest_nodes(spark: SparkSession, path: str) -> pd.DataFrame:
    """The trees of a saved random forest for ``PackedTrees``, with the share of each class in a node."""
    node = spark.read.parquet(f"{path}/data").select(F.col("treeID").alias("tree"), "nodeData.*")
    stats = F.col("impurityStats")
    total = F.aggregate(stats, F.lit(0.0), lambda a, b: a + b)
    shares = [F.coalesce(F.try_divide(F.get(stats, F.lit(c)), total), F.lit(0.0)).alias(f"share_{c}") for c in (0, 1)]
    nodes = node.select("tree", F.col("id").alias("node"), F.col("split.featureIndex").alias("feature"),
                        F.coalesce(F.get("split.leftCategoriesOrThreshold", F.lit(0)), F.lit(0.0)).alias("threshold"),
                        F.col("leftChild").alias("left"), F.col("rightChild").alias("right"), *shares)
    nodes = nodes.toPandas().sort_values(["tree", "node"])  # bounded by trees and depth
    # MLlib also sends a row left whose feature equals the threshold.
    return nodes.assign(threshold=np.nextafter(nodes["threshold"], np.inf))


class FraudModels:
    """The fitted bundle: models by name, codes, scaler and the comparison rows."""

    def __init__(self, models: dict, codes: CategoryCodes, scaler: StandardScaler,
                 comparison: list[dict] | None = None, features: list[str] = FRAUD_FEATURES):
        self.models = models
        self.codes = codes
        self.scaler = scaler
        self.comparison = comparison or []
        self.features = features
        self._forest = None

    @property
    def best(self) -> str:
        for row in self.comparison:
            if row.get("is_best"):
                return row["model"]
        return next(iter(self.models))

    def resolve(self, name: str | None) -> str:
        """The named model if it is exactly one of the trained names, else the best."""
        return name if name in self.models else self.best

    def prepare(self, df: DataFrame, name: str) -> DataFrame:
        """Encode, scale (logistic regression only) and assemble feature vectors."""
        cols = list(self.features)
        if name == LOGISTIC:
            scaled = {c: self.scaler.column(c) for c in cols}
            df = df.withColumns({f"__s_{c}": v for c, v in scaled.items()})
            cols = [f"__s_{c}" for c in cols]
        return _assemble(df, cols)

    def score(self, features: DataFrame, name: str) -> DataFrame:
        """Add ``fraud_probability`` and ``model_fraud`` (the model's own call) to feature rows.

        Only the probability column is produced (the raw and prediction columns
        are switched off, so trees are walked once per row); the model's call is
        its arg-max, the fraud class only when strictly more probable.
        """
        if name == FOREST:
            return self._score_forest(features)
        model = self.models[name].copy()
        model.setRawPredictionCol("").setPredictionCol("").setProbabilityCol("__prob")
        scored = model.transform(self.prepare(features, name))
        probs = vector_to_array(F.col("__prob"))
        scored = scored.withColumns({"fraud_probability": probs[1], "model_fraud": probs[1] > probs[0]})
        drop = [c for c in scored.columns if c.startswith("__s_")] + ["features", "__prob"]
        return scored.drop(*drop)

    def _score_forest(self, features: DataFrame) -> DataFrame:
        """What ``score`` adds, for the random forest: the mean class shares of the leaves that a row reaches."""
        spark = features.sparkSession
        if self._forest is None:
            path = self.models.paths[FOREST] if isinstance(self.models, _SavedModels) else fresh_dir(spark, "forest")
            if not isinstance(self.models, _SavedModels):
                self.models[FOREST].save(path)
            nodes = forest_nodes(spark, path)
            self._forest = spark.sparkContext.broadcast(
                (PackedTrees(nodes), nodes["share_0"].to_numpy(), nodes["share_1"].to_numpy()))
        forest = self._forest

        @F.pandas_udf("fraud_probability double, model_fraud boolean")
        def rate(rows: pd.DataFrame) -> pd.DataFrame:
            trees, *shares = forest.value
            legitimate, fraud = np.zeros(len(rows)), np.zeros(len(rows))
            for leaf in trees.leaves(rows.to_numpy(dtype=float)):
                legitimate += shares[0].take(leaf)
                fraud += shares[1].take(leaf)
            total = legitimate + fraud
            return pd.DataFrame({"fraud_probability": fraud / total, "model_fraud": fraud / total > legitimate / total})

        rated = features.withColumn("__rated", rate(F.struct(*self.features)))
        return rated.select(*features.columns, "__rated.*")

    def save(self, spark: SparkSession, path: str) -> str:
        for name, model in self.models.items():
            model.write().overwrite().save(f"{path}/{_DIRS[name]}")
        self.codes.save(f"{path}/codes")
        meta = {"categories": self.codes.columns, "scaler": self.scaler.stats, "features": self.features,
                "comparison": self.comparison, "models": list(self.models)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModels":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        models = _SavedModels({name: f"{path}/{_DIRS[name]}" for name in meta["models"]})
        return cls(models, CategoryCodes.load(spark, f"{path}/codes", meta["categories"]),
                   StandardScaler({k: tuple(v) for k, v in meta["scaler"].items()}),
                   meta["comparison"], meta["features"])

    @classmethod
    def exists(cls, spark: SparkSession, path: str) -> bool:
        try:
            return spark.read.text(f"{path}/meta").first() is not None
        except AnalysisException:
            return False


def fit_logistic(train: DataFrame, scaler: StandardScaler, weight: Column, max_iter: int = 1000,
                 features: list[str] = FRAUD_FEATURES):
    """Class-balanced L2 logistic regression, penalty strength 1 relative to the weighted data."""
    n = train.count()
    scaled = train.withColumns({f"__s_{c}": scaler.column(c) for c in features}).withColumn("__w", weight)
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol="__w", maxIter=max_iter,
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False, tol=1e-6)
    return lr.fit(_assemble(scaled, [f"__s_{c}" for c in features]))


def fit_tree(train: DataFrame, weight: Column, max_depth: int = 12, seed: int = 42,
             features: list[str] = FRAUD_FEATURES):
    """Class-balanced Gini decision tree; codes are numeric features."""
    dt = DecisionTreeClassifier(featuresCol="features", labelCol=LABEL, weightCol="__w", maxDepth=max_depth,
                                impurity="gini", seed=seed, maxBins=32, cacheNodeIds=True, maxMemoryInMB=1024)
    return dt.fit(_assemble(train.withColumn("__w", weight), features))


def fit_forest(train: DataFrame, weight: Column, trees: int = 100, max_depth: int = 15, seed: int = 42,
               features_per_split: str = "3", features: list[str] = FRAUD_FEATURES):
    """Class-balanced random forest with bootstrap rows and 3 candidate features per split."""
    rf = RandomForestClassifier(featuresCol="features", labelCol=LABEL, weightCol="__w", numTrees=trees,
                                maxDepth=max_depth, featureSubsetStrategy=features_per_split, bootstrap=True,
                                seed=seed, impurity="gini", maxBins=32, subsamplingRate=1.0,
                                cacheNodeIds=True, maxMemoryInMB=1024, checkpointInterval=10)
    return rf.fit(_assemble(train.withColumn("__w", weight), features))


def test_predictions(models: FraudModels, test: DataFrame, name: str) -> DataFrame:
    """transaction_id, is_fraud, fraud_probability and predicted (probability above 0.5)."""
    scored = models.score(test, name)
    return scored.select(KEY, LABEL, "fraud_probability",
                         F.when(F.col("fraud_probability") > 0.5, 1).otherwise(0).cast("int").alias("predicted"))


def score_with_all(models: FraudModels, rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Feature rows with the probabilities of every model, and the column that each model's are in."""
    columns = {name: f"score_{i}" for i, name in enumerate(models.models)}
    for name, column in columns.items():
        rows = models.score(rows, name).withColumnRenamed("fraud_probability", column).drop("model_fraud")
    return rows, columns


def prepare_training(labelled: DataFrame, staging: str, test_size: float = 0.2, seed: int = 42):
    """Fit codes on labelled rows, build the feature matrix once and split it.

    The labelled rows and then the feature matrix are written under
    ``staging`` and read back, so the deduplication runs once and the split's
    small counting passes read the stored matrix.  Returns (codes, train, test).
    """
    spark = labelled.sparkSession
    labelled.write.mode("overwrite").parquet(f"{staging}/labelled")
    rows = spark.read.parquet(f"{staging}/labelled")
    codes = CategoryCodes.fit(rows)
    fraud_feature_matrix(rows, codes).write.mode("overwrite").parquet(f"{staging}/features")
    matrix = stratified_split(spark.read.parquet(f"{staging}/features"), test_size, seed)
    return codes, matrix.where(F.col("split") == "train"), matrix.where(F.col("split") == "test")


def train_models(train: DataFrame, codes: CategoryCodes, which: list[str] = MODEL_NAMES,
                 settings: dict | None = None) -> FraudModels:
    """Fit the requested models on the training split, one after another.

    Each fit already spreads over every core; running them side by side was
    measured slower (they contend for the same executors).
    """
    settings = settings or {}
    scaler = StandardScaler.fit(train, FRAUD_FEATURES)
    weight = weight_column(class_weights(train))
    models = {}
    if LOGISTIC in which:
        models[LOGISTIC] = fit_logistic(train, scaler, weight, **settings.get(LOGISTIC, {}))
    if TREE in which:
        models[TREE] = fit_tree(train, weight, **settings.get(TREE, {}))
    if FOREST in which:
        models[FOREST] = fit_forest(train, weight, **settings.get(FOREST, {}))
    return FraudModels(models, codes, scaler)


def evaluate(models: FraudModels, train: DataFrame, test: DataFrame) -> list[dict]:
    """One comparison row per model; the highest unrounded F1 (earlier on ties) is best.

    All models score the test rows in one pass (cached); the four counts come from
    one aggregate and the rates are exact integer arithmetic on them.
    """
    scored, columns = score_with_all(models, test)
    scored = scored.select(LABEL, *columns.values()).cache()
    try:
        train_rows, test_rows = train.count(), scored.count()
        found = {}
        for name, column in columns.items():
            called = scored.select(LABEL, (F.col(column) > 0.5).cast("int").alias("predicted"))
            found[name] = confusion_counts(called).first(), roc_auc_value(scored, column, LABEL)
    finally:
        scored.unpersist()
    rows = []
    for name, ((tn, fp, fn, tp), auc) in found.items():
        rows.append({"model": name, "tn": tn, "fp": fp, "fn": fn, "tp": tp,
                     "accuracy": _exact_round(tp + tn, tn + fp + fn + tp),
                     "precision": _exact_round(tp, tp + fp), "recall": _exact_round(tp, tp + fn),
                     "f1": _exact_round(2 * tp, 2 * tp + fp + fn),
                     "roc_auc": None if auc is None else _round4(auc),
                     "_f1": (2 * tp) / (2 * tp + fp + fn) if tp else 0.0,
                     "train_rows": train_rows, "test_rows": test_rows})
    best = max(range(len(rows)), key=lambda i: (rows[i]["_f1"], -i)) if rows else None
    for i, r in enumerate(rows):
        r["is_best"] = i == best
        r.pop("_f1")
    return rows


def _exact_round(num: int, den: int, places: int = 4) -> float:
    """``num / den`` rounded half away from zero; 0 for a zero denominator."""
    if den == 0:
        return 0.0
    q = Decimal(num) / Decimal(den)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _round4(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


COMPARISON_SCHEMA = ("model string, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, "
                     "precision double, recall double, f1 double, roc_auc double, is_best boolean, "
                     "train_rows bigint, test_rows bigint")


def comparison_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """The model comparison as a DataFrame (one row per model)."""
    cols = [c.split()[0] for c in COMPARISON_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], COMPARISON_SCHEMA)


def score_table(models: FraudModels, tx: DataFrame, model_name: str | None = None) -> DataFrame:
    """Score every row with one model; adds model_used, probability, decision and band."""
    name = models.resolve(model_name)
    feats = codes_and_features(models, tx)
    scored = models.score(feats, name)
    p = F.col("fraud_probability")
    return scored.select(
        KEY, F.lit(name).alias("model_used"), F.round(p, 4).alias("fraud_probability"),
        prediction(p, F.col("model_fraud")).alias("prediction"), risk_level(p).alias("risk_level"))


def codes_and_features(models: FraudModels, df: DataFrame) -> DataFrame:
    """The fifteen features of transaction-shaped rows with the saved codes."""
    return models.codes.transform(numeric_features(df))

