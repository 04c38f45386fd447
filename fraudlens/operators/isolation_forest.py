"""A distributed Isolation Forest (Liu, Ting and Zhou, ICDM 2008) and its reports.

Growing: a hash-ordered pool of at most ``trees * max_samples`` rows is drawn
with a bounded top-k, broadcast, and each tree takes its own ``max_samples``
rows from it and grows on an executor (``mapInPandas`` over the tree ids).  At
each node a random non-constant feature is split at a uniform threshold;
growth stops at one row, identical rows or depth ``ceil(log2 s)``.

Scoring: the node arrays (at most ``trees * (2s - 1)`` nodes) are broadcast and
Arrow batches walk one tree after another in NumPy.  The score is
``-2^(-E(h) / c(s))`` where ``E(h)`` is the mean path length with the usual
leaf-size adjustment ``c(n)``.  The offset is the interpolated contamination
percentile of the training scores; ``anomaly_score = raw - offset``.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fraudlens.functions.features import with_transaction_features
from fraudlens.functions.rounding import rounded_ratio
from fraudlens.operators.encoding import StandardScaler
from fraudlens.operators.quantile import exact_percentile
from fraudlens.operators.sampling import draw, HASH_BITS
from fraudlens.operators.tree_walk import PackedTrees
from fraudlens.schema import ANOMALY_FEATURES, KEY

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, value double"


def average_path(n):
    """c(n): the average path length of an unsuccessful search in a binary search tree of n keys."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def grow_tree(data: np.ndarray, rng: np.random.Generator, height_limit: int) -> list[tuple]:
    """Grow one isolation tree; returns rows (node, feature, threshold, left, right, value)."""
    nodes: list[list] = []
    stack = [(np.arange(len(data)), 0, 0)]
    nodes.append(None)
    while stack:
        idx, depth, node_id = stack.pop()
        size = len(idx)
        leaf = [node_id, -1, 0.0, -1, -1, float(depth + average_path([size])[0])]
        if depth >= height_limit or size <= 1:
            nodes[node_id] = leaf
            continue
        x = data[idx]
        lo, hi = x.min(axis=0), x.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            nodes[node_id] = leaf
            continue
        f = int(rng.choice(candidates))
        thr = float(rng.uniform(lo[f], hi[f]))
        if not lo[f] < thr <= hi[f]:
            thr = float((lo[f] + hi[f]) / 2.0)
        go_left = x[:, f] < thr
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[node_id] = [node_id, f, thr, left_id, right_id, 0.0]
        stack.append((idx[go_left], depth + 1, left_id))
        stack.append((idx[~go_left], depth + 1, right_id))
    return [tuple(n) for n in nodes]


class IsolationForestModel:
    """Node arrays, sample size, offset and the feature scaler of a fitted forest."""

    def __init__(self, nodes: pd.DataFrame, sample_size: int, offset: float | None,
                 scaler: StandardScaler, features: list[str] = ANOMALY_FEATURES):
        self.nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        self.sample_size = int(sample_size)
        self.offset = offset
        self.scaler = scaler
        self.features = features

    def raw_scores(self, scaled: DataFrame, keep: list[str]) -> DataFrame:
        """Add ``raw`` (the Isolation Forest score, lower is more anomalous) to scaled feature rows."""
        spark = scaled.sparkSession
        packed = spark.sparkContext.broadcast((PackedTrees(self.nodes), self.nodes["value"].to_numpy(dtype=float)))
        norm = float(average_path([self.sample_size])[0]) or 1.0

        @F.pandas_udf("double")
        def score(rows: pd.DataFrame) -> pd.Series:
            trees, value = packed.value
            paths = np.empty((len(rows), len(trees.roots)))
            for tree, leaf in enumerate(trees.leaves(rows.to_numpy(dtype=float))):
                paths[:, tree] = value.take(leaf)
            return pd.Series(-np.power(2.0, -paths.mean(axis=1) / norm))

        # Declared so, a filter on the scores doesn't make Spark compute them a second time.
        once = score.asNondeterministic()(F.struct(*[F.col(c).cast("double") for c in self.features]))
        return scaled.select(*[c for c in scaled.columns if c in keep], once.alias("raw"))

    def scaled(self, df: DataFrame) -> DataFrame:
        return self.scaler.transform(df, self.features)

    def save(self, spark: SparkSession, path: str) -> str:
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        meta = {"sample_size": self.sample_size, "offset": self.offset, "scaler": self.scaler.stats,
                "features": self.features}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()  # bounded: trees * (2s - 1) rows
        return cls(nodes, meta["sample_size"], meta["offset"],
                   StandardScaler({k: tuple(v) for k, v in meta["scaler"].items()}), meta["features"])

    @classmethod
    def exists(cls, spark: SparkSession, path: str) -> bool:
        try:
            return spark.read.text(f"{path}/meta").first() is not None
        except AnalysisException:
            return False


def anomaly_features(clean: DataFrame, carry: list[str] | None = None, prefix: str = "row_") -> DataFrame:
    """The seven raw anomaly features of transaction rows, nulls as 0 (unscaled).

    ``carry`` lists row columns to keep alongside, renamed with ``prefix`` so
    they never clash with the features (the key is always kept as it is).
    """
    feats = with_transaction_features(clean)
    carried = [F.col(c).alias(prefix + c) for c in (carry or []) if c != KEY]
    return feats.select(KEY, *carried, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                         for c in ANOMALY_FEATURES])


def fit_forest(scaled: DataFrame, scaler: StandardScaler, trees: int = 100, max_samples: int = 256,
               seed: int = 42, key: str = KEY, features: list[str] = ANOMALY_FEATURES) -> IsolationForestModel:
    """Grow the trees; the offset is set later from the training scores."""
    spark = scaled.sparkSession
    n = scaled.count()
    s = max(1, min(max_samples, n))
    pool_size = min(n, trees * s)
    drawn = scaled.withColumn("__u", draw(seed, "pool", F.col(key)))
    # Only rows with a low draw can be among the smallest; the others leave before they are sorted.
    below = int(min(1.0, (pool_size + 12 * math.sqrt(pool_size) + 10) / max(n, 1)) * 2 ** HASH_BITS)
    low = drawn.where(F.col("__u") < below)
    pool = ((low if low.count() >= pool_size else drawn)
            .orderBy("__u", F.col(key).asc_nulls_last()).limit(pool_size).select(*features).toPandas())
    data = pool.to_numpy(dtype=float)  # bounded by trees * max_samples rows
    shared = spark.sparkContext.broadcast(data)
    height = int(math.ceil(math.log2(max(s, 2))))

    def grow(batches):
        pool_rows = shared.value
        for pdf in batches:
            out = []
            for t in pdf["id"].tolist():
                rng = np.random.default_rng([seed, int(t)])
                pick = rng.choice(len(pool_rows), size=min(s, len(pool_rows)), replace=False)
                for row in grow_tree(pool_rows[np.sort(pick)], rng, height):
                    out.append((int(t),) + row)
            yield pd.DataFrame(out, columns=["tree", "node", "feature", "threshold", "left", "right", "value"])

    parts = max(1, min(trees, spark.sparkContext.defaultParallelism))
    nodes = spark.range(0, trees, 1, parts).mapInPandas(grow, NODE_SCHEMA).toPandas()
    return IsolationForestModel(nodes, s, None, scaler, features)


def set_offset(model: IsolationForestModel, raw: DataFrame, contamination: float = 0.025) -> IsolationForestModel:
    """Store the interpolated contamination percentile of the training scores."""
    model.offset = exact_percentile(raw, "raw", contamination)
    return model


def flag(raw: DataFrame, offset: float, key: str = KEY) -> DataFrame:
    """``anomaly_score = raw - offset``; label -1 below 0, else 1."""
    score = F.col("raw") - F.lit(offset)
    return raw.select("*", score.alias("anomaly_score")).withColumn(
        "anomaly_label", F.when(F.col("anomaly_score") < 0, -1).otherwise(1).cast("int")).drop("raw")


def anomaly_summary(flagged: DataFrame, population: int | None = None) -> DataFrame:
    """total_transactions (the population), total_anomalies and anomaly_percentage."""
    counts = flagged.agg(F.count(F.lit(1)).alias("rows"),
                         F.count(F.when(F.col("anomaly_label") == -1, True)).alias("flagged"))
    pop = F.col("rows") if population is None else F.lit(int(population)).cast("bigint")
    return counts.select(
        pop.cast("bigint").alias("total_transactions"),
        F.coalesce(rounded_ratio(F.col("flagged").cast("decimal(19,0)") * pop.cast("decimal(19,0)"), F.col("rows"), 0), F.lit(0.0)).cast("bigint")
        .alias("total_anomalies"),
        rounded_ratio(F.col("flagged") * 100, F.col("rows"), 2).alias("anomaly_percentage"),
    )


def score_histogram(scored: DataFrame, bins: int = 10, score: str = "anomaly_score") -> DataFrame:
    """Equal-width bins from the smallest to the largest score; last bin closed, empty bins kept.

    One aggregate gives the range, a second counts rows per bin (partial
    aggregation, no row shuffle), and the ``bins`` rows are completed from a
    range of bin numbers.
    """
    spark = scored.sparkSession
    lo, hi = scored.agg(F.min(score), F.max(score)).first()
    if lo is None:
        lo, hi = 0.0, 0.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = (scored.select(F.least(F.floor((F.col(score) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
                            .cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(F.broadcast(counts), "bin", "left")  # at most ``bins`` rows each side
    return out.select(
        "bin",
        F.round(F.lit(lo) + F.col("bin") * F.lit(width), 3).alias("bin_start"),
        F.round(F.lit(lo) + (F.col("bin") + 1) * F.lit(width), 3).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    ).orderBy("bin")


TOP_COLUMNS = ["transaction_id", "customer_id", "amount", "transaction_type", "payment_method", "location",
               "transaction_date", "transaction_time"]


def lowest_scores(flagged_rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` lowest-scored flagged rows with their ``position`` from 1, in order; ties by id."""
    order = [F.col("anomaly_score").asc(), F.col(KEY).asc_nulls_last()]
    rows = flagged_rows.where(F.col("anomaly_label") == -1).orderBy(*order).limit(n)
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))  # n rows


def top_anomalies(flagged_rows: DataFrame, n: int = 50, prefix: str = "") -> DataFrame:
    """The ``n`` lowest-scored flagged rows (ties by id), score rounded to 4 places.

    Row columns are read as ``prefix + name`` (the key as it is).
    """
    rows = lowest_scores(flagged_rows, n)

    def col(c):
        return F.col(c if c == KEY else prefix + c).alias(c)
    return rows.orderBy("position").select(
        *[col(c) for c in TOP_COLUMNS], F.round(F.col("anomaly_score"), 4).alias("anomaly_score"), col("is_fraud"))


REPORT_SCHEMA = ("section string, position int, total_transactions bigint, total_anomalies bigint, "
                 "anomaly_percentage double, bin_start double, bin_end double, count bigint, transaction_id string, "
                 "customer_id int, amount double, transaction_type string, payment_method string, location string, "
                 "transaction_date string, transaction_time string, anomaly_score double, is_fraud int")


def anomaly_report(flagged_rows: DataFrame, n: int = 50, prefix: str = "") -> DataFrame:
    """Summary, histogram and the ``n`` most anomalous rows in one table, by section and position."""
    top = lowest_scores(flagged_rows, n)
    sections = [
        anomaly_summary(flagged_rows).select(F.lit("summary").alias("section"), F.lit(1).alias("position"), "*"),
        score_histogram(flagged_rows).select(F.lit("histogram").alias("section"), (F.col("bin") + 1).alias("position"),
                                             "bin_start", "bin_end", "count"),
        top.select(F.lit("top").alias("section"), "position",
                   *[F.col(c if c == KEY else prefix + c).alias(c) for c in [*TOP_COLUMNS, "is_fraud"]],
                   F.round("anomaly_score", 4).alias("anomaly_score")),
    ]
    whole = sections[0].unionByName(sections[1], allowMissingColumns=True).unionByName(sections[2], allowMissingColumns=True)
    return whole.select(*[F.col(name).cast(kind).alias(name) for name, kind in map(str.split, REPORT_SCHEMA.split(", "))])
