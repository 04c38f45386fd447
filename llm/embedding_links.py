"""Epsilon grid order join: all pairs of vectors within a cosine threshold.

Unit vectors whose cosine is at least ``cosine`` lie within a distance epsilon.
They are sorted by grid cells of that width on their leading principal
dimensions and cut into blocks.  Blocks that provably lie further apart are
skipped; the others are joined by halving both sequences, skipping distant parts,
down to small ones that are compared in full.

Null and zero vectors and those with a null or non-finite component are linked
with nothing.  Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.plans.common import stored
from fraudlens.sources.tables import read_table
from llm.bytestext import flat
from llm.components import components
from llm.numbering import place

COSINE = 0.95
SAMPLE = 5_000   # vectors that the principal dimensions are taken from; any choice gives right results
LEADING = 8      # principal dimensions that tell blocks apart
ORDERED = 4      # of them, those that order the grid cells
BLOCK = 4_096    # vectors of a block
LEAF = 512       # vectors that are compared in full
MARGIN = 1e-5    # by which distances are rounded up, so that no pair at the threshold is skipped


def valid(vector: F.Column) -> F.Column:
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(numbers & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_dimensions(vectors: DataFrame) -> np.ndarray:
    """Leading directions of a bounded sample of vectors, as columns."""
    rows = vectors.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).collect()
    sample = np.array([r["vector"] for r in rows], float)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :LEADING]


def unit(vectors: np.ndarray) -> np.ndarray:
    scale = np.abs(vectors).max(1, keepdims=True)
    vectors = vectors / scale
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def gap(a: np.ndarray, b: np.ndarray) -> float:
    """Least distance between the boxes around two sets of projections."""
    apart = np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0))
    return float(np.linalg.norm(np.maximum(apart, 0)))


def close_pairs(a: np.ndarray, b: np.ndarray, pa_: np.ndarray, pb: np.ndarray, cosine: float,
                epsilon: float, i: int = 0, j: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of the pairs of two sequences that reach the cosine."""
    if gap(pa_, pb) > epsilon:
        return
    if max(len(a), len(b)) <= LEAF:
        x, y = np.nonzero(a @ b.T >= cosine)
        yield x + i, y + j
    elif len(a) >= len(b):
        half = len(a) // 2
        yield from close_pairs(a[:half], b, pa_[:half], pb, cosine, epsilon, i, j)
        yield from close_pairs(a[half:], b, pa_[half:], pb, cosine, epsilon, i + half, j)
    else:
        half = len(b) // 2
        yield from close_pairs(a, b[:half], pa_, pb[:half], cosine, epsilon, i, j)
        yield from close_pairs(a, b[half:], pa_, pb[half:], cosine, epsilon, i, j + half)


def spanning(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Give linked members the same label, the smallest one that links reach."""
    while True:
        low = np.minimum(labels[x], labels[y])
        new = labels.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def make_blocks(kinds: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """One row per run of neighbours in grid order, with the box around its projections."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
                cells = np.floor(unit(vectors) @ axes[:, :ORDERED] / epsilon).astype(np.int64)
                side = 2 * math.ceil(1 / epsilon) + 2
                cell = ((cells + side // 2) * side ** np.arange(cells.shape[1])[::-1]).sum(1)
                yield batch.append_column("cell", pa.array(cell))

    def gather(group: pa.Table) -> pa.Table:
        group = group.sort_by("turn")
        projected = unit(flat(group["vector"]).reshape(len(group), -1)) @ axes
        low, high = projected.min(0).tolist(), projected.max(0).tolist()
        return pa.table({"block": group["block"].slice(0, 1), "ids": [group["id"].to_pylist()], "copies": [group["copies"].to_pylist()],
                         "vectors": pa.array([flat(group["vector"]).tobytes()], pa.binary()), "low": [low], "high": [high]})

    celled = stored(kinds.mapInArrow(project, "id long, copies long, vector array<double>, cell long"), "vector-cells")
    lined = place(celled, "cell", [F.col("id")], F.lit(1), "turn").withColumn("block", F.floor(F.col("turn") / BLOCK))
    return lined.groupBy("block").applyInArrow(
        gather, "block long, ids array<long>, copies array<long>, vectors binary, low array<double>, high array<double>")


def near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks that may hold close vectors.  They share a grid layer of the
    first dimension, or lie in neighbouring ones, and their boxes are close."""
    layer = lambda x: F.floor(x / epsilon)
    boxes = blocks.select("block", "low", "high")
    a = boxes.select(*[F.col(c).alias(f"{c}_a") for c in boxes.columns],
                     F.explode(F.sequence(layer(F.col("low")[0]) - 1, layer(F.col("high")[0]) + 1)).alias("layer"))
    b = boxes.select(*[F.col(c).alias(f"{c}_b") for c in boxes.columns],
                     F.explode(F.sequence(layer(F.col("low")[0]), layer(F.col("high")[0]))).alias("layer"))
    apart = F.aggregate(F.sequence(F.lit(0), F.lit(-1) + F.size("low_a")), F.lit(0.0), lambda total, k: total + F.pow(
        F.greatest(F.get("low_a", k) - F.get("high_b", k), F.get("low_b", k) - F.get("high_a", k), F.lit(0.0)), 2.0))
    return a.join(b, "layer").where((F.col("block_a") <= F.col("block_b")) & (apart <= epsilon ** 2)).select("block_a", "block_b").distinct()


def link_vectors(vectors: DataFrame, cosine: float = COSINE, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, n_links, component_id) of every row: directly linked other rows, and the
    smallest id that links reach."""
    epsilon = math.sqrt(2 - 2 * cosine) + MARGIN
    numbers = F.col("vector")
    rows = vectors.select(vectors[f"`{id}`"].cast("long").alias("id"), vectors[f"`{vector}`"].cast("array<double>").alias("vector"))
    rows = stored(rows.withColumn("vector", F.when(valid(numbers), numbers)).withColumn(
        "key", F.when(numbers.isNotNull(), F.sha2(F.array_join(numbers.cast("array<string>"), " "), 256))), "vector-rows")
    kinds = stored(rows.where("key is not null").groupBy("key").agg(
        F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("copies")).select("key", "first.*", "copies"), "vector-kinds")
    if kinds.isEmpty():
        return rows.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    axes = principal_dimensions(kinds)
    blocks = stored(make_blocks(kinds.select("id", "copies", "vector"), axes, epsilon), "vector-blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                pair = {c: batch.column(c)[row] for c in batch.schema.names}
                ids, copies, units = [], [], []
                for side in "ab":
                    ids.append(pair[f"ids_{side}"].values.to_numpy())
                    copies.append(pair[f"copies_{side}"].values.to_numpy())
                    units.append(unit(np.frombuffer(pair[f"vectors_{side}"].as_py()).reshape(len(ids[-1]), -1)))
                same, n = pair["block_a"].as_py() == pair["block_b"].as_py(), len(ids[0])
                links = np.zeros(n + len(ids[1]), np.int64)
                labels = np.arange(len(links))
                if same:
                    labels[n:] = labels[:n]
                for x, y in close_pairs(*units, *(u @ axes for u in units), cosine, epsilon):
                    if same:
                        x, y = x[x != y], y[x != y]
                    links[:n] += np.bincount(x, copies[1][y], n).astype(np.int64)
                    if not same:
                        links[n:] += np.bincount(y, copies[0][x], len(ids[1])).astype(np.int64)
                    labels = spanning(labels, x, y + n * (not same))
                both = np.concatenate(ids)
                used = np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({"id": both[used], "linked": both[labels[used]], "links": links[used]})

    side = lambda s: blocks.select(*[F.col(c).alias(f"{c}_{s}") for c in ("block", "ids", "copies", "vectors")])
    pairs = near_blocks(blocks, epsilon).repartition("block_a", "block_b")
    found = stored(pairs.join(side("a"), "block_a").join(side("b"), "block_b")
                   .mapInArrow(compare, "id long, linked long, links long"), "vector-links")
    linked = components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    counted = (kinds.select("key", F.col("id").alias("node"), "copies")
               .join(found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
               .join(linked, "node", "left"))
    counted = stored(counted.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                    F.coalesce("component", "node").alias("component")), "vector-counts")
    return rows.join(counted, "key", "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; one vector of each group is kept."""
    linked = link_vectors(read_table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
