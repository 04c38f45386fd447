"""Ranked full-text search without an index: one scan finds the terms of all queries.

The distinct terms of the queries form an Aho-Corasick automaton in which each term
stands between spaces, so only whole terms match.  Every document runs through it once;
what it finds are the term frequencies.  Counts over the whole corpus give the weights,
and a second pass over the stored frequencies ranks the documents.

A document scores, for each distinct term of a query, ``weight * tf / (tf + length norm)``
in whole numbers.  Queries are taken in blocks of about ``ITEM_BYTES`` of text, which
bounds the broadcast automaton; each block scans the corpus once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.plans.common import stored
from fraudlens.sources.tables import read_table
from llm import bytestext as bt
from llm.terms import GAP, spaced, term_starts, terms_of

ITEM_BYTES = 1 << 20    # text of the queries that are searched in one scan
SCAN_BYTES = 1 << 20    # text that runs through the automaton at once; a longer document runs whole
SCORED_ROWS = 1000      # documents scored at once
SCORED_ITEMS = 100      # queries scored at once
NO_ID = np.iinfo(np.int64).max


def automaton(terms: list[str]):
    """An automaton that reports the number of each term where the space after it stands."""
    import ahocorasick

    machine = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        machine.add_word(f" {term.encode().decode('latin-1')} ", number)  # one character for each byte
    machine.make_automaton()
    return machine


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(id, n_terms, terms, tf): how many terms each document of (id, text) has, and
    which of the given ones how often."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton(terms))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            _, offsets = bt.text_bytes(batch.column("text"))
            for first, last in bt.slices(offsets, SCAN_BYTES):
                part = batch.slice(first, last - first)
                data, starts = spaced(part.column("text"))
                hits = np.fromiter(machine.iter(data.tobytes().decode("latin-1")), [("end", np.int64), ("term", np.int64)])
                doc = np.searchsorted(starts, hits["end"] - 1, side="right") - 1
                found, tf = np.unique(doc * len(terms) + hits["term"], return_counts=True)
                sizes = np.bincount(found // len(terms), minlength=len(part))
                n_terms = np.diff(np.searchsorted(term_starts(data), np.append(starts, len(data))))
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "n_terms": pa.array(n_terms, pa.int64()),
                    "terms": bt.lists((found % len(terms)).astype(np.int32), sizes), "tf": bt.lists(tf.astype(np.int64), sizes)})

    return docs.mapInArrow(scan, "id long, n_terms long, terms array<int>, tf array<long>")


def best_documents(found: DataFrame, weights: np.ndarray, items: list[np.ndarray], top: int) -> DataFrame:
    """(item, id, score): the best ``top`` documents that each task has for each item,
    given by its term numbers.  ``found`` holds (id, norm, terms, tf)."""
    blocks = []
    for first in range(0, len(items), SCORED_ITEMS):
        own = items[first:first + SCORED_ITEMS]
        used = np.unique(np.concatenate(own))
        holds = np.zeros((len(used), len(own)))
        for column, numbers in enumerate(own):
            holds[np.searchsorted(used, numbers), column] = 1
        blocks.append((first, used, holds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros((0, holds.shape[1]), np.int64), np.zeros((0, holds.shape[1]), np.int64)) for _, _, holds in blocks]
        for batch in batches:
            for start in range(0, len(batch), SCORED_ROWS):
                part = batch.slice(start, SCORED_ROWS)
                ids = part.column("id").fill_null(NO_ID).to_numpy()
                row = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy())
                term, tf = (part.column(c).flatten().to_numpy() for c in ("terms", "tf"))
                values = np.zeros((len(part), len(weights)))
                values[row, term] = weights[term] * (10**9 * tf // (1000 * tf + 20 * part.column("norm").to_numpy()[row]))
                for k, (_, used, holds) in enumerate(blocks):
                    new = (values[:, used] @ holds).astype(np.int64)  # exact: whole numbers below 2**53
                    scores = np.concatenate([best[k][0], new])
                    owners = np.concatenate([best[k][1], np.broadcast_to(ids[:, None], new.shape)])
                    order = np.lexsort((owners, -scores), axis=0)[:top]
                    best[k] = np.take_along_axis(scores, order, 0), np.take_along_axis(owners, order, 0)
        for (first, _, _), (scores, owners) in zip(blocks, best):
            rank, item = np.nonzero(scores)
            owner = owners[rank, item]
            yield pa.RecordBatch.from_pydict({
                "item": pa.array(item + first, pa.int32()), "id": pa.array(owner, pa.int64(), mask=owner == NO_ID),
                "score": pa.array(scores[rank, item], pa.int64())})

    return found.mapInArrow(score, "item int, id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 50, id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents of each item as (item_id, rank, doc_id, score), best first
    and equal scores by ascending id; documents without any of its terms are left out.

    Null texts have no terms.  Rows of ``items`` with the same id are one item with the
    terms of all.  Every row of ``docs`` is ranked for itself, also one with a repeated
    id or none (null, which comes last).  An empty table gives an empty result.
    """
    rows = docs.select(docs[f"`{id}`"].cast("long").alias("id"), docs[f"`{text}`"].alias("text"))
    asked = items.select(items[f"`{item_id}`"].cast("long").alias("item_id"), items[f"`{item_text}`"].alias("text"))
    n_blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    results = []
    for block in range(n_blocks):
        own: dict[int | None, set[str]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).toLocalIterator():
            own.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        results.append(search_block(rows, {item: terms for item, terms in own.items() if terms}, top))
    return reduce(DataFrame.unionByName, results).select(
        F.col("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def search_block(rows: DataFrame, items: dict[int | None, set[str]], top: int) -> DataFrame:
    """``search`` for items that share one automaton, given with their distinct terms."""
    spark = rows.sparkSession
    if not items:
        return spark.createDataFrame([], "item_id long, rank int, id long, score long")
    terms = sorted(set().union(*items.values()))
    numbers = {term: k for k, term in enumerate(terms)}
    found = stored(count_terms(rows, terms), "term-counts")
    n_docs, n_terms = found.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    df = np.zeros(len(terms))
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    norm = F.expr(f"50 + (50BD * n_terms * {n_docs}BD) div {max(n_terms, 1)}BD").cast("long")
    best = best_documents(found.where("size(terms) > 0").select("id", norm.alias("norm"), "terms", "tf"), weights,
                          [np.array(sorted(numbers[t] for t in own)) for own in items.values()], top)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    names = spark.createDataFrame(list(enumerate(items)), "item int, item_id long")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(names, "item").drop("item"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that answer each benchmark item best, for contamination review."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
