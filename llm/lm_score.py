"""Language-model scores by deleted interpolation of bigrams.

A token's probability mixes three estimates: the maximum-likelihood bigram and
unigram, and a smoothed unigram that knows every word.  The mixture weights
depend on how often the context was seen and are learned by
expectation-maximisation on a held-out part of the training documents, with that
part's own counts taken out.  Words are lower-cased (A-Z) and split at white
space; every document ends with an end token, which is also the first context.
A null or empty text is the end token alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.plans.common import stored
from fraudlens.sources.tables import read_table
from llm import bytestext as bt

CHUNK_BYTES = 8 << 20  # text whose words are counted at once
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end token
TEST, TUNE = 0, 1                    # parts of ten: never learned from; learned from, and used to set the weights
EXTRA = 0.1                          # added to each count in the smoothed unigram
FREQUENCIES = 24                     # context-frequency buckets, by powers of two
STEP = 20                            # ratios are told apart by a twentieth of a power of ten
ROUNDS = 30

GRAMS = "bucket int, size int, chunk long, grams array<long>, seen array<int>, tuned array<int>"
COUNTS = "chunk long, size int, bucket int, seen array<long>, tuned array<long>, tokens long, kinds long"


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unigram and bigram hashes of all tokens, and the number of tokens of each text."""
    words, counts = bt.hashed_words(column)
    unigrams = np.insert(words, np.cumsum(counts), END)
    before = np.concatenate([[END], unigrams[:-1]]).astype(np.uint64)
    return unigrams, bt.mix(before * np.uint64(3) + bt.mix(unigrams)), counts + 1


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Chunks that hold the tuning part alone (odd numbers) or the other rows (even)."""
    for chunk, part in bt.chunks(batches, size=CHUNK_BYTES):
        tuning = pa.compute.equal(part.column("part"), TUNE)
        for odd, rows in enumerate((part.filter(pa.compute.invert(tuning)), part.filter(tuning))):
            if len(rows):
                yield 2 * chunk + odd, rows


def count_grams(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Corpus counts of the grams of each chunk of (id, part, text), in order of their hashes.

    Each chunk sends every distinct gram once to the gram's bucket, where the
    chunks' counts are added up.  ``tokens`` and ``kinds`` are the bucket's totals."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, part in cut(batches):
            unigrams, bigrams, n = tokens_of(part.column("text"))
            parts = np.repeat(part.column("part").to_numpy(), n)
            for size, grams in enumerate((unigrams, bigrams), 1):
                distinct, which = np.unique(grams, return_inverse=True)
                seen = np.bincount(which[parts != TEST], minlength=len(distinct)).astype(np.int32)
                tuned = np.bincount(which[parts == TUNE], minlength=len(distinct)).astype(np.int32)
                of, lengths = np.unique(bt.bucket(distinct, n_buckets), return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "bucket": of, "size": np.full(len(of), size, np.int32), "chunk": np.full(len(of), chunk),
                    "grams": bt.lists(distinct.view(np.int64), lengths), "seen": bt.lists(seen, lengths),
                    "tuned": bt.lists(tuned, lengths)})

    def add_up(group: pa.Table) -> pa.Table:
        which, first = bt.number(bt.flat(group["grams"]))
        seen = np.bincount(which, bt.flat(group["seen"]), len(first)).astype(np.int64)
        tuned = np.bincount(which, bt.flat(group["tuned"]), len(first)).astype(np.int64)
        lengths = group["grams"].combine_chunks().value_lengths().to_numpy()
        n = len(lengths)
        return pa.table({"chunk": group["chunk"], "size": group["size"], "bucket": group["bucket"],
                         "seen": bt.lists(seen[which], lengths), "tuned": bt.lists(tuned[which], lengths),
                         "tokens": np.full(n, seen.sum()), "kinds": np.full(n, np.count_nonzero(seen))})

    return rows.mapInArrow(send, GRAMS).groupBy("size", "bucket").applyInArrow(add_up, COUNTS)


def joined(rows: DataFrame, counts: DataFrame, use: Callable, schema: str, tuning: bool = False) -> DataFrame:
    """``use(rows, counts of each token)`` over every chunk with its gram counts, or those of the tuning part."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, part in cut(batches):
            if tuning and chunk % 2 == 0:
                continue
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "rows": [bt.pack_rows(part)]})

    def meet(text: pa.Table, found: pa.Table) -> pa.Table:
        part = bt.unpack_rows(text["rows"][0].as_py())
        unigrams, bigrams, n = tokens_of(part.column("text"))
        known = {}
        for size, grams in enumerate((unigrams, bigrams), 1):
            own = found.filter(pa.compute.equal(found["size"], size)).sort_by("bucket")
            which = np.unique(grams, return_inverse=True)[1]
            known[size] = [bt.flat(own[name])[which] for name in ("seen", "tuned")]
        return use(part, n, *known[1], *known[2])

    counts = counts.where("chunk % 2 = 1") if tuning else counts
    return (rows.mapInArrow(send, "chunk long, rows binary").groupBy("chunk")
            .cogroup(counts.groupBy("chunk")).applyInArrow(meet, schema))


def contexts(unigrams: np.ndarray, n: np.ndarray, ends: int) -> np.ndarray:
    """Counts of the token before each one; texts begin after an end token."""
    before = np.concatenate([[0], unigrams[:-1]])
    before[np.cumsum(n) - n] = ends
    return before


def estimates(unigrams: np.ndarray, bigrams: np.ndarray, before: np.ndarray, tokens: int, kinds: int) -> np.ndarray:
    """The three estimates of every token, from the bigram down."""
    return np.stack([bigrams / np.maximum(before, 1), unigrams / max(tokens, 1),
                     (unigrams + EXTRA) / (tokens + EXTRA * (kinds + 1))])


def frequency(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(before + 1)).astype(int), FREQUENCIES - 1)


def learn_weights(held_out: pd.DataFrame) -> np.ndarray:
    """Mixture weights of each context frequency by expectation-maximisation.

    ``held_out`` counts tokens by frequency and by the ratios of the first two
    estimates to the third."""
    weights = np.tile([0.4, 0.3, 0.3], (FREQUENCIES, 1))
    for f, rows in held_out.groupby("frequency"):
        ratios = np.stack([np.where(rows[c] > -999, 10.0 ** (rows[c] / STEP), 0) for c in ("two", "one")] + [np.ones(len(rows))])
        n = rows["n"].to_numpy(float)
        for _ in range(ROUNDS):
            share = weights[int(f)][:, None] * ratios
            found = (share / share.sum(0) * n).sum(1) + [0, 0, 1]  # never rules out an unknown word
            weights[int(f)] = found / found.sum()
    return weights


def score(docs: DataFrame, part: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of a stored table; ``part`` (0 to 9) says what a row is used for."""
    rows = docs.select(docs[f"`{id}`"].cast("long").alias("id"), part.cast("int").alias("part"), docs[f"`{text}`"].alias("text"))
    counts = stored(count_grams(rows, bt.buckets_of(docs.sparkSession)), "gram-counts")
    totals = counts.where("size = 1").groupBy("bucket").agg(F.first("tokens").alias("tokens"), F.first("kinds").alias("kinds"))
    tokens, kinds = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    ends = {bool(r["tuned"]): r["n"] for r in rows.where(F.col("part") != TEST)
            .groupBy((F.col("part") == TUNE).alias("tuned")).agg(F.count("*").alias("n")).collect()}
    rest, every = ends.get(False, 0), sum(ends.values())

    def compare(part: pa.RecordBatch, n, seen, tuned, pairs, tuned_pairs) -> pa.Table:
        before = contexts(seen - tuned, n, rest)
        found = estimates(seen - tuned, pairs - tuned_pairs, before, tokens, kinds)
        with np.errstate(divide="ignore"):
            two, one = (np.maximum(np.round(np.log10(found[k] / found[2]) * STEP), -999).astype(np.int64) for k in (0, 1))
        table = pd.DataFrame({"frequency": frequency(before), "two": two, "one": one})
        return pa.Table.from_pandas(table.groupby(["frequency", "two", "one"]).size().reset_index(name="n"), preserve_index=False)

    tuning = joined(rows, counts, compare, "frequency long, two long, one long, n long", tuning=True)
    weights = learn_weights(tuning.groupBy("frequency", "two", "one").agg(F.sum("n").alias("n")).toPandas())

    def add(part: pa.RecordBatch, n, seen, tuned, pairs, tuned_pairs) -> pa.Table:
        before = contexts(seen, n, every)
        found = estimates(seen, pairs, before, tokens, kinds)
        mixed = (weights[frequency(before)].T * found).sum(0)
        starts = np.cumsum(n) - n
        return pa.table({"id": part.column("id"), "held_out": pa.array(part.column("part").to_numpy() == TEST), "n_tokens": n,
                         "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
                         "train_tokens": np.full(len(n), tokens), "base_score": np.add.reduceat(np.log10(found[2]), starts),
                         "score": np.add.reduceat(np.log10(mixed), starts)})

    return joined(rows, counts, add, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                     "base_score double, score double").withColumnRenamed("id", id)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of those that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, F.crc32(docs["doc_id"].cast("string").cast("binary")) % 10)
