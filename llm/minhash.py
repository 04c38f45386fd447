"""Near-duplicate documents by one-permutation MinHash with optimal densification.

A document's set holds its distinct runs of ``words`` lower-cased words (a shorter
text is one run; one without words has no set and no links).  The smallest hash in
each of 128 bins is its signature, empty bins borrow from a bin drawn for them,
and 32 bands of four bins put similar documents into common buckets: a pair at the
threshold of 0.8 shares none with a probability of about 5 in 100 million.

Documents with equal sets are compared once.  Each bucket is a star: every member
is compared with its most popular one, so pairs grow with the members.  Members that
are still apart take the middle in further turns, until a turn finds no link.  Then
all members of a bucket that are still apart are compared with each other, large
buckets block by block.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.plans.common import stored
from fraudlens.sources.tables import read_table
from llm import bytestext as bt
from llm.components import components

BINS, BANDS = 128, 32
BLOCK = 1 << 18  # shingles of a bucket's members that are compared with another block at once
LEAST_WEIGHT = 256  # shingles that a member counts as at least, which bounds the members of a block
SIMILARITY = 80  # per cent of the union that two linked sets share at least

_rng = np.random.default_rng(7)
LOANS = _rng.integers(0, BINS, (4096, BINS))  # bins that an empty bin asks in turn
FACTORS = _rng.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
NONE = np.uint64(2**64 - 1)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and their number."""
    hashes, counts = bt.hashed_words(column)
    starts = np.cumsum(counts) - counts
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        runs[:len(hashes) - k] += hashes[k:] * FACTORS[k] if k < len(hashes) else np.uint64(0)
    runs = bt.mix(runs)
    sets = []
    for start, n in zip(starts.tolist(), counts.tolist()):
        if n >= words:
            sets.append(np.unique(runs[start:start + n - words + 1]))
        else:
            short = (hashes[start:start + n] * FACTORS[:n]).sum(dtype=np.uint64, keepdims=True) + FACTORS[60 - n]
            sets.append(bt.mix(short) if n else short[:0])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else hashes, sizes


def signatures(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` hashes for every set that isn't empty."""
    filled = np.flatnonzero(sizes)
    rows = np.repeat(np.arange(len(filled)), sizes[filled])
    key = rows * BINS + (values >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(key, prepend=-1))
    table = np.full(len(filled) * BINS, NONE)
    table[key[first]] = values[first]
    table = table.reshape(-1, BINS)
    lent = table.copy()
    for loan in LOANS:
        row, empty = np.nonzero(lent == NONE)
        if not len(row):
            break
        lent[row, empty] = table[row, loan[empty]]
    return lent


def sign(docs: DataFrame, words: int) -> DataFrame:
    """(id, n, set_a, set_b, bands): set size, 128 bits that stand for the set, and bucket keys."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in bt.chunks(batches, size=bt.SLICE_BYTES):
            values, sizes = shingle_sets(part.column("text"), words)
            table = signatures(values, sizes)
            width = BINS // BANDS
            keys = bt.mix((table.reshape(-1, BANDS, width) * FACTORS[:width]).sum(2, dtype=np.uint64) + FACTORS[:BANDS])
            sums = [np.append(np.uint64(0), np.cumsum(v, dtype=np.uint64)) for v in (bt.mix(values ^ FACTORS[9]), bt.mix(values * FACTORS[8]))]
            ends = np.append(0, np.cumsum(sizes))
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "n": sizes, **{name: (s[ends[1:]] - s[ends[:-1]]).view(np.int64) for name, s in zip(("set_a", "set_b"), sums)},
                "bands": bt.lists(keys.ravel().view(np.int64), np.where(sizes > 0, BANDS, 0))})

    return docs.mapInArrow(rows, "id long, n long, set_a long, set_b long, bands array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in bt.chunks(batches, size=bt.SLICE_BYTES):
            values, sizes = shingle_sets(part.column("text"), words)
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "shingles": bt.lists(values.view(np.int64), sizes)})

    return docs.mapInArrow(rows, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) whose full sets share at least ``similarity`` per cent of their union."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return both.select("a", "b", "set_a", "set_b", common.alias("common")).where(100 * F.col("common") >= similarity * union).select("a", "b")


def star_pairs(members: DataFrame, similarity: int, turn: int) -> DataFrame:
    """Pairs of each bucket's centre with the members that aren't linked to it yet.

    The first centre is the member that shares most buckets with others.  Later ones
    are drawn from the smallest linked part of each bucket; a pair has about 13
    buckets in common, so it soon meets in one of them."""
    apart = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rank = F.xxhash64("id", "key", F.lit(turn)) if turn else -F.col("popularity")
    parts = members.groupBy("key", "component").agg(F.count("*").alias("size"), F.min(F.struct(rank.alias("rank"), "id", "n")).alias("top"))
    centres = parts.groupBy("key").agg(F.min(F.struct("size", "top", "component")).alias("c"))
    centres = stored(centres.join(apart, "key", "left_semi").select(
        "key", F.col("c.component").alias("own"), F.col("c.top.id").alias("centre"), F.col("c.top.n").alias("size")), "near-centres")
    near = (100 * F.least("n", "size") >= similarity * F.greatest("n", "size")) & (F.col("component") != F.col("own"))
    return members.join(centres, "key").where(near).select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()


def common_shingles(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles each two of the sets share."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    row, new = row[order], np.diff(values[order], prepend=values[order][:1] - 1) != 0
    column = np.cumsum(new) - 1
    several = np.bincount(column)[column] > 1
    row, column = row[several], np.cumsum(new[several]) - 1
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    width = max(1, (1 << 22) // len(sizes))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        has = np.zeros((len(sizes), min(width, int(column[-1]) + 1 - first)), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has @ has.T
    return common


def spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all that the symmetric matrix ``linked`` connects, one less than members."""
    unseen, links = linked.any(0), []
    for root in np.flatnonzero(unseen).tolist():
        waiting = [root] if unseen[root] else []
        unseen[root] = False
        while waiting:
            one = waiting.pop()
            new = np.flatnonzero(linked[one] & unseen).tolist()
            unseen[new] = False
            links += [(one, other) for other in new]
            waiting += new
    return links


def remaining_links(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between all members that share a bucket but no component yet.

    A large bucket is dealt into blocks, and blocks with more than one component
    meet two by two, and each with itself, in a cell; a small bucket is one cell.  Buckets with the same
    members are compared once."""
    weight = F.greatest("n", F.lit(LEAST_WEIGHT))
    apart = (members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
                                        F.bit_xor(F.xxhash64("id")).alias("ids"), F.sum(weight).alias("weight"),
                                        F.min("n").alias("least"), F.max("n").alias("most")).where("low != high")
             .groupBy("size", "ids", "weight", "least", "most").agg(F.min("key").alias("key"))
             .select("key", F.ceil(F.col("weight") / BLOCK).alias("blocks")))
    dealt = stored(members.join(apart, "key").select(
        "key", "id", "n", "component", F.pmod(F.xxhash64("id"), "blocks").alias("block")), "near-dealt")
    blocks = dealt.groupBy("key", "block").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum(weight).alias("weight"))
    other = blocks.select("key", *[F.col(c).alias(f"{c}_2") for c in ("block", "low", "high", "weight")])
    cells = (blocks.join(other, "key").where("block <= block_2")
             .where("least(low, low_2) != greatest(high, high_2)")
             .select("key", "block", "block_2", (F.col("weight") + F.col("weight_2")).alias("weight"),
                     F.xxhash64("key", "block", "block_2").alias("cell")))
    cells = stored(cells, "near-cells")
    groups = 1 + (cells.agg(F.sum("weight")).first()[0] or 0) // (2 * BLOCK)
    sides = cells.select("key", "cell", F.explode(F.array_distinct(F.array("block", "block_2"))).alias("block"))
    met = (dealt.join(sides, ["key", "block"]).select("cell", "id", "component", F.pmod("cell", F.lit(groups)).alias("part"))
           .join(sets, "id"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("cell", "ascending"), ("id", "ascending")])
        cell, id, component = (group[c].to_numpy() for c in ("cell", "id", "component"))
        sizes = group["shingles"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
        values, ends = bt.flat(group["shingles"]), np.append(0, np.cumsum(sizes))
        bounds, links = np.append(np.flatnonzero(np.diff(cell, prepend=cell[0] - 1)), len(cell)).tolist(), []
        for a, b in zip(bounds, bounds[1:]):
            n, own = sizes[a:b].astype(np.float32), component[a:b]
            common = common_shingles(values[ends[a]:ends[b]], sizes[a:b])
            linked = (100 + similarity) * common >= similarity * (n[:, None] + n)
            linked &= own[:, None] != own
            links += [(a + i, a + j) for i, j in spanning(linked)]
        first, second = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": id[first], "b": id[second]})

    return met.groupBy("part").applyInArrow(compare, "a long, b long")


def link_near_duplicates(docs: DataFrame, words: int = 5, similarity: int = SIMILARITY,
                         id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every row of a stored table; the component is
    the smallest id that links reach.  Rows with a null id are linked with nothing."""
    rows = docs.select(docs[f"`{id}`"].cast("long").alias("id"), docs[f"`{text}`"].alias("text"))
    signed = stored(sign(rows, words), "near-signed")
    kinds = stored(signed.where("n > 0 and id is not null").groupBy("set_a", "set_b", "n")
                   .agg(F.min(F.struct("id", "bands")).alias("first")).select("set_a", "set_b", "n", "first.*"), "near-kinds")
    keyed = kinds.select("id", "n", F.explode("bands").alias("key"))
    shared = stored(keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "near-shared")
    members = stored(keyed.join(shared, "key"), "near-members")
    popular = stored(members.groupBy("id").agg(F.sum("size").alias("popularity")), "near-popular")
    members = stored(members.join(popular, "id").select("key", "id", "n", "popularity"), "near-members")
    sets = stored(full_sets(rows.join(popular, "id", "left_semi"), words), "near-sets")

    links, joined = None, members.withColumn("component", F.col("id"))
    for turn in count():
        pairs = stored(star_pairs(joined, similarity, turn), "near-pairs")
        if pairs.isEmpty():
            break
        found = stored(confirmed(pairs, sets, similarity), "near-links")
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        linked = components(links)
        joined = stored(members.join(linked.withColumnRenamed("node", "id"), "id", "left")
                        .withColumn("component", F.coalesce("component", "id")), "near-joined")
    found = stored(remaining_links(joined, sets, similarity), "near-links")
    if not found.isEmpty():
        links = found if links is None else links.unionByName(found)
    result = signed.join(kinds.select("set_a", "set_b", "n", F.col("id").alias("first")), ["set_a", "set_b", "n"], "left")
    if links is not None:
        result = result.join(components(links).withColumnRenamed("node", "first"), "first", "left")
    else:
        result = result.withColumn("component", F.lit(None).cast("long"))
    return result.select(F.col("id").alias(id), F.col("n").alias("n_shingles"),
                         F.coalesce("component", "first", "id").alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on runs of four words; one of each group is kept."""
    linked = link_near_duplicates(read_table(spark, data_dir, "documents"), words=4)
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))
