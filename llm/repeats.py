"""Remove passages of 200 bytes or more that also occur anywhere else.

Suffix arrays find the repeats, in shards that hold equal passages together.  A
window of 200 bytes belongs to its smallest 64-byte hash, so equal windows have
the same one; neighbouring windows with the same smallest hash form a segment.
Segments whose hash occurs once in the corpus can't hold a repeat.  Each distinct one
of the others goes once to the shard of its hash, with the number of its copies, and
the shard's suffix array and common prefixes tell which of its windows repeat.

A line that many documents share gives each of them a segment of its own with the same
hash.  Such a crowd doesn't go to one shard: its windows are dealt out by their own
hashes and counted.

A null or empty text has nothing to remove.  All columns of the documents stay
together in the struct ``doc``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.plans.common import stored
from fraudlens.sources.tables import read_table
from llm import bytestext as bt
from llm.suffix_array import common_prefixes, suffix_array

LENGTH = 200  # bytes of a passage that counts as repeated
GRAM = 64     # bytes of the hashes that lead equal passages together
NOTHING, ALL, SOME = 0, 1, 2  # repeated windows of a segment
CROWDED = 3  # a segment whose windows are counted one by one
CROWD = 512  # distinct segments of one hash that a shard takes at most
SLICE_BYTES = 1 << 20  # text whose windows are hashed at once
SHARD_BYTES = 1 << 20  # sorted at once; segments of one hash stay together


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest of every ``width`` neighbouring hashes."""
    at, reach = np.arange(len(hashes), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = at[:-step], at[step:]
        at = np.where(hashes[b] < hashes[a], b, a)
        reach += step
    return at


def find_segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last window, leading hash and own hash of every segment."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums = bt.prefix_sums(data, bt.BYTE_CODES)
    at = np.arange(len(data) - GRAM + 1)
    hashes = bt.span_hashes(sums, at, at + GRAM)
    lead = smallest(hashes, LENGTH - GRAM + 1)
    left = np.repeat(offsets[1:], np.diff(offsets))[:len(lead)] - np.arange(len(lead))
    windows = np.flatnonzero(left >= LENGTH)
    lead = lead[windows]
    new = (np.diff(lead, prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(windows)) - 1
    first, last, lead = windows[first], windows[last], lead[first]
    # The smallest hashes are all small; mixed again, they spread over all buckets.
    return first, last, bt.mix(hashes[lead]), bt.span_hashes(sums, first, last + LENGTH)


def segments(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Segments of all texts of a column, and the distinct ones in order of their leading hash:
    first, last, distinct number of each; leading hash, own hash, example and count of the distinct."""
    data, offsets = bt.text_bytes(column)
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2]
    for a, b in bt.slices(offsets, SLICE_BYTES):
        first, last, lead, own = find_segments(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        found.append((first + offsets[a], last + offsets[a], lead, own))
    first, last, lead, own = map(np.concatenate, zip(*found))
    order = np.lexsort((own, lead))
    new = np.ones(len(order), bool)
    new[1:] = (lead[order][1:] != lead[order][:-1]) | (own[order][1:] != own[order][:-1])
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    example = order[new]
    return first, last, which, lead[example], own[example], example, np.bincount(which, minlength=len(example))


def by_bucket(lead: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(bt.bucket(lead, n_buckets), return_counts=True)


def in_order(group: pa.Table, *keys: str) -> pa.Table:
    """A group's rows in an order that doesn't depend on how they arrived."""
    return group.sort_by([(k, "ascending") for k in keys])


def window_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hashes of all windows of the segments, one segment after the other."""
    sizes = last - first + LENGTH
    offsets, found = np.append(0, np.cumsum(sizes)), [np.zeros(0, np.uint64)]
    for a, b in bt.slices(offsets, SLICE_BYTES):
        sums = bt.prefix_sums(data[bt.ranges(first[a:b], sizes[a:b])], bt.BYTE_CODES)
        at = bt.ranges(offsets[a:b] - offsets[a], sizes[a:b] - LENGTH + 1)
        found.append(bt.span_hashes(sums, at, at + LENGTH))
    return np.concatenate(found)


def choose(group: pa.Table, crowd: int = CROWD) -> pa.Table:
    """Which chunk sends each segment to the shard, as 2 if it has copies, else 1;
    0 for the other chunks and for segments that can't repeat.  ``CROWDED`` for all
    chunks where more than ``crowd`` distinct segments have the same leading hash."""
    group = in_order(group, "chunk")
    lead, own, n = (bt.flat(group[c]) for c in ("lead", "own", "n"))
    leads, _ = bt.number(lead)
    repeated = np.bincount(leads, n)[leads] > 1
    which, first = bt.number(bt.mix(lead.view(np.uint64)) + own.view(np.uint64))
    copies = np.zeros(len(lead), np.int8)
    copies[first] = np.minimum(np.bincount(which, n), 2)
    copies[np.bincount(leads[first])[leads] > crowd] = CROWDED
    sizes = group["lead"].combine_chunks().value_lengths().to_numpy()
    return pa.table({"chunk": group["chunk"], "bucket": group["bucket"],
                     "copies": bt.lists(np.where(repeated, copies, 0).astype(np.int8), sizes)})


def repeated_windows(found: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """Which windows of each segment occur elsewhere, by the suffix array of the segments.
    A window does if an equal one stands beside it there, or if its segment has copies."""
    parts, starts, at = [], np.zeros(len(found), np.int64), 0
    for k, segment in enumerate(found):
        # Each segment ends with a mark and a number of its own, so no match runs past it.
        end = np.array([1, 2 + k % 256, 2 + k // 256 % 256, 2 + k // 65536], np.int16)
        parts += [np.frombuffer(segment, np.uint8).astype(np.int16) + 2, end]
        starts[k], at = at, at + len(segment) + 4
    text = np.concatenate([*parts, [0]])
    before, common = common_prefixes(text, suffix_array(text))
    repeated = common >= LENGTH
    repeated[before[repeated]] = True
    return [repeated[s:s + len(f) - LENGTH + 1] | (n > 1) for s, f, n in zip(starts.tolist(), found, copies.tolist())]


def count_windows(sent: pa.Table) -> pa.Table:
    """For every chunk's crowded windows of a bucket: 1 if they repeat, else 0."""
    which, _ = bt.number(bt.flat(sent["own"]))
    repeated = np.bincount(which, bt.flat(sent["copies"]))[which] > 1
    sizes = sent["own"].combine_chunks().value_lengths().to_numpy()
    return pa.table({"chunk": sent["chunk"], "bucket": sent["bucket"], "state": bt.lists(repeated.astype(np.int8), sizes),
                     "partly": bt.lists(pa.array([], pa.binary()), np.zeros(len(sent), np.int64))})


def search(spots: pa.Table, sent: pa.Table) -> pa.Table:
    """For every chunk's segments of a bucket: which of their windows repeat."""
    if not len(spots):
        return count_windows(sent)
    states, partly, crowded = {}, {}, np.zeros(0, np.int64)
    if len(sent):
        sent = in_order(sent, "chunk")
        lead, own, copies = (bt.flat(sent[c]) for c in ("lead", "own", "copies"))
        found = [x for c in sent["found"].chunks for x in c.flatten().to_pylist()]
        crowded = np.unique(lead[copies == CROWDED])
        order = np.argsort(lead, kind="stable")
        order = order[copies[order] != CROWDED]
    if len(sent) and len(order):
        sizes = np.cumsum([len(found[i]) for i in order])
        part = np.append(0, sizes[:-1]) // SHARD_BYTES
        new_lead = np.diff(lead[order], prepend=lead[order][0] - 1) != 0
        part = part[np.maximum.accumulate(np.where(new_lead, np.arange(len(order)), 0))]
        for one in np.split(order, np.flatnonzero(np.diff(part)) + 1):
            for i, repeated in zip(one.tolist(), repeated_windows([found[i] for i in one], copies[one])):
                key = (int(lead[i]), int(own[i]))
                states[key] = ALL if repeated.all() else SOME if repeated.any() else NOTHING
                if states[key] == SOME:
                    partly[key] = np.packbits(repeated).tobytes()
    keys = list(zip(bt.flat(spots["lead"]).tolist(), bt.flat(spots["own"]).tolist()))
    sizes = spots["lead"].combine_chunks().value_lengths().to_numpy()
    state = np.fromiter((states.get(k, NOTHING) for k in keys), np.int8, len(keys))
    if len(crowded):
        state[np.isin(bt.flat(spots["lead"]), crowded)] = CROWDED
    some = state == SOME
    row = np.repeat(np.arange(len(sizes)), sizes)
    return pa.table({"chunk": spots["chunk"], "bucket": spots["bucket"], "state": bt.lists(state, sizes),
                     "partly": bt.lists(pa.array([partly[keys[i]] for i in np.flatnonzero(some)], pa.binary()),
                                        np.bincount(row[some], minlength=len(sizes)))})


def count_before(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place, and in all."""
    out = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, dtype=np.int32, out=out[1:])
    return out


def whole_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """Remove the rest of each UTF-8 character that has a removed byte."""
    character = np.cumsum((data & 0xC0) != 0x80)
    gone = np.zeros(len(data) + 1, bool)
    gone[character[removed]] = True
    return gone[character]


def remove_spans(column: pa.Array, state: np.ndarray, partly: list[bytes], counted: np.ndarray,
                 characters: bool = False) -> dict[str, pa.Array]:
    """Cut the bytes of repeated windows out of every text.  ``counted`` tells which of the
    distinct crowded windows repeat, in order of their hashes."""
    data, offsets = bt.text_bytes(column)
    first, last, which, *_ = segments(column)
    marks = np.zeros(len(data) + LENGTH + 1, np.int32)
    of = state[which] if len(which) else which
    np.add.at(marks, first[of == ALL], 1)
    np.add.at(marks, last[of == ALL] + LENGTH, -1)
    nth = np.cumsum(state == SOME) - 1
    for i in np.flatnonzero(of == SOME).tolist():
        windows = np.flatnonzero(np.unpackbits(np.frombuffer(partly[nth[which[i]]], np.uint8))) + first[i]
        marks[windows] += 1
        marks[windows + LENGTH] -= 1
    crowd = np.flatnonzero(of == CROWDED)
    if len(crowd):
        _, distinct = np.unique(window_hashes(data, first[crowd], last[crowd]), return_inverse=True)
        windows = bt.ranges(first[crowd], last[crowd] - first[crowd] + 1)[counted[distinct]]
        marks[windows] += 1
        marks[windows + LENGTH] -= 1
    removed = np.cumsum(marks, dtype=np.int32)[:len(data)] > 0
    if characters:
        removed = whole_characters(data, removed)
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = removed[filled]
    total = lambda flags: np.diff(count_before(flags)[offsets]).astype(np.int64)
    kept, ends = data[~removed].tobytes(), count_before(~removed)[offsets].tolist()
    return {"n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(total(removed)), "n_spans": pa.array(total(begins)),
            "kept": pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary())}


def remove_repeats(docs: DataFrame, text: str = "text", crowd: int = CROWD, characters: bool = False) -> DataFrame:
    """(doc, n_bytes, n_removed, n_spans, kept) of every row of a stored table.  With
    ``characters``, one that a cut would split is removed whole, so ``kept`` is text."""
    spark = docs.sparkSession
    n_buckets = bt.buckets_of(spark)
    rows = docs.select(docs[f"`{text}`"].alias("text"), F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != text]).alias("rest"))

    def spot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, part in bt.chunks(batches):
            *_, lead, own, _, n = segments(part.column("text"))
            used, sizes = by_bucket(lead, n_buckets)
            yield pa.RecordBatch.from_pydict({
                "bucket": used, "chunk": np.full(len(used), chunk), "lead": bt.lists(lead.view(np.int64), sizes),
                "own": bt.lists(own.view(np.int64), sizes), "n": bt.lists(n.astype(np.int32), sizes)})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, part in bt.chunks(batches):
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "rows": [bt.pack_rows(part)]})

    def ship(text_rows: pa.Table, chosen: pa.Table) -> pa.Table:
        column = bt.unpack_rows(text_rows["rows"][0].as_py()).column("text")
        first, last, _, lead, own, example, n = segments(column)
        copies = bt.flat(in_order(chosen, "bucket")["copies"])
        # Of a crowd, the shard only gets to know its hash.
        crowded = copies == CROWDED
        again = np.append(False, lead[1:] == lead[:-1])[:len(lead)]
        sent = np.flatnonzero((copies > 0) & ~(crowded & again))
        data = bt.text_bytes(column)[0]
        used, sizes = by_bucket(lead[sent], n_buckets)
        found = [b"" if crowded[k] else data[first[i]:last[i] + LENGTH].tobytes() for k, i in zip(sent.tolist(), example[sent].tolist())]
        chunk = text_rows["chunk"][0].as_py()
        segments_sent = pa.table({
            "bucket": used, "chunk": np.full(len(used), chunk), "lead": bt.lists(lead[sent].view(np.int64), sizes),
            "own": bt.lists(own[sent].view(np.int64), sizes), "copies": bt.lists(copies[sent].astype(np.int8), sizes),
            "found": bt.lists(pa.array(found, pa.binary()), sizes)})
        if not crowded.any():
            return segments_sent
        a, b = first[example[crowded]], last[example[crowded]]
        windows, distinct = np.unique(window_hashes(data, a, b), return_inverse=True)
        times = np.minimum(np.bincount(distinct, np.repeat(n[crowded], b - a + 1)), 2)
        used, sizes = by_bucket(windows, n_buckets)
        none = np.zeros(len(used), np.int64)
        return pa.concat_tables([segments_sent, pa.table({
            "bucket": used + np.int32(n_buckets), "chunk": np.full(len(used), chunk), "lead": bt.lists(none[:0], none),
            "own": bt.lists(windows.view(np.int64), sizes), "copies": bt.lists(times.astype(np.int8), sizes),
            "found": bt.lists(pa.array([], pa.binary()), none)})])

    def finish(text_rows: pa.Table, found: pa.Table) -> pa.Table:
        part, found = bt.unpack_rows(text_rows["rows"][0].as_py()), in_order(found, "bucket")
        partly = [x for c in found["partly"].chunks for x in c.flatten().to_pylist()]
        n_shards = int((found["bucket"].to_numpy() < n_buckets).sum())
        state, counted = bt.flat(found["state"][:n_shards]), bt.flat(found["state"][n_shards:])
        cut = remove_spans(part.column("text"), state, partly, counted.astype(bool), characters)
        return pa.table({"text": part.column("text"), "rest": part.column("rest"), **cut})

    spots = stored(rows.select("text").mapInArrow(spot, "bucket int, chunk long, lead array<long>, own array<long>, n array<int>"), "repeat-spots")
    chosen = spots.groupBy("bucket").applyInArrow(lambda group: choose(group, crowd), "chunk long, bucket int, copies array<byte>")
    texts = "chunk long, rows binary"
    sent = (rows.select("text").mapInArrow(send, texts).groupBy("chunk").cogroup(chosen.groupBy("chunk"))
            .applyInArrow(ship, "bucket int, chunk long, lead array<long>, own array<long>, copies array<byte>, found array<binary>"))
    # Sorting suffixes takes long for few bytes, so its tasks aren't merged by their size.
    found = (spots.drop("n").repartition(n_buckets // 2, "bucket").groupBy("bucket")
             .cogroup(sent.repartition(n_buckets // 2, "bucket").groupBy("bucket"))
             .applyInArrow(search, "chunk long, bucket int, state array<byte>, partly array<binary>"))
    rest = rows.schema["rest"].dataType.simpleString()
    cut = (rows.mapInArrow(send, texts).groupBy("chunk").cogroup(found.groupBy("chunk"))
           .applyInArrow(finish, f"text string, rest {rest}, n_bytes long, n_removed long, n_spans long, kept binary"))
    doc = F.struct(*[F.col("text").alias(c) if c == text else F.col("rest").getField(c).alias(c) for c in docs.columns])
    return cut.select(doc.alias("doc"), "n_bytes", "n_removed", "n_spans", "kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
