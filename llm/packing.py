"""Mixture-controlled packing of documents into training sequences.

Each source is a queue of tokens that is served in slots of ``SLOT`` tokens.  The
queue that is furthest behind its share is served next, so every window holds the
sources in their target proportions to within a slot, and what a window lacks is
carried to the next one, across tasks too.  A queue that has ended leaves its share to
the others.  Without targets the shares are those of the corpus: all queues end
together.  What is left of the queues at the end of a task is shorter than a slot;
these ends fill the last windows.  Only the very last window is padded.

A null or empty text is one end token; null sources form one queue with "".
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.plans.common import stored
from fraudlens.sources.tables import read_table
from llm import bytestext as bt
from llm.numbering import place

WINDOW = 2048
SLOT = 256
END = 1  # id that closes each document
CHUNK_BYTES = 8 << 20  # text that is tokenized at once
KNOWN_WORDS = 600_000  # words whose ids a worker remembers, to save time only

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SERVED = f"{PIECE}, source string, task int, slot long, at int, ids binary"


def read_vocabulary(path: str) -> str:
    """The tokenizer file as text, so that executors need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(vocabulary)
    made.encode_special_tokens = True
    return made


@lru_cache(maxsize=1)
def known_words(vocabulary: str) -> dict[int, bytes]:
    """Ids of words that this worker has met, by the words' hashes."""
    return {}


def word_ids(words: list[str], hashes: list[int], vocabulary: str) -> list[bytes]:
    """The ids of each word; those met before aren't encoded again."""
    known = known_words(vocabulary)
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [k for k, h in enumerate(hashes) if h not in known]
    for first in range(0, len(new), 10_000):  # the library's results are large
        part = new[first:first + 10_000]
        found = tokenizer(vocabulary).encode_batch([words[k] for k in part], add_special_tokens=False)
        known.update((hashes[k], np.array(e.ids, np.uint32).tobytes()) for k, e in zip(part, found))
    return [known[h] for h in hashes]


def tokenize(column: pa.Array, vocabulary: str, end: int = END) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after the other, and the number of ids of each.

    No token crosses white space, so each distinct word is encoded once."""
    data, offsets = bt.text_bytes(column)
    hashes, starts, ends, counts = bt.hashed_spans(data, offsets)
    which, seen = bt.number(hashes)
    raw = data.tobytes()
    words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[seen], ends[seen])]
    ids = word_ids(words, hashes[seen].tolist(), vocabulary) + [np.array([end], np.uint32).tobytes()]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    values = np.frombuffer(b"".join(ids), np.uint32)
    which = np.insert(which, np.cumsum(counts), len(ids) - 1)
    sizes = np.diff(np.append(0, np.cumsum(lengths[which]))[np.append(0, np.cumsum(counts + 1))])
    return values[bt.ranges((np.cumsum(lengths) - lengths)[which], lengths[which])], sizes


def crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def serve(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Cut (doc_id, text, source) into pieces by the slots of each source's queue.
    Pieces of slots that aren't full at the end of a task keep their ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [part.split()[0] for part in SERVED.split(", ")]
        types = [pa.int64()] * 5 + [pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
        served: dict[str, int] = {}
        waiting: dict[str, list[tuple]] = {}
        task = None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(fields)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], fields)

        for chunk, part in bt.chunks(batches, size=CHUNK_BYTES):
            task, done = chunk >> 32, []
            ids, sizes = tokenize(part.column("text"), vocabulary)
            ends = np.cumsum(sizes)
            for doc, source, end, size in zip(part.column("doc_id").to_pylist(), part.column("source").to_pylist(),
                                              ends.tolist(), sizes.tolist()):
                start, begin = 0, end - size
                place_in_queue = served.get(source, 0)
                open_slot = waiting.setdefault(source, [])
                while start < size:
                    slot, at = divmod(place_in_queue, SLOT)
                    length = min(SLOT - at, size - start)
                    own = ids[begin + start:begin + start + length]
                    open_slot.append((doc, start, length, crc(own), size, source, task, slot, at, own))
                    start += length
                    place_in_queue += length
                    if at + length == SLOT:
                        done += [(*row[:-1], None) for row in open_slot]
                        open_slot.clear()
                served[source] = place_in_queue
            yield table(done)
        yield table([(*row[:-1], row[-1].astype("<u4").tobytes()) for rows in waiting.values() for row in rows])

    return docs.mapInArrow(cut, SERVED)


def order_slots(pieces: DataFrame, n_parts: int, targets: dict[str, float] | None = None) -> DataFrame:
    """The place of every full slot: the queue furthest behind its share comes first."""
    slots = pieces.where("ids is null and at = 0").select("source", "task", "slot", F.lit(1).alias("one"))
    queued = slots.groupBy("source", "task").agg(F.count("*").alias("n"))
    queued = place(queued, "task", [F.col("task")], F.col("n"), "before", ("source",))
    totals = queued.groupBy("source").agg(F.sum("n").alias("total"))
    weight, end = F.col("total").cast("double"), 1.0
    if targets:
        known = F.create_map(*[F.lit(x) for source, share in targets.items() for x in (source, float(share))])
        whole = totals.agg(F.sum("total")).first()[0] or 0
        weight = F.coalesce(known[F.col("source")] * whole, weight)
        end = totals.agg(F.max(F.col("total") / weight)).first()[0] or 1.0
    # A queue of weight w owes its k-th slot at the time (k + 1/2) / w, whatever the others still hold.
    due = (F.col("before") + F.col("slot") + 0.5) / F.col("weight")
    timed = (slots.join(queued.join(totals.withColumn("weight", weight), "source").drop("n"), ["source", "task"])
             .select("source", "task", "slot", "one", due.alias("due"), F.floor(due / end * n_parts).cast("int").alias("part")))
    return place(timed, "part", [F.col("due"), F.col("source"), F.col("task"), F.col("slot")], F.col("one"), "turn").select(
        "source", "task", "slot", "turn")


def pack_ends(ends: DataFrame, first: int) -> DataFrame:
    """Line up the ends of all queues from token ``first`` on, cut at the windows."""
    lined = place(ends, "task", [F.col("source"), F.col("at")], F.col("length"), "token")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                ids, token, start = np.frombuffer(row["ids"], "<u4"), first + row["token"], row["start"]
                while len(ids):
                    own = ids[:WINDOW - token % WINDOW]
                    rows.append({"doc_id": row["doc_id"], "start": start, "length": len(own), "ids_crc32": crc(own),
                                 "doc_tokens": row["doc_tokens"], "sequence_id": token // WINDOW, "offset": token % WINDOW})
                    ids, token, start = ids[len(own):], token + len(own), start + len(own)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return lined.mapInArrow(cut, f"{PIECE}, sequence_id long, offset long")


def pack(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", source: str = "source",
         targets: dict[str, float] | None = None) -> DataFrame:
    """One row per piece of a document with the sequence and offset that hold it.

    ``targets`` gives sources the share of tokens (above 0) that they shall have in each
    window; the others share the rest by their sizes.  Rows with repeated or null ids are
    packed each; their pieces carry the same id.
    """
    queue = F.coalesce(docs[f"`{source}`"].cast("string"), F.lit(""))
    rows = docs.select(docs[f"`{id}`"].cast("long").alias("doc_id"), docs[f"`{text}`"].alias("text"), queue.alias("source"))
    pieces = stored(serve(rows, vocabulary), "packing-pieces")
    turns = stored(order_slots(pieces, bt.buckets_of(docs.sparkSession), targets), "packing-turns")
    per_window = WINDOW // SLOT
    full = (pieces.where("ids is null").join(turns, ["source", "task", "slot"])
            .select(*[p.split()[0] for p in PIECE.split(", ")], F.floor(F.col("turn") / per_window).alias("sequence_id"),
                    (F.col("turn") % per_window * SLOT + F.col("at")).alias("offset")))
    return full.unionByName(pack_ends(pieces.where("ids is not null"), turns.count() * SLOT))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document of the corpus packed into sequences of 2048 tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents"), read_vocabulary(path))
