"""Byte-level BPE of whole corpora, encoding each distinct word once.

Texts are cut where no token can cross (before the white-space character that
leads a word).  The distinct words of all documents are dealt out by their hash,
each is encoded once, and the ids go back to where the word stood.  Decoding
looks up every id in the token-byte table.  A null or empty text has no ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import read_table
from llm import bytestext as bt

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# First bytes of the characters beyond ASCII that may be white space.
WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

ENCODED = "{id} long, ids array<int>"
CHUNK_BYTES = 6 << 20  # text whose words are cut and put back at once
KNOWN_WORDS = 200_000  # words that a task remembers the ids of


def read_ranks(path: str) -> bytes:
    """The rank file as bytes, so that executors need no copy of it."""
    with open(path, "rb") as lines:
        return lines.read()


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@lru_cache(maxsize=2)
def encoding(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=token_bytes(ranks), special_tokens={})


@lru_cache(maxsize=2)
def token_table(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes, one after the other, with each one's start and length."""
    table = token_bytes(ranks)
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    tokens = sorted(table, key=table.get)
    lengths[[table[t] for t in tokens]] = [len(t) for t in tokens]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into words with their leading space: starts, ends, pieces of each text."""
    cut = np.zeros(len(data) + 1, bool)
    space = bt.SPACE[data]
    cut[:-2] = space[:-1] & ~space[1:] & ~WIDE_SPACE[data[1:]] if len(data) > 1 else False
    cut[offsets[1:][offsets[1:] > 0] - 1] = False  # white space at the end of a text
    cut[offsets] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), np.diff(np.searchsorted(starts, offsets))


def cut_pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """Pieces of each text, the distinct piece that each one is, the distinct pieces and their hashes."""
    data, offsets = bt.text_bytes(column)
    all_starts, all_ends, counts, hashes = [], [], [], []
    for first, last in bt.slices(offsets):
        part = data[offsets[first]:offsets[last]]
        starts, ends, n = find_pieces(part, offsets[first:last + 1] - offsets[first])
        hashes.append(bt.span_hashes(bt.prefix_sums(part, bt.BYTE_CODES), starts, ends))
        all_starts.append(starts + offsets[first])
        all_ends.append(ends + offsets[first])
        counts.append(n)
    if not hashes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), [], np.zeros(0, np.uint64)
    hashes, starts, ends = map(np.concatenate, (hashes, all_starts, all_ends))
    which, seen = bt.number(hashes)
    raw = data.tobytes()
    return np.concatenate(counts), which, [raw[a:b] for a, b in zip(starts[seen], ends[seen])], hashes[seen]


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers as compressed byte planes: the high bytes are mostly equal."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack_numbers(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, codec="zstd", asbytes=True), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def encode(docs: DataFrame, ranks: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every row as (id, ids).  ``docs`` is a stored table; rows
    with repeated or null ids keep one result each."""
    spark = docs.sparkSession
    n_buckets = bt.buckets_of(spark)
    rows = docs.select(docs[f"`{id}`"].cast("long").alias("id"), docs[f"`{text}`"].alias("text"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, part in bt.chunks(batches, size=CHUNK_BYTES):
            counts, which, _, hashes = cut_pieces(part.column("text"))
            yield pa.RecordBatch.from_pydict({
                "chunk": [chunk], "row_ids": bt.lists(part.column("id"), [len(part)]),
                "n_pieces": bt.lists(counts, [len(counts)]), "pieces": [pack_numbers(which)],
                "n_words": [len(hashes)], "buckets": [pack_numbers(bt.bucket(hashes, n_buckets))]})

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, part in bt.chunks(batches, size=CHUNK_BYTES):
            _, _, found, hashes = cut_pieces(part.column("text"))
            of = bt.bucket(hashes, n_buckets)
            order = np.argsort(of, kind="stable")
            used, sizes = np.unique(of, return_counts=True)
            runs = [[found[i] for i in run.tolist()] for run in np.split(order, np.cumsum(sizes)[:-1])] if len(used) else []
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(used, pa.int32()), "chunk": pa.array(np.full(len(used), chunk)), "n": sizes,
                "lengths": pa.array([pack_numbers(np.fromiter(map(len, run), np.int64)) for run in runs], pa.binary()),
                "words": pa.array([pa.compress(b"".join(run), codec="zstd", asbytes=True) for run in runs], pa.binary())})

    def encode_words(group: pa.Table) -> pa.Table:
        bpe, known, rows = encoding(ranks), {}, []
        for row in (group.slice(i, 1).to_pylist()[0] for i in range(len(group))):
            ends = np.append(0, np.cumsum(unpack_numbers(row["lengths"], row["n"])))
            if len(known) > KNOWN_WORDS:
                known.clear()
            run = pa.decompress(row["words"], int(ends[-1]), codec="zstd", asbytes=True)
            ids = []
            for a, b in zip(ends.tolist(), ends[1:].tolist()):
                word = run[a:b]
                if word not in known:
                    known[word] = bpe.encode_ordinary(word.decode("utf-8", "replace"))
                ids.append(known[word])
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            rows.append({"chunk": row["chunk"], "bucket": row["bucket"], "n": row["n"], "lengths": pack_numbers(lengths),
                         "ids": pack_numbers(np.fromiter((i for one in ids for i in one), np.int64, int(lengths.sum())))})
        return pa.Table.from_pylist(rows, pa.schema([("chunk", pa.int64()), ("bucket", pa.int32()), ("n", pa.int64()),
                                                     ("lengths", pa.binary()), ("ids", pa.binary())]))

    def put_back(where: pa.Table, found: pa.Table) -> pa.Table:
        counts, row = bt.flat(where["n_pieces"]), where.select(["pieces", "n_words", "buckets"]).to_pylist()[0]
        which = unpack_numbers(row["pieces"], int(counts.sum()))
        at = np.argsort(unpack_numbers(row["buckets"], row["n_words"]), kind="stable")
        n_ids, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for run in found.sort_by("bucket").to_pylist():
            n_ids.append(unpack_numbers(run["lengths"], run["n"]))
            ids.append(unpack_numbers(run["ids"], int(n_ids[-1].sum())))
        n_ids, ids = np.concatenate(n_ids), np.concatenate(ids)
        starts, lengths = np.zeros((2, len(at)), np.int64)
        starts[at], lengths[at] = np.cumsum(n_ids) - n_ids, n_ids
        sizes = np.diff(np.append(0, np.cumsum(lengths[which]))[np.append(0, np.cumsum(counts))])
        return pa.table({id: where["row_ids"].combine_chunks().flatten(),
                         "ids": bt.lists(ids[bt.ranges(starts[which], lengths[which])].astype(np.int32), sizes)})

    encoded = (rows.mapInArrow(words, "bucket int, chunk long, n long, lengths binary, words binary")
               .groupBy("bucket").applyInArrow(encode_words, "chunk long, bucket int, n long, lengths binary, ids binary"))
    return (rows.mapInArrow(texts, "chunk long, row_ids array<long>, n_pieces array<long>, pieces binary, "
                                   "n_words long, buckets binary")
            .groupBy("chunk").cogroup(encoded.groupBy("chunk"))
            .applyInArrow(put_back, ENCODED.format(id=id)))


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """Add the decoded bytes of every row's ids as the binary column ``decoded``."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts, lengths = token_table(ranks)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                column = part.column(ids)
                tokens = column.flatten().to_numpy().astype(np.int64)
                counts = column.value_lengths().fill_null(0).to_numpy()
                ends = np.append(0, np.cumsum(lengths[tokens]))[np.append(0, np.cumsum(counts))]
                found = data[bt.ranges(starts[tokens], lengths[tokens])].tobytes()
                yield part.append_column("decoded", pa.array([found[a:b] for a, b in zip(ends, ends[1:])], pa.binary()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(look_up, f"{fields}, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
