"""Whole-column text work on the raw UTF-8 bytes of an Arrow string column.

The operators that read every word of a corpus do it with numpy over the bytes
of many documents at once: words are found by their white space and known by a
64-bit hash, so that no Python object is made for each word.  Two different
words share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

SLICE_BYTES = 4 << 20  # text hashed at once; a longer document makes a longer slice

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32

_rng = np.random.default_rng(20250101)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_CODES = BYTE_CODES[FOLD]
_BASE = 0x9E3779B97F4A7C15 & ~7 | 3
_INVERSE = pow(_BASE, -1, 2**64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each (nulls are empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about ``size`` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


@lru_cache(maxsize=2)
def _powers(n: int, inverse: bool) -> np.ndarray:
    out = np.full(n, _INVERSE if inverse else _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    size = SLICE_BYTES + 1
    while size < n:
        size *= 2
    return _powers(size, inverse)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` reads any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal bytes, equal hash."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), True)[starts])


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the number of words of each document."""
    inside = ~SPACE[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[filled] = inside[filled]
    last = np.append(filled[1:], len(data)) - 1
    stops[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.diff(np.searchsorted(starts, offsets))


def number(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values in order of appearance: each one's number,
    and where each distinct value appears first."""
    numbers, _ = pd.factorize(hashes)
    seen = np.maximum.accumulate(numbers) if len(numbers) else numbers
    return numbers, np.flatnonzero(np.diff(seen, prepend=-1))


def hashed_spans(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = FOLDED_CODES) -> tuple[np.ndarray, ...]:
    """Hashes, starts and ends of all words, and the number of words of each document."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begins, stops = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, last in slices(offsets):
        part = data[offsets[first]:offsets[last]]
        starts, ends, n = find_words(part, offsets[first:last + 1] - offsets[first])
        found.append(span_hashes(prefix_sums(part, codes), starts, ends))
        begins.append(starts + offsets[first])
        stops.append(ends + offsets[first])
        counts.append(n)
    return np.concatenate(found), np.concatenate(begins), np.concatenate(stops), np.concatenate(counts)


def hashed_words(column: pa.Array, codes: np.ndarray = FOLDED_CODES) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a column, and the number of words of each row."""
    hashes, _, _, counts = hashed_spans(*text_bytes(column), codes)
    return hashes, counts


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    lengths = np.asarray(lengths, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(np.asarray(starts, np.int64) - before, lengths) + np.arange(lengths.sum())


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow list column from its flat values and the length of each list."""
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = 16 << 20) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut the rows of a task into runs with about ``size`` bytes of text, each with a
    number of its own.  The cuts depend on the texts alone, not on where Arrow batches
    end, so a stored table gives the same chunks each time it is read in a session,
    whichever columns are read with the text."""
    from pyspark import TaskContext

    number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
    parts, held = [], 0  # of the chunk that the next rows go on with

    def whole() -> pa.RecordBatch:
        return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        first = 0
        while first < len(batch):
            last = int(np.searchsorted(offsets, offsets[first] + size - held, side="right")) - 1
            last = min(len(batch), last if parts else max(first + 1, last))
            if last > first:
                parts.append(batch.slice(first, last - first))
                held += int(offsets[last] - offsets[first])
                first = last
            if first < len(batch):
                yield number, whole()
                number, parts, held = number + 1, [], 0
    if parts:
        yield number, whole()


def buckets_of(spark) -> int:
    """How many groups to deal hashed keys into: they follow the shuffle partitions."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket(hashes: np.ndarray, n: int) -> np.ndarray:
    """The bucket of each hash; buckets rise with the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int32)


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """All values of a list column, one list after the other."""
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def pack_rows(rows: pa.RecordBatch) -> bytes:
    """Whole rows as one compressed value, to meet what other tasks found out about them."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()
