"""Documents as one run of lower-case terms with single-byte separators.

A term is a run of ASCII letters and digits and of all characters beyond ASCII; only
A-Z are lower-cased.  Every other character becomes a space, and a space stands before
and after each document, so no term reaches into the next one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from llm import bytestext as bt

GAP = 0x20

TERM_BYTES = np.full(256, GAP, np.uint8)
for first, last in (b"09", b"az", (0x80, 0xFF)):
    TERM_BYTES[first:last + 1] = np.arange(first, last + 1)
TERM_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def spaced(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all texts as bytes, and where each text starts in them (nulls are empty)."""
    raw, offsets = bt.text_bytes(column)
    lengths = np.diff(offsets)
    shift = np.arange(len(lengths)) + 1
    out = np.full(len(raw) + len(lengths) + 1, GAP, np.uint8)
    out[np.arange(len(raw)) + np.repeat(shift, lengths)] = TERM_BYTES[raw]
    return out, offsets[:-1] + shift


def term_starts(data: np.ndarray) -> np.ndarray:
    """Where the terms start; the data begins with a space."""
    return np.flatnonzero((data[1:] != GAP) & (data[:-1] == GAP)) + 1


def terms_of(text: str | None) -> list[str]:
    """All terms of one text, in order."""
    data, _ = spaced(pa.array([text], pa.string()))
    return [term.decode() for term in data.tobytes().split(b" ") if term]
