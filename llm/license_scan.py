"""Find licence notices and licence texts in documents.

Templates mark which parts of a wording may be missing and which may be replaced
(``license_templates``).  They are compiled into one automaton over words, which is run
wherever a document has the first two words of a template; a place is accepted if the
mandatory wording stands there exactly.  Names of licences are reported on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import read_table
from llm import bytestext as bt
from llm.license_templates import PHRASES, TEMPLATES
from llm.terms import GAP, spaced, term_starts, terms_of

MARKUP = re.compile(r"\[|\]|<\w+:\d+>|[^\[\]<>]+")
FOREIGN = -1  # a word that no template has
PLACES = "array<struct<label:string,first:long,length:long>>"


class TemplateAutomaton:
    """All templates as one automaton.  ``moves`` and ``skips`` lead from a position in a
    template over a word, or over nothing; sets of positions are turned into states when
    a text first reaches them."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.words: dict[str, int] = {}
        self.moves: list[tuple[int | None, int] | None] = []   # (word, None for any; next position)
        self.skips: list[list[int]] = []
        self.labels: dict[int, str] = {}
        begins = [self._compile(label, text) for label, text in templates]
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.next: list[dict[int, int]] = []
        self.accepts: list[frozenset] = []
        self.dead = self._state(frozenset())
        self.start = self._state(frozenset(begins))

    def _position(self) -> int:
        self.moves.append(None)
        self.skips.append([])
        return len(self.moves) - 1

    def _compile(self, label: str, text: str) -> int:
        at = begin = self._position()
        opened: list[int] = []
        for mark in MARKUP.findall(text):
            if mark == "[":
                opened.append(at)
            elif mark == "]":
                self.skips[opened.pop()].append(at)
            elif mark.startswith("<"):
                first, room = at, int(mark[1:-1].split(":")[1])
                spots = [first]
                for _ in range(room):
                    new = self._position()
                    self.moves[at] = (None, new)
                    at = new
                    spots.append(at)
                for spot in spots[:-1]:
                    self.skips[spot].append(at)
            else:
                for word in terms_of(mark):
                    new = self._position()
                    self.moves[at] = (self.words.setdefault(word, len(self.words)), new)
                    at = new
        self.labels[at] = label
        return begin

    def _state(self, positions: frozenset) -> int:
        reached, left = set(positions), list(positions)
        while left:
            for new in self.skips[left.pop()]:
                if new not in reached:
                    reached.add(new)
                    left.append(new)
        key = frozenset(reached)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.next.append({})
            self.accepts.append(frozenset(self.labels[p] for p in key if p in self.labels))
        return self.states[key]

    def step(self, state: int, word: int) -> int:
        """The state after one more word (``FOREIGN`` if no template has it)."""
        known = self.next[state].get(word)
        if known is None:
            moves = [self.moves[p] for p in self.sets[state]]
            known = self._state(frozenset(m[1] for m in moves if m and m[0] in (None, word)))
            self.next[state][word] = known
        return known

    def openings(self) -> np.ndarray:
        """Which pairs of words can begin a template, as a table of both words' numbers + 1."""
        n = len(self.words) + 1
        pairs = np.zeros((n, n), bool)
        for a in range(n):
            after = self.step(self.start, a - 1)
            if after != self.dead:
                pairs[a] = [self.step(after, b - 1) != self.dead for b in range(n)]
        return pairs

    def match(self, words: list[int]) -> dict[str, int]:
        """The labels of the templates that the words begin with, and how many words the
        longest such wording takes."""
        state, found = self.start, {}
        for length, word in enumerate(words, 1):
            state = self.step(state, word)
            if state == self.dead:
                break
            for label in self.accepts[state]:
                found[label] = length
        return found


def find_places(codes: np.ndarray, ends: np.ndarray, machine: TemplateAutomaton, pairs: np.ndarray,
                longest: int) -> list[tuple[int, str, int]]:
    """(word, label, length) of all accepted wordings; ``ends`` gives the end of each word's document."""
    if len(codes) < 2:
        return []
    begins = np.flatnonzero(pairs[codes[:-1] + 1, codes[1:] + 1] & (ends[:-1] > np.arange(1, len(codes))))
    return [(at, label, length) for at in begins.tolist()
            for label, length in sorted(machine.match(codes[at:min(at + longest, int(ends[at]))].tolist()).items())]


def find_phrases(codes: np.ndarray, ends: np.ndarray, phrases: list[tuple[str, list[int]]]) -> list[tuple[int, str, int]]:
    """(word, label, length) of all places where a phrase's words stand side by side."""
    found = []
    for label, words in phrases:
        at = np.flatnonzero(codes[:max(0, len(codes) - len(words) + 1)] == words[0])
        for k, word in enumerate(words[1:], 1):
            at = at[codes[at + k] == word]
        at = at[at + len(words) <= ends[at]]
        found += [(place, label, len(words)) for place in at.tolist()]
    return sorted(found)


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] = TEMPLATES,
                  phrases: list[tuple[str, str]] = PHRASES) -> DataFrame:
    """Every document as (id, n_words, n_covered, names, licenses).

    ``names`` and ``licenses`` list label, first word (from 0) and number of words of each
    place, in order, for the phrases and for the templates; ``n_covered`` counts the words
    inside of them.  Null and empty texts have no words.  Repeated rows are scanned each.
    Templates begin with at least two mandatory words.
    """
    rows = docs.select(docs[f"`{id}`"].alias("id"), docs[f"`{text}`"].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = TemplateAutomaton(templates)
        named = [(label, [machine.words.setdefault(w, len(machine.words)) for w in terms_of(phrase)]) for label, phrase in phrases]
        pairs = machine.openings()
        longest = len(machine.moves)
        known, hashes = word_hashes(list(machine.words))
        for batch in batches:
            _, offsets = bt.text_bytes(batch.column("text"))
            for first, last in bt.slices(offsets):
                part = batch.slice(first, last - first)
                data, begins = spaced(part.column("text"))
                starts = term_starts(data)
                stops = np.flatnonzero((data[1:] == GAP) & (data[:-1] != GAP)) + 1
                own = bt.span_hashes(bt.prefix_sums(data, bt.BYTE_CODES), starts, stops)
                at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                codes = np.where(hashes[at] == own, known[at], FOREIGN)
                edges = np.searchsorted(starts, np.append(begins, len(data)))
                ends = np.repeat(edges[1:], np.diff(edges))
                names, licenses = find_phrases(codes, ends, named), find_places(codes, ends, machine, pairs, longest)
                covered = np.zeros(len(codes) + 1, np.int64)
                for place, _, length in names + licenses:
                    covered[place] += 1
                    covered[place + length] -= 1
                inside = np.append(0, np.cumsum(np.cumsum(covered[:-1]) > 0))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(edges)), pa.array(np.diff(inside[edges])),
                     places(names, edges), places(licenses, edges)],
                    ["id", "n_words", "n_covered", "names", "licenses"])

    return rows.mapInArrow(scan, f"`{id}` {id_type}, n_words long, n_covered long, names {PLACES}, licenses {PLACES}")


def word_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the given words and their hashes, in order of the hashes."""
    data, _ = spaced(pa.array(words, pa.string()))
    stops = np.flatnonzero((data[1:] == GAP) & (data[:-1] != GAP)) + 1
    hashes = bt.span_hashes(bt.prefix_sums(data, bt.BYTE_CODES), term_starts(data), stops)
    order = np.argsort(hashes)
    return order, hashes[order]


def places(found: list[tuple[int, str, int]], edges: np.ndarray) -> pa.Array:
    """Places as one list for each document, counted from its first word."""
    at = np.array([place for place, _, _ in found], np.int64)
    doc = np.searchsorted(edges, at, side="right") - 1
    sizes = np.bincount(doc, minlength=len(edges) - 1)
    structs = pa.StructArray.from_arrays(
        [pa.array([label for _, label, _ in found], pa.string()), pa.array(at - edges[doc], pa.int64()),
         pa.array([length for _, _, length in found], pa.int64())], ["label", "first", "length"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), structs)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named and granted in every document; ``score`` is the share of its words that belong to them."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.first").alias("first_word"), F.array_max("names.first").alias("last_word"),
        joined(F.col("names.label")).alias("base_labels"),
        joined(F.concat("names.label", "licenses.label")).alias("labels"),
        F.coalesce(F.try_divide("n_covered", "n_words"), F.lit(0.0)).alias("score"))
