"""Lexical search, licence scan and Merkle manifest against plain versions, on small
made-up rows with odd ones."""

import collections
import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import lexical_search, license_scan, merkle
from llm.license_templates import BSD_NO_ENDORSEMENT, BSD_TERMS, MIT_TEXT

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_rows():
    """Random words in skewed numbers, copies, odd texts and ids, all made up for the tests."""
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcé"), rng.integers(1, 4))) for _ in range(60)]
    rows = [(i, " ".join(rng.choice(words, rng.integers(1, 60)))) for i in range(120)]
    rows += [(200 + i, rows[5][1]) for i in range(70)]  # more equal scores than a result holds
    odd = [None, "", " \n.,-", "A", "a.a,A", "ÀB àb", "x" * 9000 + " a", "a\x00b\x7fc", "日本 a"]
    return rows + [(400 + i, t) for i, t in enumerate(odd)] + [(7, "a b"), (None, "a b c")]


def test_search_equals_scoring_all_documents(spark, monkeypatch):
    rows = made_up_rows()
    items = [(1, "a b ab"), (2, rows[5][1]), (2, "É cab"), (3, None), (4, "..."), (None, "àb 日本 A"), (5, "nowhere")]
    docs = [(i, collections.Counter(terms_of(t))) for i, t in rows]
    n_docs, n_terms = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    df = collections.Counter(t for _, c in docs for t in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms_of(text))
    expected = []
    for item, terms in asked.items():
        scores = []
        for i, own in docs:
            norm = 50 + 50 * sum(own.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 20 * norm)) for t in terms if own[t])
            if score > 0:
                scores.append((-score, i is None, i))
        expected += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores)[:50])]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int")
    queries = spark.createDataFrame(items, "item_id long, text string")
    for rows_at_once, item_bytes in ((1000, 1 << 20), (7, 40)):  # one block of items, and several
        monkeypatch.setattr(lexical_search, "SCORED_ROWS", rows_at_once)
        monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
        found = [tuple(r) for r in lexical_search.search(table, queries).collect()]
        assert collections.Counter(found) == collections.Counter(expected)
    assert lexical_search.search(table.limit(0), queries).count() == 0
    assert lexical_search.search(table, queries.limit(0)).count() == 0


@pytest.mark.parametrize("text, labels", [
    (MIT_TEXT.replace("<software:8>", "this little tool").replace("<holder:12>", "Ann Example"), ["mit"]),
    (re.sub(r"\[[^]]*\]", "", MIT_TEXT.replace("<software:8>", "it")), ["mit"]),
    (MIT_TEXT.replace("<software:8>", "it").replace("free of charge", "for a fee"), []),
    (MIT_TEXT.replace("<software:8>", "one two three four five six seven eight nine"), []),
    (BSD_TERMS, ["bsd-2-clause"]),
    (BSD_TERMS + BSD_NO_ENDORSEMENT.replace("<holder:12>", "the lab"), ["bsd-2-clause", "bsd-3-clause"]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
    ("under the GNU General Public License, version 3. Licensed\nunder the Apache License Version 2.0", ["apache-2.0", "gpl-3.0"]),
    ("released under the mit", []),
    (None, []),
])
def test_a_template_accepts_its_mandatory_wording_only(spark, text, labels):
    docs = spark.createDataFrame([(1, text), (2, "license"), (3, "by NC 4.0")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    assert sorted({place["label"] for place in found[1]["licenses"]}) == labels
    assert found[2]["licenses"] == found[3]["licenses"] == []  # documents don't run on into the next one


def test_licence_names_are_found_at_every_place(spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rng = np.random.default_rng(9)
    words = " ".join(phrases).split() + ["CC-BY", "MIT License", "é", "\n"]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 40)))) for i in range(200)] + [(3, "MIT License"), (None, "cc by"), (300, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, names string")
    expected = []
    for i, text in rows:
        own = terms_of(text)
        places = sorted((k, label) for phrase, label in phrases.items() for k in range(len(own))
                        if own[k:k + len(phrase.split())] == phrase.split())
        expected.append((i, len(own), tuple(places)))
    found = license_scan.scan_licenses(docs).collect()
    assert collections.Counter((r["doc_id"], r["n_words"], tuple((p["first"], p["label"]) for p in r["names"]))
                               for r in found) == collections.Counter(expected)
    for r in found:
        inside = {p["first"] + k for p in r["names"] + r["licenses"] for k in range(p["length"])}
        assert r["n_covered"] == len(inside)
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of digests and the siblings of each, from the definition."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        nodes, below = [digest("".join(nodes[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    """Groups of one row, of repeated rows and of more rows than share a shuffle."""
    rows = [("big", i, f"text {i}\n") for i in range(2 * merkle.BLOCK + 5)] + [("one", 1, "x"), (None, 2, None), ("", None, "é")]
    rows += [("twice", 5, "same")] * 2 + [("twice", 5, "other"), ("twice", None, "")]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = collections.defaultdict(list)
    for source, i, text in rows:
        groups[source].append((i is not None, i or 0, digest(field(i) + field(text))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, _, leaf in sorted(groups[s])]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    expected = collections.Counter()
    for source, top in zip(order, tops):
        subroot, paths = trees[source]
        expected.update((source, leaf, subroot, root, tuple(path + top))
                        for (_, _, leaf), path in zip(sorted(groups[source]), paths))
    table = spark.createDataFrame(rows, "source string, doc_id long, text string")
    leaves = table.withColumn("root", merkle.record_digest([F.col("doc_id"), F.col("text")]))  # a clashing name
    found = merkle.manifest(leaves, "source", "doc_id", "root")
    assert collections.Counter((r["row"]["source"], r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"])))
                               for r in found.collect()) == expected
    assert found.where(merkle.fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert found.where(merkle.fold(F.lit(digest("forged")), F.col("path")) == F.col("root")).count() == 0
    assert merkle.manifest(leaves.limit(0), "source", "doc_id", "root").count() == 0
