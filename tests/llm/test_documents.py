"""The document operators against brute force, on small made-up rows with odd ones."""

import collections
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from llm import byte_bpe, lm_score, minhash, packing, quality_rules, repeats, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.environ["TOKENIZER_DIR"]


def made_up_texts():
    """Random words with copies, near copies, shared passages and odd texts, all made up for the tests."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeé"), rng.integers(1, 7))) for _ in range(300)] + ["the", "of", "and"] * 20
    text = lambda n: " ".join(rng.choice(words, n))
    passage = text(60)
    texts = [text(int(n)) for n in rng.integers(1, 150, 40)]
    texts += [texts[0]] * 5 + [f"{text(20)}\n{passage} {text(10)}" for _ in range(4)]
    texts += [t.replace(" ", "  ", 1).upper() for t in texts[:3]] + ["Buy now! " * 80, "a" * 900, text(9000)]
    near = text(200).split()
    texts += [" ".join(near), " ".join(near[:90] + ["new"] + near[91:]), " ".join(near[5:])]
    return texts + [None, "", " \n\t ", "one", "One", "\u3000x\u00a0 y", "a\r\n\r\n b   ", "😀 don't 5's"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    rows = [(i, t, ("a", "b", None)[i % 3], "doc") for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(rows, "doc_id long, text string, source string, doc string").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_quality_counts_match_a_plain_count(docs, texts):
    for row in quality_rules.judge_quality(docs).collect():
        text = texts[row["doc"]["doc_id"]] or ""
        words = WORD.findall(text)
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = collections.Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_stop_words_judge_only_the_languages_of_the_list(spark):
    """Made-up Italian prose passes as Italian and fails as English; English prose passes as either."""
    italian = "Ieri mattina siamo andati tutti insieme al mercato vecchio; dopo pranzo nostro zio raccontava storie molto belle " \
              "sugli antichi pescatori della costa, mentre fuori pioveva forte senza sosta sino verso mezzanotte, quando finalmente " \
              "tornarono anche gli altri ragazzi bagnati ma felici, portando pane fresco, olive nere, formaggio, vino rosso"
    english = "The boats of the harbour come back in the evening and the men carry the fish to the old market"
    rows = [(italian, "it"), (italian, "it-CH"), (italian, "en"), (english, "en"), (english, None), (english, "it")]
    table = spark.createDataFrame(rows, "text string, lang string")
    assert [r["kept"] for r in quality_rules.judge_quality(table).collect()] == [True, True, False, True, True, True]
    assert not quality_rules.judge_quality(table.drop("lang")).first()["kept"]


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(docs, texts):
    ranks = byte_bpe.read_ranks(os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken"))
    found = {r["doc_id"]: r for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        assert list(found[i]["ids"]) == byte_bpe.encoding(ranks).encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()


@pytest.mark.parametrize("limit", [2_000, 40_000])
def test_small_arrow_batches_change_nothing(spark, tmp_path, texts, limit, monkeypatch):
    """Passes that read different columns get batches that end elsewhere; the made-up column is wide."""
    monkeypatch.setattr(byte_bpe, "CHUNK_BYTES", 10_000)
    path, setting = str(tmp_path / "docs"), "spark.sql.execution.arrow.maxBytesPerBatch"
    rows = [(i, t, "wide" * (i % 7) * 100) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, extra string").coalesce(1).write.parquet(path)
    docs, part = spark.read.parquet(path), F.col("doc_id") % 10
    ranks = byte_bpe.read_ranks(os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken"))

    def results():
        return (sorted((r["doc"]["doc_id"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()),
                sorted((r["doc_id"], r["ids"]) for r in byte_bpe.encode(docs, ranks).collect()),
                sorted((r["doc_id"], round(r["score"], 6)) for r in lm_score.score(docs, part).collect()))

    whole, before = results(), spark.conf.get(setting)
    try:
        spark.conf.set(setting, limit)
        assert results() == whole
    finally:
        spark.conf.set(setting, before)


def test_packing_puts_each_token_in_one_place(docs, texts):
    vocabulary = packing.read_vocabulary(os.path.join(VOCABULARY, "word_bpe_49k.json"))
    pieces = sorted(packing.pack(docs, vocabulary).collect(), key=lambda r: (r["doc_id"], r["start"]))
    ends = collections.Counter()
    for r in pieces:
        ids = packing.tokenizer(vocabulary).encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [packing.END]
        own = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
        assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (ends[r["doc_id"]], len(ids), zlib.crc32(own.tobytes()))
        ends[r["doc_id"]] += r["length"]
    assert all(ends[r["doc_id"]] == r["doc_tokens"] for r in pieces) and ends.keys() == texts.keys()
    used = collections.defaultdict(list)
    for r in pieces:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    sizes = []
    for _, own in sorted(used.items()):
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        sizes.append(at)
    assert set(sizes[:-1]) <= {packing.WINDOW} and sizes[-1] <= packing.WINDOW


def test_windows_hold_the_target_shares_until_a_source_ends(spark, tmp_path):
    """Two made-up sources of equal size; one shall fill three quarters of every window."""
    vocabulary = packing.read_vocabulary(os.path.join(VOCABULARY, "word_bpe_49k.json"))
    path = str(tmp_path / "docs")
    rows = [(i, f"{i} some plain words " * 60, "ab"[i % 2]) for i in range(240)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(path)
    pieces = packing.pack(spark.read.parquet(path), vocabulary, targets={"a": 0.75, "b": 0.25}).collect()
    share, last = collections.Counter(), max(r["sequence_id"] for r in pieces)
    for r in pieces:
        share[r["sequence_id"], "ab"[r["doc_id"] % 2]] += r["length"]
    early, late = range(int(last * 0.6)), range(int(last * 0.7), int(last * 0.9))  # a ends after two thirds
    assert all(abs(share[w, "a"] - 0.75 * packing.WINDOW) <= packing.SLOT for w in early)
    assert all(share[w, "b"] == packing.WINDOW for w in late) and len(late) > 3
    assert abs(sum(share[w, "a"] for w in early) - 0.75 * packing.WINDOW * len(early)) <= packing.SLOT


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = sharding.assign_shards(docs, 8).collect()
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert len({r["shard"] for r in rows if texts[r["doc_id"]] == texts[0]}) == 1


def test_small_groups_stay_together_beside_a_very_large_one(spark, tmp_path):
    """Made-up texts: a third of all rows are equal, and there are many pairs and triples."""
    texts = ["hot"] * 3000 + [f"pair {i % 1500}" for i in range(3000)] + [f"triple {i % 300}" for i in range(900)]
    texts += [f"own {i}" for i in range(2100)] + [None, ""]
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    rows = sharding.assign_shards(spark.read.parquet(path), 8).collect()
    sizes = collections.Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    shards = collections.defaultdict(set)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        shards[text].add(r["shard"])
    assert {text for text, own in shards.items() if len(own) > 1} == {b"hot"}


def test_repeats_match_a_plain_search(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    for r in repeats.remove_repeats(docs).collect():
        b = data[r["doc"]["doc_id"]]
        gone = {k + j for k in range(len(b) - 199) if seen[b[k:k + 200]] > 1 for j in range(200)}
        assert bytes(r["kept"]) == bytes(x for k, x in enumerate(b) if k not in gone)
        assert (r["n_removed"], r["n_spans"]) == (len(gone), sum(k - 1 not in gone for k in gone))
        assert r["doc"]["doc"] == "doc"


def test_a_line_of_many_documents_is_not_sorted_in_one_shard(spark, tmp_path):
    """Made-up documents around one shared line, some with equal surroundings."""
    n = 2000
    group = pa.table({"chunk": [0], "bucket": [0], "lead": [[7] * n + [8, 8]], "own": [list(range(n + 2))], "n": [[1] * (n + 2)]})
    assert repeats.choose(group)["copies"].to_pylist() == [[repeats.CROWDED] * n + [1, 1]]

    rng = np.random.default_rng(4)
    text = lambda size: "".join(rng.choice(list("abcdefgh "), size))
    line, sides = text(230), [text(150) for _ in range(12)]
    data = {i: (sides[i % 12] if i % 3 else text(150)) + line + text(150) for i in range(40)}
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(data.items()), "doc_id long, text string").write.parquet(path)
    seen = collections.Counter(t[k:k + 200] for t in data.values() for k in range(len(t) - 199))
    for r in repeats.remove_repeats(spark.read.parquet(path), crowd=4).collect():
        t = data[r["doc"]["doc_id"]]
        gone = {k + j for k in range(len(t) - 199) if seen[t[k:k + 200]] > 1 for j in range(200)}
        assert bytes(r["kept"]).decode() == "".join(x for k, x in enumerate(t) if k not in gone)


def test_segments_spread_over_all_buckets():
    text = "".join(np.random.default_rng(6).choice(list("abcdefgh "), 100_000))
    lead = repeats.segments(pa.array([text]))[3]
    _, sizes = repeats.by_bucket(lead, 16)
    assert len(sizes) == 16 and sizes.max() < 2 * sizes.mean()


def test_scores_start_from_the_plain_unigram_model(docs, texts):
    part = {i: i % 10 for i in texts}
    tokens = {i: [*words_of(t), None] for i, t in texts.items()}
    counts = collections.Counter(w for i, own in tokens.items() if part[i] for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for r in lm_score.score(docs, docs["doc_id"] % 10).collect():
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_match_all_pairs(docs, texts, words):
    sets = {}
    for i, text in texts.items():
        own = words_of(text)
        sets[i] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    first = {i: i for i in texts}
    for _ in texts:  # the smallest id spreads over all links
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    first[a] = min(first[a], first[b])
        if all(first[first[i]] == first[i] for i in texts):
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash.link_near_duplicates(docs, words).collect()}
    assert found == {i: (len(sets[i]), first[i]) for i in texts}


def test_near_duplicates_are_found_in_a_family_mostly_below_the_threshold(spark, tmp_path, monkeypatch):
    """Edited copies of one made-up page: few pairs are similar enough, and nearly all share buckets."""
    rng, page = np.random.default_rng(5), [f"w{k}" for k in range(200)]
    edited = {i: {k: f"new{i}x{k}" for k in rng.choice(200, 4, replace=False).tolist()} for i in range(400)}
    pages = {i: [own.get(k, w) for k, w in enumerate(page)] for i, own in edited.items()}
    sets = [{tuple(w[k:k + 5]) for k in range(196)} for w in pages.values()]
    component = list(range(400))
    for a in range(400):
        for b in range(a):
            if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    assert 5 < 400 - len(set(component)) < 50
    path = str(tmp_path / "docs")
    spark.createDataFrame([(i, " ".join(w)) for i, w in pages.items()], "doc_id long, text string").write.parquet(path)
    for block in (minhash.BLOCK, 1 << 14):  # one block, and several to a bucket
        monkeypatch.setattr(minhash, "BLOCK", block)
        found = {r["doc_id"]: r["component_id"] for r in minhash.link_near_duplicates(spark.read.parquet(path)).collect()}
        assert found == dict(enumerate(component))


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    ranks = byte_bpe.read_ranks(os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken"))
    vocabulary = packing.read_vocabulary(os.path.join(VOCABULARY, "word_bpe_49k.json"))
    for result in (quality_rules.filter_quality(none), byte_bpe.encode(none, ranks), packing.pack(none, vocabulary),
                   sharding.assign_shards(none), repeats.remove_repeats(none), lm_score.score(none, none["doc_id"] % 10),
                   minhash.link_near_duplicates(none)):
        assert result.count() == 0

