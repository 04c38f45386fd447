"""The stages of the corpus pipeline on small made-up documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose():
    """Sentences of common and made-up words that pass the quality rules."""
    rng = np.random.default_rng(11)
    own = ["".join(rng.choice(list("abcdefghilmnoprstu"), rng.integers(3, 9))) for _ in range(2000)]
    return lambda n: " ".join(rng.choice(["the", "of", "and", "to", "in"]) if k % 3 == 0 else rng.choice(own) for k in range(n)) + "."


def table(spark, path, texts):
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rows_of(df):
    return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"]) for r in df.collect())


def test_rejected_documents_leave(spark, tmp_path, prose):
    good = [(i, prose(80)) for i in range(5)]
    docs = table(spark, str(tmp_path / "docs"), good + [(10, None), (11, ""), (12, "Buy now! " * 60), (13, "short text")])
    kept = pipeline.drop_poor_documents(spark, docs, "")
    assert rows_of(kept) == sorted((False, i, t) for i, t in good) and kept.columns == docs.columns


def test_near_duplicates_are_judged_row_by_row(spark, tmp_path, prose):
    a, b, c, d = (prose(120) for _ in range(4))
    near = a.replace(a.split()[60], "changed", 1)
    docs = table(spark, str(tmp_path / "a"), [(1, a), (2, near), (3, b), (4, c)])
    assert rows_of(pipeline.drop_near_duplicates(spark, docs, "")) == [(False, 1, a), (False, 3, b), (False, 4, c)]
    shared = table(spark, str(tmp_path / "b"), [(1, a), (1, b), (1, b), (2, near), (None, c), (None, d), (None, d), (5, None)])
    kept = [text for _, _, text in rows_of(pipeline.drop_near_duplicates(spark, shared, "").where("text is not null"))]
    assert len(kept) == 4 and sorted(t for t in kept if t not in (a, near)) == sorted([b, c, d])


def test_cuts_keep_genuine_characters(spark, tmp_path, prose):
    passage, first, second = "é" * 150, "�ü" + prose(20), prose(20) + "è"
    docs = table(spark, str(tmp_path / "docs"), [(1, first + passage + "ê�"), (2, second + passage + "ĩ"), (3, "� stays"), (4, None)])
    found = {r["doc_id"]: r for r in pipeline.cut_repeated_passages(spark, docs, "").collect()}
    # é, ê and è begin with the same byte, so the repeated bytes may reach into a neighbour, which then goes whole.
    assert found[1]["text"] in (first + "ê�", first + "�") and found[2]["text"] in (second + "ĩ", second[:-1] + "ĩ")
    assert found[3]["text"] == "� stays" and found[4]["text"] is None
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in found.values())


def test_all_stages_run_on_a_folder(spark, tmp_path, prose):
    texts = [(i, prose(100)) for i in range(8)]
    table(spark, str(tmp_path / "documents.parquet"), texts + [(9, texts[0][1]), (10, None)])
    packed = pipeline.run(spark, str(tmp_path))
    whole = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert sorted(r["doc_id"] for r in whole.collect()) == list(range(8)) and whole.where("n != all").isEmpty()
    table(spark, str(tmp_path / "none" / "documents.parquet"), [])
    assert pipeline.run(spark, str(tmp_path / "none")).count() == 0
