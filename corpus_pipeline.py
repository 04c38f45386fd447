"""Corpus preparation, from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written
and read again as the next one's documents.  All but the last keep the columns of
``documents``.  Null and empty texts have no words and leave in the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.plans.common import stored
from fraudlens.sources.tables import read_table
from llm import minhash, packing, quality_rules, repeats


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.filter_quality(docs)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``_key``: the id where it is a row's own, else (repeated or null ids) a hash of id
    and text.  Only equal rows then share a key; of those one is kept."""
    shared = stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_id")), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("_key", F.col("doc_id").cast("long"))
    is_shared = F.col("_id").isNotNull() | F.col("doc_id").isNull()
    keyed = docs.join(shared, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "_key", F.when(is_shared, F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id").cast("long"))).drop("_id")
    return stored(keyed.dropDuplicates(["_key"]), "keyed-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group.  Rows are judged one by one, so different
    texts under one id are kept."""
    keyed = with_row_keys(docs)
    linked = minhash.link_near_duplicates(keyed, id="_key")
    gone = linked.where("_key != component_id").select("_key")
    return keyed.join(gone, "_key", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that also occur elsewhere; characters that a cut
    would split go with it."""
    cut = repeats.remove_repeats(docs, characters=True)
    new = {"text": F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("doc.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length(new["text"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack(docs, packing.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each one's result stored for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
