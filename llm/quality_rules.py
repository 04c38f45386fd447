"""Rule-based quality filter: one Spark projection compiled from a threshold table.

A null or empty text has no words and is rejected by the base rules.  All
counts are taken over the whole text; only Spark SQL functions are used, so the
measures, the ratios and the verdict are one projection without a shuffle.  The
stop-word rule judges only texts in a language that the word list covers, or whose
language isn't given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words in a window that counts as a repeat when found twice

# Function words of these languages: English, German, French and Spanish.
STOP_WORD_LANGUAGES = ["en", "de", "fr", "es"]
STOP_WORDS = """
a an and are as at be by for from in is it not of on or that the this to was which with
als auf das dem den der die ein eine für im ist mit nicht und von zu
ce dans des du elle en est et il la le les pas par pour que qui sur un une
con de del el las los no para por se su una y
""".split()

# Ratio, numerator, denominator, least, most: a text outside [least, most] is rejected.
# One stop word is granted to every text, so that a short one may do without.
THRESHOLDS = [
    ("word length", "word_chars", "n_words", 2.0, 20.0),
    ("symbol ratio", "n_symbols", "n_words", None, 0.1),
    ("stop word ratio", "n_stop_words + 1", "n_covered_words", 0.03, None),
    ("repeated line ratio", "n_dup_lines", "n_lines", None, 0.5),
]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words covered by windows of five words that occur twice or more in the text."""
    def windows(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(codes) - WINDOW),
                           lambda i: F.xxhash64(*[codes[i + k] for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda code, i: F.struct(code.alias("code"), i.alias("i"))))
        return let(placed, lambda p: let(
            F.sort_array(F.transform(
                F.filter(p, lambda x, k: (x["code"] == F.get(p, k - 1)["code"]) | (x["code"] == F.get(p, k + 1)["code"])),
                lambda x: x["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0), lambda total, n: total + n)))

    counted = let(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: let(
        windows(codes),
        lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def text_measures(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the counts that the rules read; ``docs`` keeps all of its columns under ``doc``.

    ``lang`` may name a column of language codes such as ``en`` or ``pt-BR``.
    """
    code = F.lower(F.substring_index(F.col(f"doc.`{lang}`").cast("string"), "-", 1)) if lang in docs.columns else F.lit(None)
    covered = F.coalesce(code.isin(STOP_WORD_LANGUAGES), F.lit(True))
    whole = F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    kept = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    split = kept.select("doc", F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("words"),
                        F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.char_length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_covered_words": F.when(covered, F.size("words")).otherwise(0),
        "n_stop_words": F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))),
        "n_repeat_words": repeated_words(F.col("words")),
    }
    return split.select("doc", *[n.cast("long").alias(name) for name, n in counts.items()])


def verdict(thresholds: list[tuple] = THRESHOLDS) -> tuple[Column, Column]:
    """``base_failed`` and ``kept`` as expressions over the measures."""
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    passed = ~base_failed
    for _, top, bottom, least, most in thresholds:
        if least is not None:
            passed &= F.expr(top) >= least * F.col(bottom)
        if most is not None:
            passed &= F.expr(top) <= most * F.col(bottom)
    return base_failed, passed


def judge_quality(docs: DataFrame, text: str = "text", thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``; columns of
    ``docs`` stay together in the struct ``doc``, so their names can't clash."""
    base_failed, kept = verdict(thresholds)
    return text_measures(docs, text).withColumn("base_failed", base_failed).withColumn("kept", kept)


def filter_quality(docs: DataFrame, text: str = "text", thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    return judge_quality(docs, text, thresholds).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words", "n_stop_words", "base_failed", "kept")
