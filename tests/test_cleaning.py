"""Deduplication survivor rules and idempotence."""

from fraudlens.operators.cleaning import data_quality_counts, deduplicate
from fraudlens.schema import TRANSACTION_SCHEMA
from fraudlens.sources.tables import read_transactions


def _row(tid, amount, cust=1, fraud=0, merchant="m"):
    return (tid, cust, "2025-01-01", "10:00:00", "UPI", "Savings", amount, 100.0, 100.0 - (amount or 0),
            merchant, "Pune", "UPI", "iOS", "Completed", fraud)


def test_smallest_row_survives_and_null_ids_collapse(spark):
    rows = [_row("TXN1", 20.0), _row("TXN1", 10.0), _row(None, 5.0), _row(None, 3.0), _row("TXN2", None),
            _row("TXN2", 1.0)]
    out = {r["transaction_id"]: r for r in deduplicate(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()}
    assert len(out) == 3
    assert out["TXN1"]["amount"] == 10.0
    assert out[None]["amount"] == 3.0
    assert out["TXN2"]["amount"] == 1.0  # nulls sort last


def test_dedup_is_idempotent_and_partition_free(spark, odd_dir):
    raw = read_transactions(spark, odd_dir)
    once = deduplicate(raw)
    twice = deduplicate(once)
    shuffled = deduplicate(raw.repartition(7))
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr)
    assert a == sorted(map(tuple, shuffled.collect()), key=repr)


def test_quality_counts_small(spark):
    rows = [_row("A", 1.0), _row("A", 1.0), _row("A", 2.0), _row("B", 1.0), _row(None, 1.0), _row(None, 1.0)]
    got = {r["check"]: r["value"] for r in data_quality_counts(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()}
    assert got["rows"] == 6
    assert got["repeated_rows"] == 2
    assert got["repeated_ids"] == 2
    assert got["conflicting_ids"] == 1
    assert got["null:transaction_id"] == 2
    assert got["null:amount"] == 0


def test_dedup_sorts_rows_only_after_the_shuffle(spark):
    """A task may read millions of rows of a file: sorting them there would spill most of them to disk."""
    rows = [_row(None, float(i)) for i in range(50, 0, -1)] + [_row("A", 2.0), _row("A", 1.0)]
    clean = deduplicate(spark.createDataFrame(rows, TRANSACTION_SCHEMA).repartition(5))
    assert {(r["transaction_id"], r["amount"]) for r in clean.collect()} == {(None, 1.0), ("A", 1.0)}
    steps = [line.strip(" :+-*()0123456789") for line in clean._jdf.queryExecution().sparkPlan().toString().splitlines()]
    assert not any(step.startswith("WindowGroupLimit") for step in steps)
