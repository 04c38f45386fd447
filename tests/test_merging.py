"""Merging exports into the versioned clean table, on made-up rows with shared ids."""

import collections
import random

import pytest

from fraudlens.operators import aggregates
from fraudlens.operators.cleaning import deduplicate
from fraudlens.plans import jobs, merging
from fraudlens.schema import TRANSACTION_SCHEMA
from fraudlens.sources.versions import latest_version, read_version


def made_up_rows(seed, n=60):
    """Rows that share ids among and within batches; values and ids may be missing."""
    rng = random.Random(seed)
    pick = lambda *values: rng.choice([*values, None])
    return [(pick(*[f"TXN{k}" for k in range(80)]), pick(1, 2, 10), f"2025-0{rng.randint(1, 3)}-01", "10:00:00", pick("UPI", "upi"),
             "Savings", pick(1.5, 10.0, 2.0), 5.0, 4.0, pick("Shop", "Zoo"), "Pune", "UPI", "iOS", "Completed", pick(0, 1)) for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def counted(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_merges_in_any_order_equal_one_deduplication(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(merging, "MAX_FOLDERS", 2)  # buckets are rewritten on the way
    batches, home = [made_up_rows(seed) for seed in range(3)], str(tmp_path)
    merging.replace_table(spark, home, table(spark, batches[order[0]]), buckets=4)
    for k in order[1:]:
        clean = merging.merge_transactions(spark, home, table(spark, batches[k]))
    expected = counted(deduplicate(table(spark, sum(batches, []))))
    assert counted(clean) == expected
    version = latest_version(spark, home)
    for k in order:  # merged again, nothing changes
        assert counted(merging.merge_transactions(spark, home, table(spark, batches[k]))) == expected
    assert latest_version(spark, home) == version
    summary = aggregates.summary(clean)
    assert spark.read.schema(summary.schema).json(f"{home}/{version.reports}/summary").first() == summary.first()
    assert spark.read.parquet(f"{home}/{version.reports}/customer_profiles").count() == clean.select("customer_id").distinct().count()


def test_a_stopped_merge_leaves_the_old_version(spark, tmp_path, monkeypatch):
    home, first, second = str(tmp_path), made_up_rows(5), made_up_rows(6)
    before = counted(merging.replace_table(spark, home, table(spark, first), buckets=4))

    def stop(*_):
        raise RuntimeError("stopped")

    for module, step in ((merging, "write_reports"), (merging, "publish")):
        with monkeypatch.context() as patch:
            patch.setattr(module, step, stop)
            with pytest.raises(RuntimeError):
                merging.merge_transactions(spark, home, table(spark, second))
        assert counted(read_version(spark, home, latest_version(spark, home))) == before
    after = merging.merge_transactions(spark, home, table(spark, second))
    assert counted(after) == counted(deduplicate(table(spark, first + second)))


def test_new_ids_rewrite_no_old_file(spark, tmp_path):
    home, row = str(tmp_path), made_up_rows(7, 1)[0]
    merging.replace_table(spark, home, table(spark, [(f"TXN{k}", *row[1:]) for k in range(100)]), buckets=8)
    old = latest_version(spark, home)
    merging.merge_transactions(spark, home, table(spark, [("TXN100", *row[1:]), ("TXN5", *row[1:])]))  # new; known
    new = latest_version(spark, home)
    grown = [b for b in new.folders if new.folders[b] != old.folders[b]]
    assert len(grown) == 1 and set(new.folders[grown[0]]) > set(old.folders[grown[0]])


def test_empty_tables_merge(spark, tmp_path):
    none = table(spark, [])
    assert merging.merge_transactions(spark, str(tmp_path), none).count() == 0
    assert merging.merge_transactions(spark, str(tmp_path), table(spark, made_up_rows(8, 5))).count() > 0


def test_exports_merge_into_the_feed(spark, odd_dir):
    merged = merging.merge_new_exports(spark, odd_dir)
    feed = jobs.read_transactions(spark, odd_dir)
    export = jobs.ingest_csv_export(spark, odd_dir).select(*feed.columns)
    assert counted(merged) == counted(deduplicate(feed.unionByName(export)))


def test_a_new_table_is_deduplicated_once(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(merging, "deduplicate", lambda rows: calls.append(1) or deduplicate(rows))
    rows = table(spark, made_up_rows(8))
    assert counted(merging.replace_table(spark, str(tmp_path), rows, buckets=4)) == counted(deduplicate(rows))
    assert len(calls) == 1
