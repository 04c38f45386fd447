"""Live trends against the batch report, on made-up rows that repeat and replace earlier ones."""

import random
from decimal import Decimal

import pytest

from fraudlens.operators.aggregates import trends
from fraudlens.operators.cleaning import deduplicate
from fraudlens.schema import TRANSACTION_SCHEMA
from fraudlens.streaming import live_trends as live
from fraudlens.streaming.changes import dedup_order, packed


def made_up_rows(rng, n):
    pick = lambda *values: rng.choice([*values, None])
    return [(pick(*[f"TXN{k}" for k in range(60)]), pick(1, 2, 10), pick("2025-01-31", "2025-02-01", "14/03/2025", "1999-01-01"),
             "10:00:00", "UPI", "Savings", pick(1.5, 10.0, 2.25, -3.0, 1e20), pick(5.0, 40.0), 4.0, pick("Shöp", 'a"b\\,', "日本"),
             "Pune", "UPI", "iOS", "Completed", pick(0, 1)) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_trends_equal_the_batch_report_in_any_order_and_over_restarts(spark, tmp_path, seed):
    rng = random.Random(seed)
    landing, home, checkpoint = (str(tmp_path / name) for name in ("landing", "trends", "checkpoint"))
    rows = made_up_rows(rng, 150)
    rows += rows[:20]
    rng.shuffle(rows)
    seen = []
    for wave in range(3):
        part = rows[wave::3]
        seen += part
        spark.createDataFrame(part, TRANSACTION_SCHEMA).repartition(4).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(TRANSACTION_SCHEMA).option("maxFilesPerTrigger", 2).parquet(landing)
        live.start_live_trends(stream, home, checkpoint).awaitTermination()  # stops when all files are read
        expected = trends(deduplicate(spark.createDataFrame(seen, TRANSACTION_SCHEMA)))
        assert live.live_trends(spark, home).collect() == expected.collect()


def test_a_repeated_batch_counts_once(spark, tmp_path):
    row = '{"customer_id":1,"transaction_date":"2025-01-02","amount":2.5,"is_fraud":1}'
    changes = spark.createDataFrame([(row, 1)], "row string, sign int")
    home = str(tmp_path / "trends")
    assert live.live_trends(spark, home).count() == 0
    for batch in (0, 1, 1):
        live.add_changes(home)(changes, batch)
    assert [tuple(r) for r in live.live_trends(spark, home).collect()] == [
        ("day", "2025-01-02", 2, 5.0, 2), ("month", "2025-01", 2, 5.0, 2)]


def test_the_order_is_that_of_deduplication(spark):
    rng = random.Random(3)
    rows = [("same", *row[1:]) for row in made_up_rows(rng, 40)]
    for _ in range(5):
        some = spark.createDataFrame(rng.sample(rows, 8), TRANSACTION_SCHEMA)
        smallest = min((r["row"] for r in some.select(packed().alias("row")).collect()), key=dedup_order)
        assert deduplicate(some).select(packed().alias("row")).first()["row"] == smallest


def test_totals_are_added_up_before_one_task_gets_them(spark):
    row = '{"transaction_date": "2025-03-01", "amount": 2.5, "is_fraud": 1}'
    changes = spark.createDataFrame([(row, 1)] * 3 + [(row, -1)], "row string, sign int")
    before = spark.createDataFrame([("month", "2025-03", 1, 1, Decimal(100), 0)], live.TREND_SCHEMA)
    totals = live.totals_after(before, changes)
    assert {tuple(r) for r in totals.collect()} == {("month", "2025-03", 3, 3, 600, 2), ("day", "2025-03-01", 2, 2, 500, 2)}
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan and "Exchange SinglePartition" in plan
