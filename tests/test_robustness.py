"""Inputs that are rare in the tables: ties, repeats, stray quotes, huge amounts, bad JSON."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.rounding import sum_money
from fraudlens.operators.aggregates import summary
from fraudlens.operators.isolation_forest import anomaly_summary
from fraudlens.operators.quantile import kth_values
from fraudlens.operators.sampling import sample_rows
from fraudlens.sources.requests import parse_requests


def test_sample_gives_every_copy_a_draw(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") < 10_000, -1).otherwise(F.col("id")).alias("x"))
    sample = sample_rows(rows, 400)
    assert sample.count() == 400
    assert 140 <= sample.where("x = -1").count() <= 260


@pytest.mark.parametrize("rank", [0, 999, 1000, 1500, 1999, 2000, 2998])
def test_kth_values_with_heavy_ties(spark, rank):
    values = [1.0] * 1000 + [2.0] * 1000 + [3.0 + i for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert kth_values(df, "v", rank, 2, sort_limit=100) == values[rank:rank + 2]


def test_huge_amounts_are_summed_exactly(spark):
    df = spark.createDataFrame([(1e25,), (2.5,), (None,)], "amount double")
    assert df.agg(sum_money("amount")).first()[0] == Decimal("10000000000000000000000002.50")
    # No decimal holds the last two: they are neither summed nor counted.
    rows = [(amount, 1, 0) for amount in (1e20, 10.0, 20.0, None, 1e200, float("inf"))]
    row = summary(spark.createDataFrame(rows, "amount double, customer_id int, is_fraud int")).first()
    assert row["total_transaction_value"] == 1e20 + 30
    assert row["average_transaction_amount"] == pytest.approx(1e20 / 3)


def test_summary_scaled_to_a_huge_population(spark):
    flagged = spark.createDataFrame([(1,)] * 39 + [(-1,)], "anomaly_label int")
    row = anomaly_summary(flagged, 10 ** 18).first()
    assert (row["total_transactions"], row["total_anomalies"], row["anomaly_percentage"]) == (10 ** 18, 25 * 10 ** 15, 2.5)


# Made-up bodies, most of them deliberately broken.
BODIES = {
    '{"amount": 5} trailing': "invalid payload", '{"amount": 5}}': "invalid payload", "{'amount': 5}": "invalid payload",
    '{"location": "a\tb"}': "invalid payload", '{"amount": 5, "amount": "1e3"}': "invalid number", '{"amount": 5}': None,
    '{"location": {"z": 1, "a": 2}}': None, "[]": "invalid payload", '{"a": 1}, {"b": 2}': "invalid payload",
}


def test_only_whole_json_objects_are_valid_requests(spark):
    rows = spark.createDataFrame([(i, b, None) for i, b in enumerate(BODIES)], "request_id long, body string, model string")
    found = {r["request_id"]: r for r in parse_requests(rows, keep=("request_id",)).collect()}
    assert {b: found[i]["error"] for i, b in enumerate(BODIES)} == BODIES
    assert found[6]["location"].replace(" ", "") == '{"z":1,"a":2}'
