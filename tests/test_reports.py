"""Dashboard reports against their reference SQL, on the normal and the odd tables."""

import pytest

from fraudlens.plans import explore, reports
from tests.oracle import assert_same

REPORTS = [
    "summary_stats", "dashboard_overview", "fraud_by_type", "fraud_by_payment_method", "fraud_by_location",
    "fraud_by_device", "fraud_by_hour", "monthly_trend", "daily_trend", "fraud_trends", "fraud_report", "customer_profiles",
    "class_distribution", "suspicious_transactions", "data_quality_counts", "transaction_features",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_odd(spark, odd_dir, name):
    assert_same(getattr(reports, name)(spark, odd_dir), odd_dir, getattr(reports, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["summary_stats", "fraud_report", "customer_profiles", "data_quality_counts"])
def test_report_matches_sql_sf001(spark, sf001, name):
    assert_same(getattr(reports, name)(spark, sf001), sf001, getattr(reports, name.upper() + "_SQL"))


def test_explorer_first_page_matches_sql(spark, odd_dir):
    assert_same(explore.explore_transactions(spark, odd_dir), odd_dir, explore.EXPLORE_TRANSACTIONS_SQL,
                ordered=True)


def test_search_matches_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(explore.search_transactions(spark, folder), folder, explore.SEARCH_TRANSACTIONS_SQL, ordered=True)


def test_breakdown_counts_sum_to_clean_rows(spark, odd_dir):
    total = reports.summary_stats(spark, odd_dir).first()["total_transactions"]
    for name in ["fraud_by_type", "fraud_by_payment_method", "fraud_by_location", "fraud_by_device"]:
        df = getattr(reports, name)(spark, odd_dir)
        assert sum(r["count"] for r in df.collect()) == total
    trends = reports.fraud_trends(spark, odd_dir).collect()
    for gran in ("month", "day"):
        assert sum(r["total_transactions"] for r in trends if r["granularity"] == gran) == total


def test_quality_law_matches_clean_count(spark, odd_dir):
    checks = {r["check"]: r["value"] for r in reports.data_quality_counts(spark, odd_dir).collect()}
    clean = reports.summary_stats(spark, odd_dir).first()["total_transactions"]
    assert clean == checks["rows"] - checks["repeated_ids"] - max(0, checks["null:transaction_id"] - 1)


def test_empty_table_summary(spark):
    from fraudlens.operators.aggregates import summary
    from fraudlens.schema import TRANSACTION_SCHEMA
    empty = spark.createDataFrame([], TRANSACTION_SCHEMA)
    row = summary(empty).first()
    assert row["total_transactions"] == 0 and row["total_customers"] == 0
    assert row["fraudulent_transactions"] == 0
    assert row["total_transaction_value"] is None
    assert row["average_transaction_amount"] is None and row["fraud_rate"] is None


def test_known_summary_rate_and_mean(spark):
    from fraudlens.functions.rounding import rounded_money_mean, rounded_rate
    from pyspark.sql import functions as F
    row = spark.range(1).select(
        rounded_rate(F.lit(146645), F.lit(15000000)).alias("rate"),
        rounded_money_mean(F.lit(7887787511659).cast("decimal(38,0)"), F.lit(15000000)).alias("mean"),
    ).first()
    assert row["rate"] == 0.98
    assert row["mean"] == 5258.53


def test_approx_distinct_customers_within_bound(spark, sf001):
    est = reports.approx_distinct_customers(spark, sf001).first()["customers"]
    exact = reports.summary_stats(spark, sf001).first()["total_customers"]
    assert abs(est - exact) <= max(0.05 * exact, 0)


def test_approx_unique_merchants_within_bound(spark, odd_dir):
    approx = {r["customer_id"]: r["unique_merchants"] for r in reports.approx_unique_merchants(spark, odd_dir).collect()}
    exact = {r["customer_id"]: r["unique_merchants"] for r in reports.customer_profiles(spark, odd_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(0.05 * v, 1)
