"""End-to-end preprocessing: written outputs, reruns and the training-rows fallback."""

from fraudlens.operators import aggregates
from fraudlens.plans import jobs, reports
from fraudlens.plans.common import output_home
from fraudlens.sources.tables import read_transactions


def test_prepare_writes_every_output_and_reruns_cleanly(spark, sf0001):
    out = output_home(spark, sf0001, "prepare_transactions")
    first = jobs.prepare_transactions(spark, sf0001).count()
    again = jobs.prepare_transactions(spark, sf0001).count()
    assert first == again == reports.summary_stats(spark, sf0001).first()["total_transactions"]
    summary = spark.read.json(f"{out}/summary").first()
    assert summary["total_transactions"] == first
    for name in ["fraud_by_type", "fraud_by_payment_method", "fraud_by_location", "fraud_by_device",
                 "monthly_trend", "daily_trend"]:
        assert spark.read.json(f"{out}/{name}").count() > 0
    profiles = spark.read.parquet(f"{out}/customer_profiles")
    csv = spark.read.option("header", True).csv(f"{out}/customer_profiles_csv")
    assert profiles.count() == csv.count() > 0
    sample = spark.read.parquet(f"{out}/sample")
    assert sample.count() == jobs.training_rows_fallback(spark, sf0001).count()


def test_written_reports_equal_the_separate_reports(spark, odd_dir, tmp_path):
    clean = jobs.prepare(spark, read_transactions(spark, odd_dir), str(tmp_path), with_sample=False)
    for name in jobs.REPORTS:
        expected = getattr(aggregates, name)(clean)
        written = spark.read.schema(expected.schema).json(f"{tmp_path}/{name}")
        assert sorted(map(repr, written.collect())) == sorted(map(repr, expected.collect()))


def test_training_rows_fall_back_to_raw_rows(spark, odd_dir, tmp_path):
    from fraudlens.plans.fraud import training_rows
    rows = training_rows(spark, str(tmp_path / "no-sample"), odd_dir, max_rows=1000)
    assert rows.count() == 1000
    assert rows.columns == read_transactions(spark, odd_dir).columns
