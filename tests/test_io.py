"""Readers and writers: header CSV by position, profile fallbacks, report round trips."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraudlens.functions.rounding import rounded_ratio
from fraudlens.sources.tables import (read_first_profiles, read_report, read_transactions_csv, write_csv,
                                      write_parquet, write_report)


def test_header_csv_binds_by_position(spark, tmp_path):
    # made-up export for the test: odd header names, a short row, text in numeric cells
    path = tmp_path / "raw.csv"
    path.write_text(
        "ID,Customer,Date,Time,Type,Account,Amt,Before,After,Shop,City,Method,Device,Status,Label\n"
        "TXN1,7,2025-01-01,10:00:00,UPI,Savings,12.50,100.00,87.50,Shop A,Pune,UPI,iOS,Completed,0\n"
        "TXN2,abc,2025-01-02,11:00:00,UPI,Savings,NaNx,100.00\n"
    )
    rows = {r["transaction_id"]: r for r in read_transactions_csv(spark, str(path)).collect()}
    assert rows["TXN1"]["amount"] == 12.5 and rows["TXN1"]["is_fraud"] == 0
    assert rows["TXN2"]["customer_id"] is None and rows["TXN2"]["amount"] is None
    assert rows["TXN2"]["merchant"] is None


def test_profiles_come_from_the_first_source_that_exists_by_column_name(spark, tmp_path, odd_dir):
    profiles = spark.read.parquet(os.path.join(odd_dir, "cust_profiles.parquet"))
    backwards = profiles.select(*reversed(profiles.columns))
    sources = {"table": str(tmp_path / "missing.parquet"), "csv": write_csv(backwards, str(tmp_path / "profiles_csv")),
               "export": os.path.join(odd_dir, "cust_profiles.parquet")}
    name, found = read_first_profiles(spark, sources)
    assert name == "csv" and found.schema.simpleString() == profiles.schema.simpleString()
    assert sorted(map(repr, found.collect())) == sorted(map(repr, profiles.collect()))
    assert read_first_profiles(spark, {**sources, "csv": str(tmp_path / "no.csv")})[0] == "export"
    with pytest.raises(FileNotFoundError):
        read_first_profiles(spark, {"table": sources["table"]})


def test_report_and_table_round_trip(spark, tmp_path, odd_dir):
    from fraudlens.plans import reports
    df = reports.fraud_by_type(spark, odd_dir)
    back = read_report(spark, write_report(df, str(tmp_path / "report")), df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    again = spark.read.parquet(write_parquet(df, str(tmp_path / "table")))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, df.collect()))


def _half_away(num, den, places):
    scale = 10 ** places
    q, r = divmod(abs(num) * scale * 2 + abs(den), 2 * abs(den))
    sign = -1 if (num < 0) != (den < 0) and num != 0 else 1
    return sign * q / scale


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9), st.integers(0, 4)),
                min_size=1, max_size=20))
def test_rounded_ratio_matches_integer_rule(spark, cases):
    df = spark.createDataFrame(cases, "n long, d long, p int")
    for places in range(5):
        sub = [c for c in cases if c[2] == places]
        if not sub:
            continue
        got = [r[0] for r in df.where(F.col("p") == places)
               .select(rounded_ratio(F.col("n"), F.col("d"), places)).collect()]
        assert got == [_half_away(n, d, places) for n, d, _ in sub]
