"""Feature definitions on small hand-made rows, including malformed values."""

from pyspark.sql import functions as F

from fraudlens.functions import features as fx
from fraudlens.functions.rounding import percent_text, rounded_ratio
from fraudlens.operators.encoding import CategoryCodes, StandardScaler


def test_hour_and_unusual_time(spark):
    times = ["04:59:59", "05:00:00", "23:30:00", "3:5:0", "25:00:00", None, "03:15", "noon", "", "12:60:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    rows = df.select(fx.hour("t").alias("h")).collect()
    hours = [r["h"] for r in rows]
    assert hours == [4, 5, 23, 3, 12, 12, 12, 12, 12, 12]
    flags = [r[0] for r in df.select(fx.is_unusual_time(fx.hour("t"))).collect()]
    assert flags == [1, 0, 0, 1, 0, 0, 0, 0, 0, 0]


def test_calendar_features(spark):
    dates = ["2024-01-01", "2024-01-07", "2025-02-30", "2025-6-7", "14/03/2025", None, "", "2026-01-01"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    out = df.select(fx.day_of_week("d").alias("w"), fx.day_of_month("d").alias("m"), fx.month("d").alias("mo"))
    got = [(r["w"], r["m"], r["mo"]) for r in out.collect()]
    assert got == [(0, 1, "2024-01"), (6, 7, "2024-01"), (0, 1, "2025-02"), (5, 7, "2025-6-"),
                   (0, 1, "14/03/2"), (0, 1, None), (0, 1, ""), (3, 1, "2026-01")]


def test_balance_ratio(spark):
    df = spark.createDataFrame([(100.0, 99.0), (100.0, 0.0), (100.0, -1.0), (100.0, None), (None, 5.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(fx.amount_to_balance_ratio("a", "b")).collect()]
    assert got == [1.0, 100.0, 100.0, 100.0, None]


def test_zero_balance_after(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (1.0,), (None,)], "x double")
    assert [r[0] for r in df.select(fx.zero_balance_after("x")).collect()] == [1, 1, 0, 0]


def test_category_codes_fit_and_apply(spark):
    fit = spark.createDataFrame([("iOS",), ("Android",), ("ATM",)], "device_type string")
    codes = CategoryCodes.fit(fit, ["device_type"])
    apply = spark.createDataFrame([("iOS",), ("Android",), ("ATM",), ("Linux",), (None,)], "device_type string")
    got = {r[0]: r[1] for r in codes.transform(apply).select("device_type", "device_type_encoded").collect()}
    assert got == {"iOS": 2, "Android": 1, "ATM": 0, "Linux": 0, None: 0}


def test_category_codes_of_many_values(spark):
    cities = spark.range(200_000).select(F.format_string("city %06d", "id").alias("location"), "id")
    encoded = CategoryCodes.fit(cities, ["location"]).transform(cities)
    assert encoded.count() == encoded.where("location_encoded = id").count() == 200_000


def test_category_codes_sort_by_code_point_and_null_as_none(spark):
    fit = spark.createDataFrame([("UPI",), (" UPI",), ("upi",), (None,), ("None",)], "transaction_type string")
    codes = {r["value"]: r["code"] for r in CategoryCodes.fit(fit, ["transaction_type"]).table.collect()}
    assert codes == {" UPI": 0, "None": 1, "UPI": 2, "upi": 3}


def test_scaler_population_deviation_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    scaler = StandardScaler.fit(df, ["x", "c"])
    rows = scaler.transform(df).collect()
    assert [round(r["x"], 4) for r in rows] == [-1.2247, 0.0, 1.2247]
    assert [r["c"] for r in rows] == [0.0, 0.0, 0.0]


def test_rounded_ratio_half_away_from_zero(spark):
    cases = [(2675, 1000, 2, 2.68), (125, 1000, 2, 0.13), (1005, 1000, 2, 1.01), (-125, 1000, 2, -0.13),
             (1, 3, 4, 0.3333), (2, 3, 4, 0.6667), (5, 0, 2, None), (0, 7, 2, 0.0)]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in cases], "n long, d long")
    for (a, b, p, want), row in zip(cases, df.collect()):
        got = spark.range(1).select(rounded_ratio(F.lit(a), F.lit(b), p)).first()[0]
        assert got == want, (a, b, got, want)


def test_percent_text(spark):
    df = spark.createDataFrame([(0.125,), (1.0,), (0.0,), (1 / 3,), (0.5,)], "p double")
    got = [r[0] for r in df.select(percent_text(F.col("p"))).collect()]
    assert got == ["12.5%", "100.0%", "0.0%", "33.33%", "50.0%"]


def test_a_date_is_parsed_once_for_all_features(spark):
    df = spark.createDataFrame([("2025-03-01", "04:05:06", 1.0, 2.0, 1.0)],
                               "transaction_date string, transaction_time string, amount double, balance_before double, balance_after double")
    out = fx.with_transaction_features(df)
    assert out.select("hour", "day_of_week", "day_of_month", "is_unusual_time").first() == (4, 5, 1, 1)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("yyyy-M-d") == 1


def test_a_time_is_matched_once_for_its_hour(spark):
    """Every row passes here for each report and model: four matches took most of the time of its features."""
    rows = spark.createDataFrame([("9:05:7",), ("24:00:00",), ("23:59:60",)], "t string")
    hours = rows.select(fx.hour("t", None).alias("hour"))
    assert [r["hour"] for r in hours.collect()] == [9, None, None]
    plan = hours._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("rlike") == 1 and "regexp_extract" not in plan
