"""Summary, fraud breakdowns, trends, customer profiles and the dashboard overview.

``fraud_count`` counts rows with label 1; ``fraud_rate`` is
``100 * fraud_count / count`` so null and unexpected labels stay in the
denominator.  Sums of money are exact decimals; means and rates are rounded
half away from zero in scaled integers (see ``functions.rounding``).  A null
key forms its own group.  Every aggregation is partial on the map side, so hot
keys (one customer, one city) are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.features import hour, month as month_of
from fraudlens.functions.rounding import cents, count_money, rounded_money_mean, rounded_rate, sum_money



def _fraud_count():
    return F.count(F.when(F.col("is_fraud") == 1, True))


def _sum_cents(col: str):
    return F.sum(cents(col))


def summary(tx: DataFrame) -> DataFrame:
    """One row of headline figures: counts, exact value, distinct customers, mean and rate."""
    agg = tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        sum_money("amount").alias("__value"),
        _sum_cents("amount").alias("__cents"),
        count_money("amount").alias("__n_amount"),
        F.count_distinct("customer_id").alias("total_customers"),
        _fraud_count().alias("fraudulent_transactions"),
    )
    return agg.select(
        "total_transactions",
        F.col("__value").cast("double").alias("total_transaction_value"),
        "total_customers",
        "fraudulent_transactions",
        rounded_money_mean(F.col("__cents"), F.col("__n_amount")).alias("average_transaction_amount"),
        rounded_rate(F.col("fraudulent_transactions"), F.col("total_transactions")).alias("fraud_rate"),
    )


def overview(tx: DataFrame, flagged: DataFrame | None = None, label_col: str = "anomaly_label") -> DataFrame:
    """Dashboard headline figures, with the legitimate count and, given the
    anomaly flags of the same rows, the number of detected anomalies."""
    s = summary(tx)
    out = s.select(
        "total_transactions", "total_transaction_value", "total_customers", "fraudulent_transactions",
        (F.col("total_transactions") - F.col("fraudulent_transactions")).alias("legitimate_transactions"),
        "average_transaction_amount", "fraud_rate",
    )
    if flagged is None:
        return out
    detected = flagged.where(F.col(label_col) == -1).count()
    return out.withColumn("detected_anomalies", F.lit(detected).cast("bigint"))


def breakdown(tx: DataFrame, by: str, with_amount: bool = True, with_mean: bool = False) -> DataFrame:
    """Count, amounts and fraud figures per value of ``by``; count descending."""
    agg = tx.groupBy(by).agg(
        F.count(F.lit(1)).alias("count"),
        sum_money("amount").alias("__total"),
        _sum_cents("amount").alias("__cents"),
        count_money("amount").alias("__n_amount"),
        _fraud_count().alias("fraud_count"),
    )
    cols = [F.col(by), F.col("count")]
    if with_amount:
        cols.append(F.col("__total").cast("double").alias("total_amount"))
    if with_mean:
        cols.append(rounded_money_mean(F.col("__cents"), F.col("__n_amount")).alias("avg_amount"))
    cols += [F.col("fraud_count"), rounded_rate(F.col("fraud_count"), F.col("count")).alias("fraud_rate")]
    return agg.select(*cols).orderBy(F.col("count").desc(), F.col(by).asc())


def fraud_by_type(tx: DataFrame) -> DataFrame:
    """Per transaction type: count, total and mean amount, fraud count and rate."""
    return breakdown(tx, "transaction_type", with_amount=True, with_mean=True)


def fraud_by_payment_method(tx: DataFrame) -> DataFrame:
    """Per payment method: count, total amount, fraud count and rate."""
    return breakdown(tx, "payment_method")


def fraud_by_location(tx: DataFrame) -> DataFrame:
    """Per city: count, total amount, fraud count and rate."""
    return breakdown(tx, "location")


def fraud_by_device(tx: DataFrame) -> DataFrame:
    """Per device type: count, fraud count and rate (no amount)."""
    return breakdown(tx, "device_type", with_amount=False)


def fraud_by_hour(tx: DataFrame) -> DataFrame:
    """Per hour of day: count, fraud count and rate; times that don't parse count as 12."""
    rows = breakdown(tx.withColumn("hour", hour("transaction_time")), "hour", with_amount=False)
    return rows.orderBy("hour")


def _trend(tx: DataFrame, key, name: str, count_name: str = "total_transactions") -> DataFrame:
    agg = tx.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias(count_name),
        sum_money("amount").alias("__total"),
        _fraud_count().alias("fraud_count"),
    )
    return agg.select(name, count_name, F.col("__total").cast("double").alias("total_amount"), "fraud_count")


def monthly_trend(tx: DataFrame) -> DataFrame:
    """Rows, total amount and fraud count per month (first seven date characters)."""
    return _trend(tx, month_of("transaction_date"), "month").orderBy("month")


def daily_trend(tx: DataFrame) -> DataFrame:
    """Rows, total amount and fraud count per transaction date text; no gap filling."""
    return _trend(tx, F.col("transaction_date"), "transaction_date").orderBy("transaction_date")


def trends(tx: DataFrame) -> DataFrame:
    """Monthly and daily trends in one result from one scan and one shuffle.

    A grouping-sets aggregation expands each row into its month and its day;
    ``grouping_id`` tells the two apart, so a null period stays a group.
    """
    keyed = tx.select(month_of("transaction_date").alias("month"), F.col("transaction_date").alias("day"),
                      "amount", "is_fraud")
    agg = (keyed.groupingSets([["month"], ["day"]], "month", "day")
           .agg(F.grouping_id().alias("__gid"), F.count(F.lit(1)).alias("total_transactions"),
                sum_money("amount").alias("__total"), _fraud_count().alias("fraud_count")))
    return agg.select(
        F.when(F.col("__gid") == 1, "month").otherwise("day").alias("granularity"),
        F.when(F.col("__gid") == 1, F.col("month")).otherwise(F.col("day")).alias("period"),
        "total_transactions", F.col("__total").cast("double").alias("total_amount"), "fraud_count",
    ).orderBy("granularity", "period")


REPORT_SECTIONS = ["transaction_type", "payment_method", "location", "device_type", "month", "day"]


def fraud_report(tx: DataFrame) -> DataFrame:
    """All six fraud breakdowns in one result, from one scan and one shuffle.

    Sections transaction_type, payment_method, location, device_type, month and
    day.  As in the separate reports, only transaction_type has a mean, device
    has no total, and month and day have no rate.
    """
    keyed = tx.select(
        "transaction_type", "payment_method", "location", "device_type",
        month_of("transaction_date").alias("month"), F.col("transaction_date").alias("day"),
        "amount", "is_fraud",
    )
    sets = [[s] for s in REPORT_SECTIONS]
    agg = (keyed.groupingSets(sets, *REPORT_SECTIONS)
           .agg(F.grouping_id().alias("__gid"), F.count(F.lit(1)).alias("count"),
                sum_money("amount").alias("__total"), _sum_cents("amount").alias("__cents"),
                count_money("amount").alias("__n_amount"), _fraud_count().alias("fraud_count")))
    n = len(REPORT_SECTIONS)
    section = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, name in enumerate(REPORT_SECTIONS):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))  # every column but this one is aggregated away
        section = F.when(F.col("__gid") == gid, F.lit(name)).otherwise(section)
        value = F.when(F.col("__gid") == gid, F.col(name)).otherwise(value)
    out = agg.select(
        section.alias("section"), value.alias("group_value"), "count",
        F.col("__total").cast("double").alias("__total_d"),
        rounded_money_mean(F.col("__cents"), F.col("__n_amount")).alias("__mean"),
        "fraud_count", rounded_rate(F.col("fraud_count"), F.col("count")).alias("__rate"),
    )
    return out.select(
        "section", "group_value", "count",
        F.when(F.col("section") != "device_type", F.col("__total_d")).alias("total_amount"),
        F.when(F.col("section") == "transaction_type", F.col("__mean")).alias("avg_amount"),
        "fraud_count",
        F.when(~F.col("section").isin("month", "day"), F.col("__rate")).alias("fraud_rate"),
    ).orderBy("section", F.col("count").desc(), "group_value")


def report_section(report: DataFrame, section: str) -> DataFrame:
    """One section of a fraud report with the columns and order of its own breakdown or trend."""
    rows = report.where(F.col("section") == section)
    if section in ("month", "day"):
        period = "month" if section == "month" else "transaction_date"
        return rows.select(F.col("group_value").alias(period), F.col("count").alias("total_transactions"),
                           "total_amount", "fraud_count").orderBy(period)
    amounts = {"transaction_type": ["total_amount", "avg_amount"], "device_type": []}.get(section, ["total_amount"])
    return rows.select(F.col("group_value").alias(section), "count", *amounts, "fraud_count", "fraud_rate").orderBy(
        F.col("count").desc(), F.col(section).asc())


def customer_profiles(tx: DataFrame) -> DataFrame:
    """Behaviour profile per customer: spend, mean amount, count, mean balance,
    exact distinct merchants and fraud count.  Null ids form one row."""
    agg = tx.groupBy("customer_id").agg(
        sum_money("amount").alias("__total"),
        _sum_cents("amount").alias("__cents"),
        count_money("amount").alias("__n_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
        _sum_cents("balance_before").alias("__bal_cents"),
        count_money("balance_before").alias("__n_bal"),
        F.count_distinct("merchant").alias("unique_merchants"),
        _fraud_count().alias("fraud_count"),
    )
    return agg.select(
        "customer_id",
        F.col("__total").cast("double").alias("total_transaction_amount"),
        rounded_money_mean(F.col("__cents"), F.col("__n_amount")).alias("average_transaction_amount"),
        "transaction_count",
        rounded_money_mean(F.col("__bal_cents"), F.col("__n_bal")).alias("average_balance_before"),
        "unique_merchants",
        "fraud_count",
    )


def approx_unique_merchants(tx: DataFrame, log_size: int = 12) -> DataFrame:
    """Per-customer distinct merchant estimate from HyperLogLog sketches.

    A sketch stays as small as its few merchants and is then exact; at
    ``2 ** log_size`` registers the standard error is below 2%.  Sketches merge
    map-side, so no (customer, merchant) pair is shuffled.
    """
    return tx.groupBy("customer_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("merchant", log_size)).alias("unique_merchants"))


def approx_distinct_customers(tx: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct non-null customers, estimated with one HyperLogLog sketch (standard
    error below 1%, exact for a few hundred)."""
    return tx.agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)).alias("customers"))


def class_distribution(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows per label value, null and unexpected labels included; null first."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col(label).asc_nulls_first())
