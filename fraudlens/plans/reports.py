"""Dashboard reports over the clean transaction table.

Each job takes ``(spark, data_dir)``, reads ``bank_txns`` from that folder,
deduplicates it and returns one report as a DataFrame.  The ``*_SQL`` constants
state the same results in DuckDB SQL over the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.functions.features import with_transaction_features
from fraudlens.operators import aggregates as agg
from fraudlens.operators.cleaning import data_quality_counts as quality_counts
from fraudlens.operators.explorer import suspicious_transactions as suspicious
from fraudlens.plans.sql_parts import CLEAN_CTE, FRAUD_COUNT, money_mean, money_sum, rate
from fraudlens.schema import TRANSACTION_COLUMNS
from fraudlens.plans.common import clean_transactions, output_home
from fraudlens.sources.tables import read_transactions, write_parquet, write_report


# -- summary ---------------------------------------------------------------

def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, exact value, distinct customers, frauds, mean amount and fraud rate."""
    return agg.summary(clean_transactions(spark, data_dir))


SUMMARY_STATS_SQL = f"""
WITH {CLEAN_CTE}
SELECT count(*)::BIGINT AS total_transactions,
       {money_sum('amount')} AS total_transaction_value,
       count(DISTINCT customer_id)::BIGINT AS total_customers,
       {FRAUD_COUNT}::BIGINT AS fraudulent_transactions,
       {money_mean('amount')} AS average_transaction_amount,
       {rate(FRAUD_COUNT, 'count(*)')} AS fraud_rate
FROM clean
"""


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with the legitimate count (total minus fraud)."""
    return agg.overview(clean_transactions(spark, data_dir))


DASHBOARD_OVERVIEW_SQL = f"""
WITH {CLEAN_CTE}
SELECT count(*)::BIGINT AS total_transactions,
       {money_sum('amount')} AS total_transaction_value,
       count(DISTINCT customer_id)::BIGINT AS total_customers,
       {FRAUD_COUNT}::BIGINT AS fraudulent_transactions,
       (count(*) - {FRAUD_COUNT})::BIGINT AS legitimate_transactions,
       {money_mean('amount')} AS average_transaction_amount,
       {rate(FRAUD_COUNT, 'count(*)')} AS fraud_rate
FROM clean
"""


# -- breakdowns ------------------------------------------------------------

def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean amount, fraud count and rate per transaction type."""
    return agg.fraud_by_type(clean_transactions(spark, data_dir))


FRAUD_BY_TYPE_SQL = f"""
WITH {CLEAN_CTE}
SELECT transaction_type, count(*)::BIGINT AS count, {money_sum('amount')} AS total_amount,
       {money_mean('amount')} AS avg_amount, {FRAUD_COUNT}::BIGINT AS fraud_count,
       {rate(FRAUD_COUNT, 'count(*)')} AS fraud_rate
FROM clean GROUP BY transaction_type ORDER BY count DESC, transaction_type
"""


def fraud_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total amount, fraud count and rate per payment method."""
    return agg.fraud_by_payment_method(clean_transactions(spark, data_dir))


FRAUD_BY_PAYMENT_METHOD_SQL = f"""
WITH {CLEAN_CTE}
SELECT payment_method, count(*)::BIGINT AS count, {money_sum('amount')} AS total_amount,
       {FRAUD_COUNT}::BIGINT AS fraud_count, {rate(FRAUD_COUNT, 'count(*)')} AS fraud_rate
FROM clean GROUP BY payment_method ORDER BY count DESC, payment_method
"""


def fraud_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total amount, fraud count and rate per city as stored."""
    return agg.fraud_by_location(clean_transactions(spark, data_dir))


FRAUD_BY_LOCATION_SQL = f"""
WITH {CLEAN_CTE}
SELECT location, count(*)::BIGINT AS count, {money_sum('amount')} AS total_amount,
       {FRAUD_COUNT}::BIGINT AS fraud_count, {rate(FRAUD_COUNT, 'count(*)')} AS fraud_rate
FROM clean GROUP BY location ORDER BY count DESC, location
"""


def fraud_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, fraud count and rate per device type."""
    return agg.fraud_by_device(clean_transactions(spark, data_dir))


FRAUD_BY_DEVICE_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_type, count(*)::BIGINT AS count, {FRAUD_COUNT}::BIGINT AS fraud_count,
       {rate(FRAUD_COUNT, 'count(*)')} AS fraud_rate
FROM clean GROUP BY device_type ORDER BY count DESC, device_type
"""


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud figures per hour of day."""
    return agg.fraud_by_hour(clean_transactions(spark, data_dir))


FRAUD_BY_HOUR_SQL = f"""
WITH {CLEAN_CTE},
timed AS (
  SELECT is_fraud, CASE WHEN regexp_full_match(transaction_time, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
                        THEN split_part(transaction_time, ':', 1)::INT ELSE 12 END AS hour FROM clean)
SELECT hour, count(*)::BIGINT AS count, {FRAUD_COUNT}::BIGINT AS fraud_count,
       {rate(FRAUD_COUNT, 'count(*)')} AS fraud_rate
FROM timed GROUP BY hour ORDER BY hour
"""


# -- trends ----------------------------------------------------------------

def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total amount and fraud count per month text."""
    return agg.monthly_trend(clean_transactions(spark, data_dir))


MONTHLY_TREND_SQL = f"""
WITH {CLEAN_CTE}
SELECT substr(transaction_date, 1, 7) AS month, count(*)::BIGINT AS total_transactions,
       {money_sum('amount')} AS total_amount, {FRAUD_COUNT}::BIGINT AS fraud_count
FROM clean GROUP BY 1 ORDER BY 1
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total amount and fraud count per date text."""
    return agg.daily_trend(clean_transactions(spark, data_dir))


DAILY_TREND_SQL = f"""
WITH {CLEAN_CTE}
SELECT transaction_date, count(*)::BIGINT AS total_transactions,
       {money_sum('amount')} AS total_amount, {FRAUD_COUNT}::BIGINT AS fraud_count
FROM clean GROUP BY 1 ORDER BY 1
"""


def fraud_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and daily trends in one result (granularity, period)."""
    return agg.trends(clean_transactions(spark, data_dir))


FRAUD_TRENDS_SQL = f"""
WITH {CLEAN_CTE}
SELECT 'month' AS granularity, substr(transaction_date, 1, 7) AS period, count(*)::BIGINT AS total_transactions,
       {money_sum('amount')} AS total_amount, {FRAUD_COUNT}::BIGINT AS fraud_count
FROM clean GROUP BY 2
UNION ALL
SELECT 'day', transaction_date, count(*)::BIGINT, {money_sum('amount')}, {FRAUD_COUNT}::BIGINT
FROM clean GROUP BY 2
ORDER BY 1, 2
"""


def fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six fraud breakdowns in one (section, group_value) result.

    The report and the suspicious-transaction list are written side by side
    from one stored copy of the clean table; the returned report is read back.
    """
    out = output_home(spark, data_dir, "fraud_report")
    write_parquet(clean_transactions(spark, data_dir), f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    write_report(agg.fraud_report(clean), f"{out}/report")
    write_report(suspicious(clean), f"{out}/suspicious_transactions")
    return spark.read.schema(REPORT_SCHEMA).json(f"{out}/report")


REPORT_SCHEMA = ("section string, group_value string, count bigint, total_amount double, avg_amount double, "
                 "fraud_count bigint, fraud_rate double")


def _report_section(name: str, expr: str, total: bool, mean: bool, with_rate: bool) -> str:
    return (f"SELECT '{name}' AS section, {expr} AS group_value, count(*)::BIGINT AS count, "
            f"{money_sum('amount') if total else 'NULL::DOUBLE'} AS total_amount, "
            f"{money_mean('amount') if mean else 'NULL::DOUBLE'} AS avg_amount, "
            f"{FRAUD_COUNT}::BIGINT AS fraud_count, "
            f"{rate(FRAUD_COUNT, 'count(*)') if with_rate else 'NULL::DOUBLE'} AS fraud_rate "
            f"FROM clean GROUP BY 2")


FRAUD_REPORT_SQL = f"WITH {CLEAN_CTE}\n" + "\nUNION ALL\n".join([
    _report_section("transaction_type", "transaction_type", True, True, True),
    _report_section("payment_method", "payment_method", True, False, True),
    _report_section("location", "location", True, False, True),
    _report_section("device_type", "device_type", False, False, True),
    _report_section("month", "substr(transaction_date, 1, 7)", True, False, False),
    _report_section("day", "transaction_date", True, False, False),
])


# -- customers and labels --------------------------------------------------

def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer spend, mean amount, count, mean balance, merchants and frauds."""
    return agg.customer_profiles(clean_transactions(spark, data_dir))


CUSTOMER_PROFILES_SQL = f"""
WITH {CLEAN_CTE}
SELECT customer_id, {money_sum('amount')} AS total_transaction_amount,
       {money_mean('amount')} AS average_transaction_amount,
       count(*)::BIGINT AS transaction_count,
       {money_mean('balance_before')} AS average_balance_before,
       count(DISTINCT merchant)::BIGINT AS unique_merchants,
       {FRAUD_COUNT}::BIGINT AS fraud_count
FROM clean GROUP BY customer_id
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fraud label in the clean table."""
    return agg.class_distribution(clean_transactions(spark, data_dir))


CLASS_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTE}
SELECT is_fraud, count(*)::BIGINT AS count FROM clean GROUP BY is_fraud ORDER BY is_fraud NULLS FIRST
"""


def suspicious_transactions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` fraud-labelled clean rows by transaction id."""
    return suspicious(clean_transactions(spark, data_dir), n)


SUSPICIOUS_TRANSACTIONS_SQL = f"""
WITH {CLEAN_CTE}
SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_type, amount,
       merchant, location, payment_method, device_type, transaction_status AS status
FROM clean WHERE is_fraud = 1 ORDER BY transaction_id NULLS LAST LIMIT 20
"""


def data_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and duplicate entry counts of the raw feed."""
    return quality_counts(read_transactions(spark, data_dir))


DATA_QUALITY_COUNTS_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM bank_txns GROUP BY ALL),
k AS (SELECT transaction_id, sum(n) AS r, count(*) AS v FROM g GROUP BY transaction_id)
SELECT 'rows' AS "check", (SELECT count(*) FROM bank_txns)::BIGINT AS value
UNION ALL SELECT 'repeated_rows', ((SELECT count(*) FROM bank_txns) - (SELECT count(*) FROM g))::BIGINT
UNION ALL SELECT 'repeated_ids', ((SELECT count(transaction_id) FROM bank_txns)
                                  - (SELECT count(DISTINCT transaction_id) FROM bank_txns))::BIGINT
UNION ALL SELECT 'conflicting_ids', (SELECT count(*) FROM k WHERE transaction_id IS NOT NULL AND v > 1)::BIGINT
""" + "".join(
    f"UNION ALL SELECT 'null:{c}', (SELECT count(*) FROM bank_txns WHERE {c} IS NULL)::BIGINT\n"
    for c in TRANSACTION_COLUMNS)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of the raw feed, estimated within a bounded relative error."""
    return agg.approx_distinct_customers(read_transactions(spark, data_dir))


def approx_unique_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer distinct merchants of the clean table, estimated."""
    return agg.approx_unique_merchants(clean_transactions(spark, data_dir))


# -- features --------------------------------------------------------------

def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, calendar and balance features of every raw transaction row."""
    tx = read_transactions(spark, data_dir)
    return with_transaction_features(tx).select(
        "transaction_id", "hour", "day_of_week", "day_of_month", "month", "balance_change",
        "is_unusual_time", "zero_balance_after", "amount_to_balance_ratio")


TRANSACTION_FEATURES_SQL = r"""
WITH t AS (
  SELECT *,
    regexp_matches(transaction_time, '^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') AS tm,
    string_split(transaction_time, ':') AS tp,
    CASE WHEN regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
         THEN try_strptime(transaction_date, '%Y-%m-%d') END AS d
  FROM bank_txns),
h AS (
  SELECT *, CASE WHEN tm AND tp[1]::INT <= 23 AND tp[2]::INT <= 59 AND tp[3]::INT <= 59
                 THEN tp[1]::INT ELSE 12 END AS hour
  FROM t)
SELECT transaction_id, hour::INT AS hour,
       coalesce(isodow(d) - 1, 0)::INT AS day_of_week,
       coalesce(day(d), 1)::INT AS day_of_month,
       substr(transaction_date, 1, 7) AS month,
       balance_before - balance_after AS balance_change,
       (CASE WHEN hour < 5 THEN 1 ELSE 0 END)::INT AS is_unusual_time,
       (CASE WHEN balance_after = 0 THEN 1 ELSE 0 END)::INT AS zero_balance_after,
       CASE WHEN balance_before > 0 THEN amount / (balance_before + 1) ELSE amount END AS amount_to_balance_ratio
FROM h
"""
