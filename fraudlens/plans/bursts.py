"""The burst report: customers whose transactions follow each other within minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.bursts import find_bursts
from fraudlens.plans.common import clean_transactions
from fraudlens.plans.sql_parts import CLEAN_CTE, FRAUD_COUNT, money_sum


def transaction_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of three or more transactions of one customer with at most ten minutes between them."""
    return find_bursts(clean_transactions(spark, data_dir))


TRANSACTION_BURSTS_SQL = f"""
WITH {CLEAN_CTE},
parts AS (
  SELECT *, CASE WHEN regexp_matches(transaction_date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
                 THEN try_strptime(transaction_date, '%Y-%m-%d') END AS d,
         CASE WHEN regexp_matches(transaction_time, '^[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$')
              THEN string_split(transaction_time, ':')::INT[] END AS t
  FROM clean),
timed AS (
  SELECT *, epoch(d)::BIGINT + t[1] * 3600 + t[2] * 60 + t[3] AS moment
  FROM parts WHERE customer_id IS NOT NULL AND d IS NOT NULL AND t[1] <= 23 AND t[2] <= 59 AND t[3] <= 59),
marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY customer_id ORDER BY moment) > 600, true)::INT AS begins FROM timed),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY moment) AS number FROM marked)
SELECT customer_id, strftime(make_timestamp(min(moment) * 1000000), '%Y-%m-%d %H:%M:%S') AS burst_start,
       strftime(make_timestamp(max(moment) * 1000000), '%Y-%m-%d %H:%M:%S') AS burst_end,
       count(*) AS transaction_count, {money_sum("amount")} AS total_amount, {FRAUD_COUNT} AS fraud_count
FROM numbered GROUP BY customer_id, number HAVING count(*) >= 3
"""
