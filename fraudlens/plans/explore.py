"""The transaction explorer: filter, search and page the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.explorer import explore, matching_transactions, paginate
from fraudlens.plans.common import clean_transactions
from fraudlens.plans.sql_parts import CLEAN_CTE
from fraudlens.sources.tables import read_transactions


def explore_transactions(spark: SparkSession, data_dir: str, page: int = 1, per_page: int = 25,
                         **filters) -> DataFrame:
    """One page of matching clean transactions with the paging totals.

    Filters: customer_id, transaction_type, payment_method, location, is_fraud,
    min_amount, max_amount and search (a regular expression).
    """
    if filters:
        return paginate(matching_transactions(read_transactions(spark, data_dir), **filters), page, per_page)
    return explore(clean_transactions(spark, data_dir), page, per_page)


def search_transactions(spark: SparkSession, data_dir: str, transaction_type: str = "Upi", min_amount: float = 100,
                        max_amount: float = 50_000, search: str = "Caf[eé]|PHARMACY", **filters) -> DataFrame:
    """Every clean transaction that matches the filters and the search text, as one list."""
    found = matching_transactions(read_transactions(spark, data_dir), transaction_type=transaction_type,
                                  min_amount=min_amount, max_amount=max_amount, search=search, **filters)
    money = ("amount", "balance_before", "balance_after")
    return found.withColumns({c: F.round(c, 2) for c in money}).orderBy(F.col("transaction_id").asc_nulls_last())


SEARCH_TRANSACTIONS_SQL = f"""
WITH {CLEAN_CTE}
SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_type, account_type,
       round(amount, 2) AS amount, round(balance_before, 2) AS balance_before,
       round(balance_after, 2) AS balance_after, merchant, location, payment_method, device_type,
       transaction_status, is_fraud
FROM clean
WHERE lower(transaction_type) = 'upi' AND amount BETWEEN 100 AND 50000
  AND (coalesce(regexp_matches(lower(transaction_id), 'caf[eé]|pharmacy'), false)
       OR coalesce(regexp_matches(lower(merchant), 'caf[eé]|pharmacy'), false))
ORDER BY transaction_id NULLS LAST
"""


EXPLORE_TRANSACTIONS_SQL = f"""
WITH {CLEAN_CTE},
t AS (SELECT count(*) AS n FROM clean)
SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_type, account_type,
       round(amount, 2) AS amount, round(balance_before, 2) AS balance_before,
       round(balance_after, 2) AS balance_after, merchant, location, payment_method, device_type,
       transaction_status, is_fraud, (SELECT n FROM t)::BIGINT AS total_records, 1 AS page, 25 AS per_page,
       greatest(1, ceil((SELECT n FROM t) / 25.0))::INT AS total_pages
FROM clean ORDER BY transaction_id NULLS LAST LIMIT 25
"""
