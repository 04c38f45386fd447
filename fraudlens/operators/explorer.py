"""Filtering, searching and paging clean transactions for the explorer view.

A search filters the raw feed first, where plain comparisons (customer id, label,
amount bounds) reach the Parquet scan, and deduplicates only the transactions
that have a matching row.  Lists order by ``transaction_id`` in code-point order with null
last; a page is a top-k (``TakeOrderedAndProject``) with an offset, so no full
sort is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.cleaning import deduplicate
from fraudlens.schema import KEY, TRANSACTION_COLUMNS

SUSPICIOUS_COLUMNS = [
    "transaction_id", "customer_id", "transaction_date", "transaction_time", "transaction_type",
    "amount", "merchant", "location", "payment_method", "device_type",
]


def suspicious_transactions(tx: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` fraud-labelled rows by id (unranked), status renamed."""
    rows = tx.where(F.col("is_fraud") == 1).orderBy(F.col(KEY).asc_nulls_last()).limit(n)
    return rows.select(*SUSPICIOUS_COLUMNS, F.col("transaction_status").alias("status"))


def filter_transactions(tx: DataFrame, customer_id: int | None = None, transaction_type: str | None = None,
                        payment_method: str | None = None, location: str | None = None,
                        is_fraud: int | None = None, min_amount: float | None = None,
                        max_amount: float | None = None, search: str | None = None,
                        literal_search: bool = False) -> DataFrame:
    """Apply the explorer's optional filters, combined with AND.

    ``customer_id`` 0 is a real id; an empty category string means no filter and
    categories compare ignoring case (not spaces).  ``search`` is a regular
    expression (Java syntax), lower-cased, found anywhere in the lower-cased id,
    merchant or customer id text; ``literal_search`` matches it as plain text.
    """
    cond = F.lit(True)
    if customer_id is not None:
        cond = cond & (F.col("customer_id") == int(customer_id))
    for col, value in (("transaction_type", transaction_type), ("payment_method", payment_method),
                       ("location", location)):
        if value is not None and value != "":
            cond = cond & (F.lower(F.col(col)) == value.lower())
    if is_fraud is not None and is_fraud != "":
        cond = cond & (F.col("is_fraud") == int(is_fraud))
    if min_amount is not None:
        cond = cond & (F.col("amount") >= float(min_amount))
    if max_amount is not None:
        cond = cond & (F.col("amount") <= float(max_amount))
    if search:
        pattern = search.lower()
        fields = [F.lower(F.col("transaction_id")), F.lower(F.col("merchant")),
                  F.col("customer_id").cast("string")]
        if literal_search:
            hits = [F.coalesce(F.instr(f, pattern) > 0, F.lit(False)) for f in fields]
        else:
            hits = [F.coalesce(f.rlike(pattern), F.lit(False)) for f in fields]
        cond = cond & (hits[0] | hits[1] | hits[2])
    return tx.where(cond)


def matching_transactions(raw: DataFrame, **filters) -> DataFrame:
    """Clean transactions that match the filters, from the feed with its repeats.

    All rows of each id with a match are deduplicated, then filtered again, so a
    dropped repeat never matches.
    """
    raw = raw.select(*TRANSACTION_COLUMNS)
    hits = filter_transactions(raw, **filters).select(F.col(KEY).alias("__hit")).distinct()
    rows = raw.join(hits, raw[KEY].eqNullSafe(hits["__hit"]), "left_semi")
    return filter_transactions(deduplicate(rows), **filters)


def paginate(df: DataFrame, page: int = 1, per_page: int = 25, key: str = KEY,
             money_columns: tuple[str, ...] = ("amount", "balance_before", "balance_after")) -> DataFrame:
    """One page of rows ordered by ``key`` with the paging totals on every row.

    ``total_pages = max(1, ceil(total / per_page))`` and ``page`` is clamped into
    ``[1, total_pages]``.  The count is one aggregate action; the page itself is
    a bounded top-k of ``offset + per_page`` rows.
    """
    if per_page < 1:
        raise ValueError("per_page must be at least 1")
    total = df.count()
    total_pages = max(1, math.ceil(total / per_page))
    page = min(max(1, int(page)), total_pages)
    offset = (page - 1) * per_page
    rows = df.orderBy(F.col(key).asc_nulls_last()).offset(offset).limit(per_page)
    cols = [F.round(F.col(c), 2).alias(c) if c in money_columns else F.col(c) for c in df.columns]
    return rows.select(
        *cols,
        F.lit(total).cast("bigint").alias("total_records"),
        F.lit(page).cast("int").alias("page"),
        F.lit(per_page).cast("int").alias("per_page"),
        F.lit(total_pages).cast("int").alias("total_pages"),
    )


def page_after(df: DataFrame, after_key: str | None, per_page: int = 25, key: str = KEY) -> DataFrame:
    """The ``per_page`` rows that follow ``after_key`` in key order (keyset paging).

    Unlike an offset page, the cost does not grow with the page number: the
    key comparison is a plain filter that reaches the Parquet scan, and each
    task keeps at most ``per_page`` rows.  ``None`` starts at the first row;
    rows with a null key come last and are reached with ``paginate``.
    """
    if per_page < 1:
        raise ValueError("per_page must be at least 1")
    rows = df.where(F.col(key).isNotNull())
    if after_key is not None:
        rows = rows.where(F.col(key) > F.lit(after_key))
    return rows.orderBy(F.col(key).asc()).limit(per_page)


def explore(tx: DataFrame, page: int = 1, per_page: int = 25, **filters) -> DataFrame:
    """Filter, search and page clean transactions (all 15 columns and totals)."""
    return paginate(filter_transactions(tx.select(*TRANSACTION_COLUMNS), **filters), page, per_page)
