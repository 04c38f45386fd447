"""Building blocks of the DuckDB reference SQL kept beside each job.

The reference SQL states what a job returns in plain SQL over the same tables
(registered as views under their table names).  The tests run it in DuckDB and
compare it with the Spark result.
"""

from __future__ import annotations

from fraudlens.schema import KEY, TRANSACTION_COLUMNS

_OTHERS = [c for c in TRANSACTION_COLUMNS if c != KEY]

# The clean table: one row per transaction_id (null ids as one), the survivor
# being the smallest row by the other columns in table order, nulls last.
CLEAN_CTE = (
    "clean AS (SELECT " + ", ".join(TRANSACTION_COLUMNS) + " FROM (SELECT *, row_number() OVER ("
    "PARTITION BY transaction_id ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _OTHERS)
    + ") AS __rn FROM bank_txns) WHERE __rn = 1)"
)


def ratio(num: str, den: str, places: int) -> str:
    """``num / den`` rounded half away from zero, for integral operands."""
    scale = 10 ** places
    n = f"(({num})::HUGEINT)"
    d = f"(({den})::HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d})))::DOUBLE / {scale}.0 END)")


def cents(col: str) -> str:
    return f"(({col})::DECIMAL(20,2) * 100)::HUGEINT"


def money_sum(col: str) -> str:
    return f"sum(({col})::DECIMAL(20,2))::DOUBLE"


def money_mean(col: str, places: int = 2) -> str:
    return ratio(f"sum({cents(col)})", f"count({col}) * 100", places)


def rate(part: str, whole: str, places: int = 2) -> str:
    return ratio(f"({part}) * 100", whole, places)


FRAUD_COUNT = "count(*) FILTER (WHERE is_fraud = 1)"
