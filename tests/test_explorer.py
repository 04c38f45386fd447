"""Explorer filters, search and page clamping."""

import pytest

from fraudlens.operators.explorer import explore, filter_transactions, paginate, suspicious_transactions
from fraudlens.schema import TRANSACTION_SCHEMA


def _rows(n):
    out = []
    for i in range(n):
        out.append((f"TXN{1000 + i}", 100000 + (i % 3), "2025-01-01", "10:00:00", ["UPI", "upi", " UPI"][i % 3],
                    "Savings", float(i), 1000.0, 1000.0 - i, f"Shop {i % 5}", "Pune", "UPI", "iOS", "Completed",
                    i % 2))
    return out


def test_pages_clamp_and_tile(spark):
    df = spark.createDataFrame(_rows(51), TRANSACTION_SCHEMA)
    first = paginate(df, 0, 25).collect()
    assert len(first) == 25 and first[0]["page"] == 1 and first[0]["total_pages"] == 3
    last = paginate(df, 99, 25).collect()
    assert len(last) == 1 and last[0]["page"] == 3
    ids = [r["transaction_id"] for p in (1, 2, 3) for r in paginate(df, p, 25).collect()]
    assert ids == sorted(r[0] for r in df.collect())


def test_no_rows_gives_one_empty_page(spark):
    df = spark.createDataFrame([], TRANSACTION_SCHEMA)
    assert paginate(df, 1, 25).collect() == []
    with pytest.raises(ValueError):
        paginate(df, 1, 0)


def test_filters_combine(spark):
    df = spark.createDataFrame(_rows(30), TRANSACTION_SCHEMA)
    assert filter_transactions(df, transaction_type="UPI").count() == 20  # 'UPI' and 'upi', not ' UPI'
    assert filter_transactions(df, transaction_type="").count() == 30
    assert filter_transactions(df, is_fraud=0).count() == 15
    assert filter_transactions(df, customer_id=0).count() == 0
    assert filter_transactions(df, min_amount=10, max_amount=12).count() == 3
    assert filter_transactions(df, customer_id=100001, is_fraud=1).count() == 5


def test_search_is_a_regex(spark):
    df = spark.createDataFrame(_rows(30), TRANSACTION_SCHEMA)
    assert filter_transactions(df, search="txn1.0").count() == 10  # TXN1000-TXN1009: "." matches any character
    assert filter_transactions(df, search="txn1.0", literal_search=True).count() == 0
    assert filter_transactions(df, search="SHOP 3").count() == 6
    assert filter_transactions(df, search="^100002$").count() == 10


def test_explore_and_suspicious(spark):
    df = spark.createDataFrame(_rows(30), TRANSACTION_SCHEMA)
    page = explore(df, 1, 10, is_fraud=1).collect()
    assert page[0]["total_records"] == 15 and len(page) == 10
    sus = suspicious_transactions(df, 4).collect()
    assert [r["transaction_id"] for r in sus] == ["TXN1001", "TXN1003", "TXN1005", "TXN1007"]
    assert "status" in sus[0].asDict()


def test_keyset_pages_tile_like_offset_pages(spark):
    from fraudlens.operators.explorer import page_after
    df = spark.createDataFrame(_rows(51), TRANSACTION_SCHEMA)
    seen, after = [], None
    while True:
        page = [r["transaction_id"] for r in page_after(df, after, 25).collect()]
        if not page:
            break
        seen += page
        after = page[-1]
    assert seen == [r["transaction_id"] for p in (1, 2, 3) for r in paginate(df, p, 25).collect()]
