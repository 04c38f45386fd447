"""Streams equal their batch counterparts, across a stop and restart."""

import os

from pyspark.sql import functions as F

HEADER = "transaction_id,customer_id,transaction_date,transaction_time,transaction_type,account_type,amount," \
         "balance_before,balance_after,merchant,location,payment_method,device_type,transaction_status,is_fraud"


def _export(i):
    # made-up export files for the test
    lines = [HEADER]
    for j in range(5):
        lines.append(f'TXN{i}{j},{100 + j},2025-03-0{j + 1},10:0{j}:00,UPI,Savings,{j}.5,100.0,9{j}.0,'
                     f'"Shop, {j}",Pune,UPI,iOS,Completed,{j % 2}')
    lines.append("")
    lines.append("TXNX,abc,short")
    return lines


def _land(root, name, lines):
    path = os.path.join(root, "exports", "2025-03-10", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    tmp = path + ".tmp"
    with open(tmp, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    os.replace(tmp, path)


def test_transaction_stream_equals_batch(spark, tmp_path, fraud_bundle, odd_dir):
    from fraudlens.operators.classification import score_table
    from fraudlens.sources.tables import read_transactions
    from fraudlens.streaming.transaction_stream import score_arrived
    models, _ = fraud_bundle
    rows = read_transactions(spark, odd_dir)
    landing, out, cp = str(tmp_path / "tx"), str(tmp_path / "scored"), str(tmp_path / "cp")
    rows.where(F.col("amount") < 1000).write.parquet(f"{landing}/a")
    score_arrived(spark, models, f"{landing}/*", out, cp, "Decision Tree")
    rows.where(~(F.col("amount") < 1000) | F.col("amount").isNull()).write.parquet(f"{landing}/b")
    score_arrived(spark, models, f"{landing}/*", out, cp, "Decision Tree")
    got = spark.read.parquet(out)
    want = score_table(models, rows, "Decision Tree")
    assert sorted(repr(tuple(r)) for r in got.collect()) == sorted(repr(tuple(r)) for r in want.collect())
