"""Deduplication of a stream of transactions, as changes to what has counted so far.

A stateful step remembers for each id the row that deduplication would keep.  When a
smaller one arrives, late or exported again, it sends the new row with sign 1 and the
old one with sign -1.  Whatever adds up or stores these changes equals the batch result
over all rows so far, in any order of arrival.

The state grows with the number of ids: use the RocksDB state store, which keeps it on
disk (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from fraudlens.schema import KEY, TRANSACTION_SCHEMA

OTHERS = T.StructType([f for f in TRANSACTION_SCHEMA.fields if f.name != KEY])
NUMERIC = [not isinstance(f.dataType, T.StringType) for f in OTHERS.fields]


def packed() -> Column:
    """All columns but the id as one JSON text; ``from_json`` with ``OTHERS`` unpacks it."""
    return F.to_json(F.struct(*OTHERS.fieldNames()), {"ignoreNullFields": "false"})


def dedup_order(row: str) -> list[tuple]:
    """What deduplication compares: all columns but the id in table order, nulls last."""
    return [(value is None, 0 if value is None else float(value) if numeric else value)
            for value, numeric in zip(json.loads(row).values(), NUMERIC)]


def keep_smallest(key, batches, state):
    """Keep the smallest row of an id as its state and send what that changes."""
    old = best = state.get[0] if state.exists else None
    for rows in batches:
        for row in rows["row"].unique():
            if best is None or row != best and dedup_order(row) < dedup_order(best):
                best = row
    if best != old:
        state.update((best,))
        changes = [(key[0], best, 1)] + ([(key[0], old, -1)] if old is not None else [])
        yield pd.DataFrame(changes, columns=[KEY, "row", "sign"])


def row_changes(rows: DataFrame) -> DataFrame:
    """(transaction_id, row, sign) for every row of a stream that starts (1) or ceases (-1) to count."""
    return (rows.select(KEY, packed().alias("row")).groupBy(KEY).applyInPandasWithState(
        keep_smallest, f"{KEY} string, row string, sign int", "row string", "update", GroupStateTimeout.NoTimeout))
