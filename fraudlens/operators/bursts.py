"""Rapid series of transactions of one customer, the pattern of a stolen card or account.

Series are joined in two steps, first within a day and then across days, after the
transactions of one second have been combined.  A task therefore never sorts more than
the seconds of a day or the separate series of one customer, however many transactions
that customer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.features import parse_date, second_of_day
from fraudlens.functions.rounding import sum_money

DAY = 86_400


def _join_series(series: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Series (``first`` to ``last`` second) of equal ``keys`` that lie at most ``gap`` seconds apart become one."""
    order = Window.partitionBy(*keys).orderBy("first")
    begins = F.coalesce((F.col("first") - F.lag("last").over(order) > gap).cast("int"), F.lit(1))
    numbered = series.withColumn("begins", begins).withColumn("number", F.sum("begins").over(order))
    return numbered.groupBy(*keys, "number").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in ("transaction_count", "total_amount", "fraud_count")]).drop("number")


def _time_text(second: Column) -> Column:
    return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=second)).cast("string")


def find_bursts(clean: DataFrame, gap: int = 600, least: int = 3) -> DataFrame:
    """Series of at least ``least`` transactions, each at most ``gap`` seconds after the one before.

    A series is as long as possible and may pass midnight.  Rows without a customer, or whose
    date or time isn't valid, belong to none.
    """
    at = F.unix_date(parse_date("transaction_date")).cast("bigint") * DAY + second_of_day("transaction_time")
    timed = clean.withColumn("first", at).where("customer_id is not null and first is not null")
    seconds = timed.groupBy("customer_id", "first").agg(
        F.count(F.lit(1)).alias("transaction_count"), sum_money("amount").alias("total_amount"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"))
    seconds = seconds.withColumns({"last": F.col("first"), "day": F.floor(F.col("first") / DAY)})
    whole = _join_series(_join_series(seconds, ["customer_id", "day"], gap), ["customer_id"], gap)
    return whole.where(F.col("transaction_count") >= least).select(
        "customer_id", _time_text(F.col("first")).alias("burst_start"), _time_text(F.col("last")).alias("burst_end"),
        "transaction_count", F.col("total_amount").cast("double").alias("total_amount"), "fraud_count")
