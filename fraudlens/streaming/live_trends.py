"""Monthly and daily trends that stay current while transactions stream in.

Every transaction counts once, by the row that deduplication would keep
(``streaming.changes``).  Each micro-batch adds the rows that start to count to the trend
table and takes back what replaced rows had contributed, so none comes too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from fraudlens.functions.features import month
from fraudlens.functions.rounding import WIDE, cents, count_money
from fraudlens.streaming.batches import start_batches
from fraudlens.streaming.changes import OTHERS, row_changes

TOTALS = ["total_transactions", "amounts", "cents", "fraud_count"]
TREND_SCHEMA = f"granularity string, period string, total_transactions long, amounts long, cents {WIDE}, fraud_count long"


def trend_totals(changes: DataFrame) -> DataFrame:
    """What changes add to each month and day."""
    rows = changes.select(F.from_json("row", OTHERS).alias("row"), "sign").select("row.*", "sign")
    periods = F.array(F.struct(F.lit("month").alias("granularity"), month("transaction_date").alias("period")),
                      F.struct(F.lit("day").alias("granularity"), F.col("transaction_date").alias("period")))
    signed = rows.select("sign", "amount", "is_fraud", F.inline(periods)).groupBy("granularity", "period", "sign").agg(
        F.count(F.lit(1)).alias("total_transactions"), count_money("amount").alias("amounts"),
        F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("cents"), F.count_if(F.col("is_fraud") == 1).alias("fraud_count"))
    return signed.select("granularity", "period", *[(F.col("sign") * F.col(c)).alias(c) for c in TOTALS])


def _totals_before(spark: SparkSession, home: str, batch: int | None = None) -> DataFrame:
    """The newest stored totals, or the newest of an earlier batch than the given one."""
    try:
        stored = spark.read.schema(f"{TREND_SCHEMA}, batch long").parquet(home)
        if batch is not None:
            stored = stored.where(F.col("batch") < batch)
        newest = stored.agg(F.max("batch")).first()[0]
    except AnalysisException:  # nothing has been written yet
        newest = None
    if newest is None:
        return spark.createDataFrame([], TREND_SCHEMA)
    return stored.where(F.col("batch") == newest).drop("batch")


def totals_after(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The earlier totals with the changes added, in one partition.

    They are added up before they are brought together: one task that adds up all
    partitions of the stream needs the memory of as many hash tables.
    """
    totals = before.unionByName(trend_totals(changes)).groupBy("granularity", "period").agg(
        *[F.sum(c).cast(WIDE if c == "cents" else "long").alias(c) for c in TOTALS])
    return totals.where("total_transactions > 0").repartition(1)


def add_changes(home: str):
    """A sink that stores the totals after each micro-batch in one file of its own.  A
    repeated batch starts from the same earlier totals, so it counts nothing twice."""
    def add(changes: DataFrame, batch: int) -> None:
        before = _totals_before(changes.sparkSession, home, batch)
        totals_after(before, changes).write.mode("overwrite").parquet(f"{home}/batch={batch}")

    return add


def start_live_trends(rows: DataFrame, home: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the trend table at ``home`` current from a stream of transaction rows.

    The checkpoint holds the progress and the state: a restart resumes there.
    """
    return start_batches(row_changes(rows), add_changes(home), checkpoint, available_now, "update")


def live_trends(spark: SparkSession, home: str) -> DataFrame:
    """The trend table as of the last finished micro-batch, also while the stream runs."""
    total = F.when(F.col("amounts") > 0, (F.col("cents") / 100).cast("double"))
    return _totals_before(spark, home).select("granularity", "period", "total_transactions", total.alias("total_amount"),
                                              "fraud_count").orderBy("granularity", "period")
