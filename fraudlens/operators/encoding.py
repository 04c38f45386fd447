"""Category codes for the categorical transaction columns, and feature scaling.

Codes number the distinct values of a column in code-point order from 0; a null
is looked up as the text 'None', and values never seen get 0.  The fitted codes
are a stored table with one row per distinct value, joined to the rows they
encode: Spark broadcasts a small table and shuffles for a large one, so free-text
columns with any number of values can be encoded.  Scaling is a z-score with the population deviation, a constant feature becoming 0.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.schema import CATEGORY_COLUMNS
from fraudlens.session import fresh_dir

NULL_CATEGORY = "None"


def fit_category_codes(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, code) for every distinct value of every column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY)).alias("value"))
                      for c in columns])
    distinct = df.select(F.inline(pairs)).distinct()
    order = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


class CategoryCodes:
    """Fitted codes of some columns as a stored table (column_name, value, code)."""

    def __init__(self, table: DataFrame, columns: list[str]):
        self.table = table
        self.columns = columns

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> "CategoryCodes":
        path = fresh_dir(df.sparkSession, "category-codes")
        fit_category_codes(df, columns).write.parquet(path)
        return cls(df.sparkSession.read.parquet(path), list(columns))

    def transform(self, df: DataFrame, suffix: str = "_encoded") -> DataFrame:
        """Add the code of every fitted column; values never seen get 0."""
        for c in self.columns:
            codes = self.table.where(F.col("column_name") == c).select(
                F.col("value").alias("__value"), F.col("code").alias("__code"))
            key = F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY))
            df = (df.join(codes, key == F.col("__value"), "left")
                  .withColumn(f"{c}{suffix}", F.coalesce("__code", F.lit(0))).drop("__value", "__code"))
        return df

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: list[str]) -> "CategoryCodes":
        return cls(spark.read.parquet(path), columns)


class StandardScaler:
    """Z-scores with mean and population deviation fitted on one table."""

    def __init__(self, stats: dict[str, tuple[float, float]]):
        self.stats = stats

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "StandardScaler":
        exprs = []
        for c in columns:
            exprs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                      F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
        row = df.agg(*exprs).first()
        return cls({c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in columns})

    def column(self, c: str, src=None):
        mean, std = self.stats[c]
        x = (F.col(c) if src is None else src).cast("double")
        if not std or std <= 0.0:
            return F.lit(0.0)
        return (x - F.lit(mean)) / F.lit(std)

    def transform(self, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
        cols = columns or list(self.stats)
        return df.withColumns({c: self.column(c) for c in cols})

    def to_json(self) -> str:
        return json.dumps(self.stats, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "StandardScaler":
        return cls({k: tuple(v) for k, v in json.loads(text).items()})

