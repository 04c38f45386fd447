"""The serving decision for a fraud probability: label, risk band and display text.

A probability of exactly 0.5 is called fraud here, while evaluation counts
fraud only above 0.5; the bands use the unrounded probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.rounding import percent_text, round_half_away

FRAUD_AT = 0.5
HIGH_ABOVE = 0.70
MEDIUM_ABOVE = 0.35


def prediction(p: Column, model_says_fraud: Column | None = None) -> Column:
    """'Fraud' when the probability is at least 0.5 (or the model says so), else 'Legitimate'."""
    fraud = p >= F.lit(FRAUD_AT)
    if model_says_fraud is not None:
        fraud = fraud | F.coalesce(model_says_fraud, F.lit(False))
    return F.when(p.isNull(), F.lit(None).cast("string")).when(fraud, "Fraud").otherwise("Legitimate")


def risk_level(p: Column) -> Column:
    """'High' above 0.70, 'Medium' above 0.35, else 'Low'."""
    return (F.when(p.isNull(), F.lit(None).cast("string")).when(p > F.lit(HIGH_ABOVE), "High")
            .when(p > F.lit(MEDIUM_ABOVE), "Medium").otherwise("Low"))


def risk_decision(df: DataFrame, probability: str = "fraud_probability",
                  keep: list[str] | None = None) -> DataFrame:
    """Add the rounded probability, its percentage text, the decision and the band."""
    p = F.col(probability)
    cols = [F.col(c) for c in (keep or [])]
    return df.select(
        *cols,
        round_half_away(p, 4).alias("fraud_probability"),
        percent_text(p).alias("fraud_probability_pct"),
        prediction(p).alias("prediction"),
        risk_level(p).alias("risk_level"),
    )
