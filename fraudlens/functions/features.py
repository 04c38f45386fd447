"""Transaction features as column expressions.

One definition serves training, batch scoring, anomaly detection and request
scoring, so a model always sees features computed the same way.  All of them
are built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

DEFAULT_HOUR = 12
UNUSUAL_BEFORE_HOUR = 5


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour(time: Column | str, default: int | None = DEFAULT_HOUR) -> Column:
    """Hour of an ``H:M:S`` text with 1-2 digit fields in range; ``default`` otherwise."""
    t = _c(time)
    h = F.substring_index(t, ":", 1).try_cast("int")
    return F.when(t.rlike(TIME_PATTERN), h).otherwise(F.lit(default)).cast("int")


def second_of_day(time: Column | str) -> Column:
    """Seconds since midnight of an ``H:M:S`` text in range, else null."""
    t = _c(time)
    minutes, seconds = (F.substring_index(F.substring_index(t, ":", k), ":", -1).try_cast("int") for k in (2, 3))
    return hour(t, None) * 3600 + minutes * 60 + seconds


def parse_date(date: Column | str) -> Column:
    """A ``yyyy-M-d`` text naming a real date as a DATE, else null."""
    d = _c(date)
    return F.when(d.rlike(DATE_PATTERN), F.try_to_date(d, "yyyy-M-d"))


def _day_of_week(parsed: Column) -> Column:
    return F.coalesce(F.weekday(parsed), F.lit(0)).cast("int")


def _day_of_month(parsed: Column) -> Column:
    return F.coalesce(F.dayofmonth(parsed), F.lit(1)).cast("int")


def day_of_week(date: Column | str) -> Column:
    """Monday 0 to Sunday 6; 0 when the date does not parse."""
    return _day_of_week(parse_date(date))


def day_of_month(date: Column | str) -> Column:
    """Day of the month; 1 when the date does not parse."""
    return _day_of_month(parse_date(date))


def month(date: Column | str) -> Column:
    """The first seven characters of the date text, unchecked."""
    return F.substring(_c(date), 1, 7)


def balance_change(before: Column | str, after: Column | str) -> Column:
    """``before - after``: a debit is positive."""
    return _c(before) - _c(after)


def is_unusual_time(hour_col: Column, before_hour: int = UNUSUAL_BEFORE_HOUR) -> Column:
    """1 for hours before ``before_hour`` (night), else 0."""
    return F.when(hour_col < before_hour, 1).otherwise(0).cast("int")


def zero_balance_after(after: Column | str) -> Column:
    """1 when the account is drained (balance after exactly 0), else 0."""
    return F.when(_c(after) == 0, 1).otherwise(0).cast("int")


def amount_to_balance_ratio(amount: Column | str, before: Column | str) -> Column:
    """``amount / (before + 1)`` for a positive balance, else the amount itself."""
    a, b = _c(amount), _c(before)
    return F.when(b > 0, a / (b + F.lit(1.0))).otherwise(a)


def with_transaction_features(df: DataFrame, time_col: str = "transaction_time",
                              date_col: str = "transaction_date") -> DataFrame:
    """Add hour, calendar, balance and ratio features to transaction-shaped rows.

    The texts of time and date are parsed in a first step, once for all features.
    """
    parsed = df.withColumns({"hour": hour(time_col), "__date": parse_date(date_col)})
    return parsed.withColumns({
        "day_of_week": _day_of_week(F.col("__date")),
        "day_of_month": _day_of_month(F.col("__date")),
        "month": month(date_col),
        "balance_change": balance_change("balance_before", "balance_after"),
        "is_unusual_time": is_unusual_time(F.col("hour")),
        "zero_balance_after": zero_balance_after("balance_after"),
        "amount_to_balance_ratio": amount_to_balance_ratio("amount", "balance_before"),
    }).drop("__date")
