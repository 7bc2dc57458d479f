"""Arithmetic on activity measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_columns() -> dict[str, Column]:
    """Return the SMS, call and overall activity totals derived from the five measures."""
    sms = F.col("sms_in") + F.col("sms_out")
    calls = F.col("call_in") + F.col("call_out")
    return {
        "total_sms": sms,
        "total_calls": calls,
        "total_activity": sms + calls + F.col("internet_activity"),
    }


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if the divisor is zero or either operand is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def is_missing(col_name: str) -> Column:
    """Check for null or NaN, since feeds use both to represent missing values."""
    return F.col(col_name).isNull() | F.isnan(col_name)


def zero_if_missing(col_name: str) -> Column:
    return F.coalesce(F.nanvl(F.col(col_name), F.lit(0.0)), F.lit(0.0))


def is_finite(col_name: str) -> Column:
    """Check whether a value is finite. Null, NaN and infinity yield false, never null."""
    return F.coalesce(
        F.abs(F.col(col_name).cast("double")) < float("inf"), F.lit(False)
    )


def format_rounded_integer(value: Column) -> Column:
    """Round to the nearest integer (half to even) and format it as a string."""
    rounded = F.rint(value)
    return F.when(
        F.abs(rounded) < 2.0**63, rounded.cast("bigint").cast("string")
    ).otherwise(F.format_string("%.0f", rounded))
