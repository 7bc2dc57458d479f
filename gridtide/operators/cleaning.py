"""Clean raw records: standardize column names, parse timestamps, fill missing measures and assign rejection reasons."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.labels import first_label, is_true
from gridtide.functions.measures import is_missing, total_columns, zero_if_missing
from gridtide.functions.parsing import parse_time
from gridtide.functions.times import calendar_columns
from gridtide.operators.frames import with_computed
from gridtide.schema import MEASURES, RAW_MEASURES, RECORD_FIELDS, TOTALS

NegativePolicy = Literal["reject", "clamp", "fail", "keep"]


def with_parsed_time(records: DataFrame) -> DataFrame:
    """Parse ``datetime`` into ``ts``, or null if the format does not match exactly. An existing ``ts`` is preserved."""
    return (
        records
        if "ts" in records.columns
        else with_computed(records, ts=parse_time(F.col("datetime")))
    )


def has_keys() -> Column:
    return F.col("cellid").isNotNull() & F.col("ts").isNotNull()


def has_negative() -> Column:
    return is_true(F.least(*RAW_MEASURES) < 0)


def is_clean(negatives: NegativePolicy = "reject") -> Column:
    """Return a non-null predicate for records that pass validation. Requires the parsed ``ts`` column."""
    if negatives == "reject":
        return has_keys() & ~has_negative()
    if negatives == "fail":
        error = F.raise_error(F.concat(F.lit("negative activity in "), "source_file"))
        return F.when(has_keys() & has_negative(), error).otherwise(has_keys())
    if negatives in ("clamp", "keep"):
        return has_keys()
    raise ValueError(f"unknown policy for negative measures: {negatives}")


def filled_measures(clamp: bool = False) -> dict[str, Column]:
    """Return the five measures by canonical name, replacing null, NaN and (if ``clamp``) negative values with 0."""
    filled = {
        name: zero_if_missing(raw)
        for name, raw in zip(MEASURES, RAW_MEASURES, strict=True)
    }
    return (
        {name: F.greatest(value, F.lit(0.0)) for name, value in filled.items()}
        if clamp
        else filled
    )


def null_counts() -> dict[str, Column]:
    """Return aggregate expressions that count each measure's null or NaN values before filling."""
    return {
        f"{name}_nulls": F.count_if(is_missing(raw))
        for name, raw in zip(MEASURES, RAW_MEASURES, strict=True)
    }


def clean_records(
    records: DataFrame, negatives: NegativePolicy = "reject"
) -> DataFrame:
    """Return records with a cell id and a valid timestamp, adding totals and calendar columns. Does not deduplicate.

    ``negatives`` sets the policy for negative measures: ``reject`` the row, ``clamp`` the value to 0, ``fail`` the
    job, or ``keep`` the value.
    """
    calendar = calendar_columns("activity_date", "hour_of_day", "day_of_week")
    return (
        with_parsed_time(records)
        .filter(is_clean(negatives))
        .withColumnsRenamed({"cellid": "grid_id", "countrycode": "country_code"})
        .withColumns(filled_measures(clamp=negatives == "clamp"))
        .withColumns(total_columns() | calendar)
        .select(
            "ts",
            "grid_id",
            "country_code",
            *MEASURES,
            *TOTALS,
            *calendar,
            "source_file",
        )
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that ``clean_records`` drops by default, unchanged, with the first applicable ``reason``."""
    rejection_rules = {
        "missing_grid": F.col("cellid").isNull(),
        "bad_timestamp": F.col("ts").isNull(),
        "negative_value": has_negative(),
    }
    rejected = with_parsed_time(records).filter(~is_clean())
    return rejected.select(
        *RECORD_FIELDS, "source_file", first_label(rejection_rules).alias("reason")
    )
