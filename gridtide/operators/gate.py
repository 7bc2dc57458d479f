"""Line-level data quality checks for delivered files.

Files are never collected onto a single node: errors are detected per line and aggregated per delivery.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.labels import first_label, map_codes
from gridtide.functions.parsing import (
    field_at,
    is_full_match,
    parse_decimal,
    parse_time,
    split_fields,
    parse_record,
)
from gridtide.functions.times import calendar_columns
from gridtide.operators.cleaning import with_parsed_time
from gridtide.schema import (
    DAILY_FILE_HEADER,
    DAILY_FILE_PREFIX,
    DAILY_FILE_SUFFIX,
    DELIVERY_KEY,
    RAW_MEASURES,
    RECORD_FIELDS,
)
from gridtide.sinks.scratch import materialize

VALID = "VALID"
REJECTED = "REJECTED"
DUPLICATE = "DUPLICATE"

_DELIVERY_NAME = rf"{DAILY_FILE_PREFIX}[a-z]+-\d{{4}}-\d\d-\d\d\.csv"
_ERROR_MESSAGES = {
    "schema": f"Schema mismatch: the header must be {DAILY_FILE_HEADER}",
    "no_rows": "The file has zero data rows",
    "ragged": "Lines with too many fields",
    "timestamp": "Malformed timestamps",
    "cellid": "Missing CellID",
    **{f"non_numeric:{name}": f"Non-numeric values in {name}" for name in RAW_MEASURES},
    **{
        f"negative:{name}": f"Negative activity values in {name}"
        for name in RAW_MEASURES
    },
}


def with_text_fields(lines: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Split each line once and map its fields to named string columns by position."""
    split_df = lines.withColumn("fields", split_fields(F.col(text_col)))
    return split_df.withColumns(
        {
            name: field_at(F.col("fields"), index)
            for index, name in enumerate(RECORD_FIELDS)
        }
    )


def _has_text() -> Column:
    return F.col("line_text") != ""


def _line_error_conditions() -> dict[str, Column]:
    """Return the error conditions for a data line, keyed by error code in reporting priority order."""
    conditions = {
        "ragged": F.array_size("fields") > len(RECORD_FIELDS),
        "timestamp": parse_time(F.col("datetime")).isNull(),
        "cellid": F.col("cellid").isNull(),
    }
    for name in RAW_MEASURES:
        parsed_value = parse_decimal(F.col(name))
        conditions[f"non_numeric:{name}"] = (
            F.col(name).isNotNull() & parsed_value.isNull()
        )
        conditions[f"negative:{name}"] = F.col(name).startswith("-") & (
            parsed_value < 0
        )
    return conditions


def has_valid_delivery_name() -> Column:
    """Check whether the file name matches the delivery pattern. The quality gate ignores all other files."""
    return is_full_match(F.col("file_name"), _DELIVERY_NAME)


def pending_deliveries(rows: DataFrame, log: DataFrame | None) -> DataFrame:
    """Return the rows of deliveries that have a valid file name and are not yet in the raw zone's log."""
    candidates = rows.filter(has_valid_delivery_name())
    if log is None:
        return candidates
    return candidates.join(
        log.withColumnRenamed("filename", "file_name"), list(DELIVERY_KEY), "left_anti"
    )


def inspect_deliveries(lines: DataFrame) -> DataFrame:
    """Return one row per delivery with its line counts and first error code (``fault``, null if none).

    Runs in a single pass. The header is only identified after aggregation, so all lines are counted as
    data and a valid header's contribution is then subtracted from each count.
    """
    line_conditions = _line_error_conditions()
    delivery_stats = (
        with_text_fields(lines)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.min(F.when(_has_text(), F.col("line_no"))).alias("first_line"),
            F.min(
                F.when(F.col("line_text") == DAILY_FILE_HEADER, F.col("line_no"))
            ).alias("header_line"),
            (F.count_if(_has_text()) - 1).alias("data_lines"),
            sum(
                F.count_if(_has_text() & F.col(name).isNull()) for name in RAW_MEASURES
            ).alias("empty_measures"),
            *(
                F.count_if(_has_text() & condition).alias(error)
                for error, condition in line_conditions.items()
            ),
        )
    )
    header_errors = {"timestamp", *(f"non_numeric:{name}" for name in RAW_MEASURES)}
    error_counts = {
        error: F.col(error) - int(error in header_errors) for error in line_conditions
    }
    rejection_conditions = {
        "schema": F.col("header_line").isNull()
        | (F.col("header_line") != F.col("first_line")),
        "no_rows": F.col("data_lines") == 0,
        **{error: count > 0 for error, count in error_counts.items()},
    }
    error = F.col("fault")
    error_row_count = F.coalesce(
        *(F.when(error == name, count) for name, count in error_counts.items()),
        F.lit(0),
    )
    return delivery_stats.withColumn("fault", first_label(rejection_conditions)).select(
        *DELIVERY_KEY,
        "fault",
        error_row_count.alias("fault_rows"),
        F.when(error.isin("schema", "ragged"), 0)
        .otherwise(F.col("data_lines"))
        .alias("row_count"),
        "empty_measures",
    )


def classify_deliveries(inspected: DataFrame, accepted_names: DataFrame) -> DataFrame:
    """Add a ``status`` and a readable ``reason``. Only the first error-free delivery per file name is VALID."""
    passed_checks = F.col("fault").isNull()
    first_valid_arrival = F.min(F.when(passed_checks, F.col("arrived_at"))).over(
        Window.partitionBy("file_name")
    )
    accepted = (
        accepted_names.select("file_name")
        .distinct()
        .withColumn("accepted_before", F.lit(True))
    )
    is_duplicate = F.col("accepted_before") | (
        F.col("arrived_at") > first_valid_arrival
    )
    error_message = F.concat_ws(
        ": ",
        map_codes(F.col("fault"), _ERROR_MESSAGES),
        F.nullif(F.col("fault_rows"), F.lit(0)).cast("string"),
    )
    status_message = map_codes(
        F.col("status"),
        {VALID: "All checks passed", DUPLICATE: "The name was accepted before"},
    )
    return (
        inspected.join(accepted, "file_name", "left")
        .withColumn(
            "status",
            first_label({REJECTED: ~passed_checks, DUPLICATE: is_duplicate}, VALID),
        )
        .withColumn("reason", F.coalesce(status_message, error_message))
        .drop("accepted_before")
    )


def is_daily_file() -> Column:
    return F.col("file_name").startswith(DAILY_FILE_PREFIX) & F.col(
        "file_name"
    ).endswith(DAILY_FILE_SUFFIX)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse unvalidated daily files into typed records. A file's first non-empty line is always taken as its header."""
    non_empty_lines = lines.filter(is_daily_file() & _has_text())
    headers = materialize(
        non_empty_lines.groupBy(*DELIVERY_KEY).agg(F.min("line_no").alias("line_no"))
    )
    data_lines = non_empty_lines.join(headers, [*DELIVERY_KEY, "line_no"], "left_anti")
    records = with_text_fields(data_lines).select(
        F.col("file_name").alias("source_file"),
        *parse_record([F.col(name) for name in RECORD_FIELDS]),
    )
    return with_parsed_time(records).withColumns(calendar_columns("hour_of_day"))
