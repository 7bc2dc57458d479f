"""Column names and schemas shared by all jobs."""

RAW_MEASURES = ("smsin", "smsout", "callin", "callout", "internet")
MEASURES = ("sms_in", "sms_out", "call_in", "call_out", "internet_activity")
TOTALS = ("total_sms", "total_calls", "total_activity")
FEATURES = (
    "avg_activity",
    "activity_growth",
    "active_hours",
    "peak_ratio",
    "variability",
    "internet_share",
)

# Primary key of the hourly table: one row per cell and timestamp.
HOURLY_KEY = ("grid_id", "ts")

# Partition column for large tables, and the column metadata key that holds the latest partition date.
DATE_COLUMN = "activity_date"
LAST_DATE = "last_stored_date"

# Composite key of a delivery, since the same file name can arrive more than once.
DELIVERY_KEY = ("file_name", "arrived_at")

# Naming pattern, header and field types of the daily files sent by each area.
DAILY_FILE_PREFIX = "sms-call-internet-"
DAILY_FILE_SUFFIX = ".csv"
DAILY_FILE_GLOB = f"{DAILY_FILE_PREFIX}*{DAILY_FILE_SUFFIX}"
DAILY_FILE_HEADER = "datetime,CellID,countrycode,smsin,smsout,callin,callout,internet"
RECORD_FIELDS = {
    "datetime": "string",
    "cellid": "bigint",
    "countrycode": "int",
    **dict.fromkeys(RAW_MEASURES, "double"),
}


def to_ddl(fields: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


_HOURLY_SCHEMA = to_ddl(
    {"grid_id": "bigint", "ts": "timestamp_ntz", **dict.fromkeys(MEASURES, "double")}
)
_FEATURE_SCHEMA = to_ddl(dict.fromkeys(FEATURES, "double") | {"active_hours": "int"})

TABLE_SCHEMAS = {
    "raw_activity": to_ddl({**RECORD_FIELDS, "source_file": "string"}),
    "hourly_history": _HOURLY_SCHEMA,
    "hourly_backfill": _HOURLY_SCHEMA,
    "stored_features": f"grid_id bigint, feature_timestamp timestamp_ntz, {_FEATURE_SCHEMA}, data_quality_status string",
    "grid_cells": "cell_id bigint, area string, feature_id bigint, coordinates array<array<array<double>>>",
    "grid_uploads": "upload_id bigint, area string, uploaded_at timestamp_ntz, body string",
    "grid_lookups": "lookup_id bigint, grid_id bigint, as_of timestamp_ntz, on_date date, at_hour int",
    "landing_lines": "file_name string, arrived_at timestamp_ntz, line_no bigint, line_text string",
    "ingestion_log": (
        "filename string, status string, row_count bigint, reason string, "
        "processed_at timestamp_ntz, run_id bigint"
    ),
    "job_runs": (
        "run_id bigint, area string, run_ts timestamp_ntz, ingest_state string, validate_state string, "
        "process_state string, load_state string, nulls_handled bigint, rows_published bigint, as_of string"
    ),
    "live_events": (
        "event_id bigint, event_ts timestamp_ntz, received_at timestamp_ntz, cell_id bigint, "
        "country_code int, kind string, amount double"
    ),
    "risk_models": (
        "model_version string, trained_at timestamp_ntz, intercept double, "
        + to_ddl({f"w_{feature}": "double" for feature in FEATURES})
    ),
}
