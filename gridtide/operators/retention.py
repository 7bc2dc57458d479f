"""Retention policies (keep, archive or delete) for each storage zone. Raw files and logs are always kept."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.times import time_literal
from gridtide.operators.gate import VALID
from gridtide.operators.health import FAILED, SUCCESS, deduplicate_attempts
from gridtide.schema import DELIVERY_KEY

KEEP = "keep"
ARCHIVE = "archive"
DELETE = "delete"
ARCHIVE_AFTER_DAYS = 90


def _retention_columns(
    zone: Column, name_col: str, run_id: Column, stored_at_col: str, action: Column
) -> list[Column]:
    exprs = {
        "zone": zone,
        "name": F.col(name_col),
        "run_id": run_id.cast("bigint"),
        "stored_at": F.col(stored_at_col),
    }
    return [
        *(expr.alias(column) for column, expr in exprs.items()),
        F.coalesce(action, F.lit(KEEP)).alias("action"),
    ]


def decide_file_retention(
    log: DataFrame, now: datetime | None, archive_after_days: int = ARCHIVE_AFTER_DAYS
) -> DataFrame:
    """Keep accepted files, and mark rejected files older than ``archive_after_days`` for archiving."""
    is_rejected = F.col("status") != VALID
    is_expired = F.col("processed_at") < time_literal(
        now and now - timedelta(days=archive_after_days)
    )
    zone = F.when(is_rejected, "rejected").otherwise("raw")
    action = F.when(is_rejected & is_expired, ARCHIVE)
    return deduplicate_attempts(log).select(
        _retention_columns(zone, "filename", F.col("run_id"), "processed_at", action)
    )


def decide_run_retention(runs_df: DataFrame) -> DataFrame:
    """Keep all run logs and each area's latest successful output, and mark other outputs for deletion."""
    state = F.col("process_state")
    run = F.struct("run_ts", "run_id")
    latest_success = F.max(F.when(state == SUCCESS, run)).over(
        Window.partitionBy("area")
    )
    outputs_df = runs_df.filter(state.isin(SUCCESS, FAILED)).select(
        _retention_columns(
            F.lit("analytics"),
            "area",
            F.col("run_id"),
            "run_ts",
            F.when(~run.eqNullSafe(latest_success), DELETE),
        )
    )
    return runs_df.select(
        _retention_columns(
            F.lit("logs"), "area", F.col("run_id"), "run_ts", F.lit(KEEP)
        )
    ).unionByName(outputs_df)


def decide_landing_retention(deliveries_df: DataFrame, is_routed: Column) -> DataFrame:
    """Mark routed deliveries for deletion, regardless of their validation result."""
    deduplicated_df = deliveries_df.groupBy(*DELIVERY_KEY).agg(
        F.bool_and(is_routed).alias("is_routed")
    )
    action = F.when(F.col("is_routed"), DELETE)
    return deduplicated_df.select(
        _retention_columns(
            F.lit("landing"), "file_name", F.lit(None), "arrived_at", action
        )
    )
