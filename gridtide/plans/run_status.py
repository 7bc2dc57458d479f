"""Publish and read pipeline run health records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide import filesystem
from gridtide.functions.parsing import parse_iso_time
from gridtide.functions.times import hours_between, time_literal, utc_now
from gridtide.operators.frames import single_row
from gridtide.operators.health import TASKS, run_statuses
from gridtide.operators.ranking import top_n_per_group
from gridtide.schema import to_ddl
from gridtide.sinks.releases import JobResult, OutputFolder
from gridtide.sources.maps import read_cells
from gridtide.sources.tables import Source, read_table

LATEST_RECORDS = "latest_json"

# Schema of a daily run's status record.
STATUS_FIELDS = {
    "run_id": "bigint",
    "run_ts": "timestamp_ntz",
    "task_states": f"struct<{to_ddl(dict.fromkeys(TASKS, 'string'))}>",
    "files_valid": "bigint",
    "rows_in": "bigint",
    "rows_rejected": "bigint",
    "nulls_handled": "bigint",
    "rows_published": "bigint",
    "total_activity": "double",
    "as_of": "timestamp_ntz",
    "healthy": "boolean",
    "reasons": "array<string>",
    "error": "string",
}


def publish_run_statuses(
    spark: SparkSession, runs: Source, log: Source, output: str
) -> JobResult:
    """Publish every run's health record as JSON, plus the latest record for each area, partitioned by area."""
    records = run_statuses(read_table(spark, runs), read_table(spark, log)).select(
        "run_id",
        "area",
        "run_ts",
        "rows_in",
        "rows_rejected",
        "nulls_handled",
        "rows_published",
        "healthy",
        "reasons",
        "task_states",
        "as_of",
    )
    with OutputFolder(spark, output).release() as release:
        written_df = release.write_table("run_status", records)
        release.write_json("run_status_json", written_df)
        latest_df = top_n_per_group(
            written_df, ["area"], 1, F.desc("run_ts"), F.desc("run_id")
        )
        release.write_json(LATEST_RECORDS, latest_df.drop("rank"), "area")
    return release.result(written_df)


def view_statuses(
    spark: SparkSession, folder: str, cell_map: Source, now: datetime | None = None
) -> DataFrame:
    """Return each area's latest stored health record with its data's ``freshness_hours``; health is not re-evaluated.

    A mapped area with no record gets an unhealthy row with the reason ``no_record``.
    """
    metric_columns = ("rows_in", "rows_rejected", "nulls_handled", "rows_published")
    schema = to_ddl(STATUS_FIELDS | {"as_of": "string", "area": "string"})
    records = spark.read.schema(schema).json(
        OutputFolder(spark, folder).snapshot().locations(LATEST_RECORDS)
    )
    return records.join(
        read_cells(spark, cell_map).select("area").distinct(), "area", "full"
    ).select(
        "area",
        F.coalesce("healthy", F.lit(False)).alias("healthy"),
        F.coalesce("reasons", F.lit(["no_record"])).alias("reasons"),
        "run_id",
        "run_ts",
        *(F.col("task_states")[task].alias(f"{task}_state") for task in TASKS),
        *metric_columns,
        "as_of",
        hours_between(
            parse_iso_time(F.col("as_of")), time_literal(now or utc_now())
        ).alias("freshness_hours"),
    )


def write_status(status: DataFrame, folder: str, name: str) -> None:
    """Write a single-row status to ``runs/<name>.json`` as a permanent record, and overwrite ``latest.json``."""
    json_column = F.to_json(F.struct(*STATUS_FIELDS), {"ignoreNullFields": "false"})
    status_json = status.select(json_column).first()[0]
    filesystem.create_file(
        status.sparkSession, f"{folder}/runs/{name}.json", status_json
    )
    filesystem.write_file_atomically(
        status.sparkSession, f"{folder}/latest.json", status_json
    )


def read_status(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Return the latest status with its data's ``freshness_hours``, or an unhealthy row if no status exists yet."""
    path = f"{folder}/latest.json"
    if filesystem.exists(spark, path):
        status = spark.read.schema(to_ddl(STATUS_FIELDS)).json(path)
    else:
        defaults = {
            "healthy": False,
            "reasons": ["no run has left a status record yet"],
        }
        status = single_row(
            spark,
            **{
                name: F.lit(defaults.get(name)).cast(dtype)
                for name, dtype in STATUS_FIELDS.items()
            },
        )
    return status.withColumn(
        "freshness_hours", hours_between(F.col("as_of"), time_literal(now or utc_now()))
    )
