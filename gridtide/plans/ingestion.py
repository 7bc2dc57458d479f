"""Ingest files from the landing folder into the raw zone."""

import os
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide import filesystem
from gridtide.errors import MissingInputError
from gridtide.files import copy_files, write_lines
from gridtide.functions.times import epoch_micros, time_literal, utc_now
from gridtide.operators.gate import (
    VALID,
    inspect_deliveries,
    is_daily_file,
    classify_deliveries,
    parse_lines,
    pending_deliveries,
)
from gridtide.schema import DAILY_FILE_GLOB, DELIVERY_KEY
from gridtide.sinks.releases import JobResult, OutputFolder, Release
from gridtide.sources.daily_files import (
    ACCEPTED_ROUTE,
    list_daily_file_names,
    read_records,
)
from gridtide.sources.landing import read_landing
from gridtide.sources.tables import Source, find_table, read_table

INGESTION_LOG = "ingestion_log"
QUARANTINE_ROUTE = "quarantine"


def _destination_path(release: Release) -> Column:
    """Build a delivery's destination path, preserving its file name.

    Quarantined files go in one folder per arrival time to avoid name collisions.
    """
    arrival_folder = F.translate(F.col("arrived_at").cast("string"), " -:", "T")
    route = F.when(F.col("status") == VALID, ACCEPTED_ROUTE).otherwise(
        F.concat_ws("/", F.lit(QUARANTINE_ROUTE), arrival_folder)
    )
    return F.concat_ws(
        "/",
        F.lit(filesystem.qualify_path(release.spark, release.path)),
        route,
        "file_name",
    )


def _route_files(landing: Source, lines: DataFrame, entries: DataFrame) -> None:
    """Copy deliveries byte for byte if ``landing`` is a folder, or write them out as files if it is a table."""
    spark = entries.sparkSession
    targets = entries.select(
        F.col("filename").alias("file_name"),
        "arrived_at",
        F.col("path").alias("target"),
    )
    if find_table(spark, landing) is not None:
        write_lines(lines.join(targets, list(DELIVERY_KEY)))
        return
    source_path = F.concat_ws(
        "/", F.lit(filesystem.qualify_path(spark, os.fspath(landing))), "file_name"
    )
    validated_mtime_ms = F.call_function("div", epoch_micros("arrived_at"), F.lit(1000))
    copy_files(
        targets.select(
            "target",
            F.array(source_path).alias("sources"),
            validated_mtime_ms.alias("millis"),
        )
    )


def _valid_file_names(log: DataFrame) -> DataFrame:
    return log.filter(F.col("status") == VALID).select(
        F.col("filename").alias("file_name")
    )


def read_pending(spark: SparkSession, landing: Source, zone: str) -> DataFrame:
    """Read the lines of deliveries that have not been routed to this raw zone yet."""
    log = OutputFolder(spark, zone).find(INGESTION_LOG)
    return read_landing(spark, landing, choose=partial(pending_deliveries, log=log))


def route_deliveries(
    spark: SparkSession,
    landing: Source,
    zone: str,
    run_id: int | None = None,
    earlier_log: Source | None = None,
    earlier_records: Source | None = None,
) -> JobResult:
    """Validate each new delivery, copy it unchanged to the raw zone or to quarantine, and log the outcome.

    Files and log entries are published atomically and logged deliveries are skipped, so restarts are
    idempotent. The landing folder is never modified. File names that are VALID in ``earlier_log`` or
    appear in ``earlier_records`` are treated as already accepted. Return the new log entries.
    """
    raw_zone = OutputFolder(spark, zone)
    lines = read_pending(spark, landing, zone)
    accepted_name_dfs = [lines.select("file_name").limit(0)]
    if (log := raw_zone.find(INGESTION_LOG)) is not None:
        accepted_name_dfs.append(_valid_file_names(log))
    if (
        directly_added_names := list_daily_file_names(spark, raw_zone.path)
    ) is not None:
        accepted_name_dfs.append(directly_added_names)
    if earlier_log is not None:
        accepted_name_dfs.append(_valid_file_names(read_table(spark, earlier_log)))
    if earlier_records is not None:
        accepted_name_dfs.append(
            read_records(spark, earlier_records).select("source_file").distinct()
        )

    entries = classify_deliveries(
        inspect_deliveries(lines), reduce(DataFrame.union, accepted_name_dfs)
    ).withColumns(
        {
            "processed_at": time_literal(utc_now()),
            "run_id": F.lit(run_id).cast("bigint"),
        }
    )
    with raw_zone.release(addition=True) as release:
        entries_with_paths = entries.withColumn("path", _destination_path(release))
        written_df = release.write_table(
            INGESTION_LOG, entries_with_paths.withColumnRenamed("file_name", "filename")
        )
        _route_files(landing, lines, written_df)
        release.report(deliveries=dict(written_df.groupBy("status").count().collect()))
        if VALID in release.figures["deliveries"]:
            release.new_folder(ACCEPTED_ROUTE)
    return release.result(written_df)


def read_unchecked_records(spark: SparkSession, landing: Source) -> DataFrame:
    """Parse unvalidated daily files into typed records; fail only if no file name matches the daily file pattern."""
    lines = read_landing(spark, landing)
    if lines.filter(is_daily_file()).isEmpty():
        raise MissingInputError(f"no file named {DAILY_FILE_GLOB} has landed")
    return parse_lines(lines)
