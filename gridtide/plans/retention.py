"""Retention jobs that evaluate policies and archive files.

They never delete data; removable paths are listed for the storage system's own tools to clean up.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide import filesystem
from gridtide.files import copy_files, list_files
from gridtide.functions.times import utc_now
from gridtide.operators.gate import VALID, has_valid_delivery_name
from gridtide.operators.retention import (
    ARCHIVE,
    ARCHIVE_AFTER_DAYS,
    decide_file_retention,
    decide_landing_retention,
    decide_run_retention,
)
from gridtide.plans.ingestion import INGESTION_LOG
from gridtide.schema import DELIVERY_KEY
from gridtide.sinks.releases import JobResult, OutputFolder, Release
from gridtide.sinks.scratch import materialize
from gridtide.sources.landing import list_deliveries
from gridtide.sources.tables import Source, read_table

DECISIONS = "decisions"
REMOVABLE = "removable_paths"


def _write_audit(release: Release, decisions: DataFrame) -> DataFrame:
    written_df = release.write_table(DECISIONS, decisions)
    release.report(actions=dict(written_df.groupBy("action").count().collect()))
    return written_df


def plan_retention(
    spark: SparkSession,
    log: Source,
    runs: Source,
    deliveries: Source,
    output: str,
    now: datetime | None = None,
    archive_after_days: int = ARCHIVE_AFTER_DAYS,
) -> JobResult:
    """Publish a dry-run audit table of the retention actions due after validation, based on inventory tables."""
    decisions = (
        decide_file_retention(
            read_table(spark, log), now or utc_now(), archive_after_days
        )
        .unionByName(decide_run_retention(read_table(spark, runs)))
        .unionByName(
            decide_landing_retention(
                read_table(spark, deliveries), has_valid_delivery_name()
            )
        )
    )
    with OutputFolder(spark, output).release() as release:
        written_df = _write_audit(release, decisions)
    return release.result(written_df)


def apply_retention(
    spark: SparkSession,
    landing: str,
    workspace: str,
    archive: str,
    now: datetime | None = None,
    archive_after_days: int = ARCHIVE_AFTER_DAYS,
) -> JobResult:
    """Archive old rejected files from a daily run's workspace and return the paths that are safe to delete.

    Files are archived unchanged, and those already in the archive are skipped. The returned paths cover archived
    quarantine files, landing files whose routed copy exists with the same size, and superseded releases.
    They are published alongside the decisions in the workspace's ``retention`` folder.
    """
    raw_zone = OutputFolder(spark, f"{workspace}/raw_zone")
    log = raw_zone.read(INGESTION_LOG)
    routed_files = materialize(
        log.join(list_files(spark, raw_zone.root, recursive=True), "path")
    )
    routed_keys = routed_files.select(
        *DELIVERY_KEY, "bytes", F.lit(True).alias("is_routed")
    )
    landing_files = materialize(
        list_deliveries(spark, landing).join(
            routed_keys, [*DELIVERY_KEY, "bytes"], "left"
        )
    )
    decisions = decide_file_retention(log, now or utc_now(), archive_after_days)
    outputs = (
        OutputFolder(spark, f"{workspace}/{job}") for job in ("activity", "warehouse")
    )
    superseded_paths = spark.createDataFrame(
        [(path,) for output in outputs for path in output.superseded()], "path string"
    )
    with OutputFolder(spark, f"{workspace}/retention").release() as release:
        audit_df = _write_audit(
            release,
            decisions.unionByName(
                decide_landing_retention(landing_files, F.col("is_routed"))
            ),
        )
        archive_decisions = audit_df.filter(F.col("action") == ARCHIVE)
        join_condition = (
            routed_files["filename"] == archive_decisions["name"]
        ) & routed_files["run_id"].eqNullSafe(archive_decisions["run_id"])
        expired_paths = (
            routed_files.filter(F.col("status") != VALID)
            .join(archive_decisions, join_condition, "left_semi")
            .select("path")
        )
        target_path = F.concat_ws(
            "/",
            F.lit(filesystem.qualify_path(spark, str(archive))),
            F.substring_index("path", "/", -2),
        )
        release.report(
            archived=copy_files(
                expired_paths.select(
                    F.array("path").alias("sources"), target_path.alias("target")
                )
            )
        )
        removable_paths = release.write_table(
            REMOVABLE,
            expired_paths.union(landing_files.filter("is_routed").select("path")).union(
                superseded_paths
            ),
        )
    return release.result(removable_paths)
