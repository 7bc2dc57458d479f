"""Atomic publishing of job outputs as versioned releases.

Each job run writes to a new numbered folder, then commits by writing a manifest that lists the active folders::

    output/_releases/release=000000002/dim_time/...
    output/_releases/release=000000002/table=facts/activity_date=2024-03-05/...
    output/_releases/000000002.json

A failed or cancelled run writes no manifest, so readers still see the previous release. No files are overwritten
or deleted. The underscore prefix hides the folder from plain Parquet readers, which would mix old and new rows.
"""

import json
import logging
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtide import filesystem
from gridtide.errors import GridtideError, MissingInputError
from gridtide.functions.times import date_of
from gridtide.schema import DATE_COLUMN, LAST_DATE
from gridtide.session import unsorted_writes
from gridtide.sinks.scratch import write_and_reload

logger = logging.getLogger(__name__)

# Default table, used when the output folder itself is read as a table.
MAIN_TABLE = "rows"
CSV_OPTIONS = {"header": True, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def _parse_release_number(folder: str) -> int:
    return int(folder.rpartition("release=")[2].partition("/")[0])


def _parse_partition_dates(folders: list[str]) -> list[date]:
    partition_values = {folder.rpartition(f"/{DATE_COLUMN}=")[2] for folder in folders}
    return sorted(
        date.fromisoformat(value) for value in partition_values if value[0].isdigit()
    )


def repartition_by_date(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add the date column and rebalance on it into evenly sized partitions. Columns derived later avoid the shuffle."""
    return df.withColumn(DATE_COLUMN, date_of(time_col)).hint("rebalance", DATE_COLUMN)


@dataclass(frozen=True)
class JobResult:
    """The result of a job: its main table, reported metrics and output path."""

    table: DataFrame
    report: dict[str, Any]
    path: str | None = None


@dataclass
class Snapshot:
    """The outputs as of one release: their folders relative to ``root``, and the job-defined ``progress`` state."""

    spark: SparkSession
    root: str
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    def locations(self, name: str, after: int = 0) -> list[str]:
        """Return the paths of output ``name``, optionally limited to releases newer than ``after``."""
        return [
            f"{self.root}/{folder}"
            for folder in self.folders.get(name, ())
            if _parse_release_number(folder) > after
        ]

    def dates(self, name: str, after: int = 0) -> list[date]:
        """Return the partition dates of a date-partitioned table, from releases newer than ``after``."""
        return _parse_partition_dates(
            [
                folder
                for folder in self.folders.get(name, ())
                if _parse_release_number(folder) > after
            ]
        )

    def find(self, name: str, after: int = 0) -> DataFrame | None:
        """Read a Parquet table's rows from releases newer than ``after``, or return None if it does not exist."""
        if name not in self.schemas:
            return (
                self.spark.read.parquet(*self.locations(name, after))
                if name in self.folders
                else None
            )
        schema = StructType.fromJson(self.schemas[name])
        locations = self.locations(name, after)
        reader = self.spark.read.schema(schema)
        if not any(f"/{DATE_COLUMN}=" in folder for folder in self.folders[name]):
            return reader.parquet(*locations)
        df = (
            reader.option("basePath", self.root)
            .parquet(*locations)
            .select(*schema.names)
        )
        dates = self.dates(name, after)
        return (
            df.withMetadata(DATE_COLUMN, {LAST_DATE: str(dates[-1])}) if dates else df
        )

    def read(self, name: str, after: int = 0) -> DataFrame:
        df = self.find(name, after)
        if df is None:
            raise MissingInputError(
                f"no table {name} has been published in {posixpath.dirname(self.root)}"
            )
        return df


@dataclass
class Release(Snapshot):
    """The uncommitted outputs of one run. DataFrames returned by write methods are read back from the new files."""

    figures: dict[str, Any] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root}/release={self.number:09d}"

    def new_folder(self, name: str, replace: bool = False) -> str:
        """Register and return a new path for output ``name``, appending to or replacing its existing folders."""
        path = f"{self.path}/{name}"
        self.folders[name] = [
            *(() if replace else self.folders.get(name, ())),
            posixpath.relpath(path, self.root),
        ]
        return path

    def write_table(self, name: str, df: DataFrame, replace: bool = False) -> DataFrame:
        """Append to a Parquet table, or replace it if ``replace`` is set."""
        self.schemas[name] = df.schema.jsonValue()
        return write_and_reload(df, self.new_folder(name, replace))

    def write_dated(
        self,
        name: str,
        df: DataFrame,
        time_col: str = "ts",
        replace: bool = False,
        regroup: bool = True,
    ) -> DataFrame:
        """Append to a table partitioned by the date of ``time_col``, or replace only the partitions present in ``df``.

        Rows are rebalanced by date to produce evenly sized files and avoid every task writing to every partition.
        Disable ``regroup`` to skip that shuffle when each task already holds few dates, as with daily files.
        """
        dated_df = df.withColumn(DATE_COLUMN, date_of(time_col))
        path = f"{self.path}/table={name}"
        output_df = repartition_by_date(df, time_col) if regroup else dated_df
        with unsorted_writes(self.spark):
            output_df.write.mode("append").partitionBy(DATE_COLUMN).parquet(path)
        new_partitions = {
            posixpath.basename(folder)
            for folder in filesystem.matching_paths(self.spark, f"{path}/*=*")
        }
        retained = [
            folder
            for folder in self.folders.get(name, ())
            if not (replace and posixpath.basename(folder) in new_partitions)
        ]
        self.folders[name] = sorted(
            {
                *retained,
                *(
                    f"{posixpath.relpath(path, self.root)}/{partition}"
                    for partition in new_partitions
                ),
            }
        )
        self.schemas[name] = dated_df.schema.jsonValue()
        return self.read(name, after=self.number - 1).select(*df.columns)

    def written_dates(self, name: str) -> list[date]:
        return self.dates(name, after=self.number - 1)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Export CSV with a header in every part file."""
        path = self.new_folder(name, replace=True)
        df.write.options(**CSV_OPTIONS).csv(path)
        return self.spark.read.options(**CSV_OPTIONS).csv(path, df.schema)

    def write_json(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Export JSON Lines with explicit nulls and microsecond-precision timestamps."""
        writer = df.write.partitionBy(*partition_by).option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
        writer.json(self.new_folder(name, replace=True), ignoreNullFields=False)

    def report(self, **metrics: Any) -> None:
        """Log figures and keep them for the release's ``_report.json``."""
        logger.info("%s: %s", self.path, metrics)
        self.figures.update(metrics)

    def result(self, df: DataFrame) -> JobResult:
        return JobResult(df, self.figures, self.path)


class OutputFolder:
    """The versioned releases of one job. Concurrent writers to the same folder are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.root = f"{self.path}/_releases"

    def snapshot(self) -> Snapshot:
        """Return the latest published release. Tables read from the same snapshot are mutually consistent."""
        manifest_path = filesystem.last_match(self.spark, f"{self.root}/[0-9]*.json")
        return Snapshot(
            self.spark,
            self.root,
            **(
                filesystem.read_json(self.spark, manifest_path) if manifest_path else {}
            ),
        )

    def current(self) -> list[str]:
        """Return the release folders referenced by the latest manifest."""
        folders = (
            folder
            for output_folders in self.snapshot().folders.values()
            for folder in output_folders
        )
        return sorted({f"{self.root}/{folder.partition('/')[0]}" for folder in folders})

    def superseded(self) -> list[str]:
        """Return the folders of replaced or failed releases, oldest first. Jobs no longer read them."""
        latest = self.snapshot().number
        active_releases = set(map(_parse_release_number, self.current()))
        release_paths = filesystem.matching_paths(self.spark, f"{self.root}/release=*")
        return [
            path
            for path in release_paths
            if _parse_release_number(path) < latest
            and _parse_release_number(path) not in active_releases
        ]

    def find(self, name: str) -> DataFrame | None:
        """Read Parquet table ``name`` from the latest snapshot, or return None if it is not published."""
        return self.snapshot().find(name)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def release(self, addition: bool = False) -> Iterator[Release]:
        """Open a new release and publish it if the block exits without an exception.

        A full release replaces all earlier outputs; an incremental one (``addition``) inherits current outputs and progress.
        """
        base_snapshot = self.snapshot()
        latest_path = filesystem.last_match(self.spark, f"{self.root}/release=*")
        inherited = (
            (base_snapshot.folders, base_snapshot.schemas, base_snapshot.progress)
            if addition
            else ()
        )
        release = Release(
            self.spark,
            self.root,
            _parse_release_number(latest_path) + 1 if latest_path else 1,
            *inherited,
        )
        filesystem.create_file(self.spark, f"{release.path}/_begun")
        yield release
        if self.snapshot().number != base_snapshot.number:
            raise GridtideError(f"another run published to {self.path} in the meantime")
        report = json.dumps(release.figures, default=str, indent=2)
        filesystem.create_file(self.spark, f"{release.path}/_report.json", report)
        manifest = {
            name: getattr(release, name)
            for name in ("number", "folders", "schemas", "progress")
        }
        filesystem.write_file_atomically(
            self.spark, f"{self.root}/{release.number:09d}.json", json.dumps(manifest)
        )

    def publish(self, name: str, df: DataFrame) -> JobResult:
        """Publish a release containing a single Parquet table."""
        with self.release() as release:
            written_df = release.write_table(name, df)
        return release.result(written_df)
