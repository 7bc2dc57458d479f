"""Readers for raw records in daily CSV files, the raw zone or a table.

The raw zone is a folder with up to three kinds of input, all with the same record schema::

    sms-call-internet-*.csv                files added directly
    _releases/release=*/accepted/<name>    files that passed ingestion validation
    live/batch=*/                          records ingested from the event stream
"""

import os
import posixpath
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gridtide import filesystem
from gridtide.errors import MissingInputError
from gridtide.functions.parsing import parse_record
from gridtide.operators.gate import with_text_fields
from gridtide.schema import (
    DAILY_FILE_GLOB,
    DAILY_FILE_HEADER,
    MEASURES,
    RAW_MEASURES,
    RECORD_FIELDS,
    to_ddl,
)
from gridtide.sinks.batch_table import BatchTable
from gridtide.sinks.releases import OutputFolder
from gridtide.sources.tables import (
    Source,
    find_table,
    input_file_name,
    read_table,
    require_columns,
    with_types,
)

ACCEPTED_ROUTE = "accepted"
LIVE_RECORDS = "live"

_CANONICAL_TO_RAW = {
    "ts": "datetime",
    "timestamp": "datetime",
    "grid_id": "cellid",
    "country_code": "countrycode",
    **dict(zip(MEASURES, RAW_MEASURES, strict=True)),
}


def _configure_csv_reader(
    reader: DataFrameReader | DataStreamReader,
) -> DataFrameReader | DataStreamReader:
    """Configure the reader for eight unquoted, positional string fields so their format can be strictly validated."""
    return (
        reader.format("csv")
        .schema(to_ddl(dict.fromkeys(RECORD_FIELDS, "string")))
        .option("quote", "")
    )


def _parse_record_fields(raw_df: DataFrame, source_file: Column) -> DataFrame:
    parsed_cols = parse_record([F.col(name) for name in RECORD_FIELDS])
    return raw_df.select(*parsed_cols, source_file.alias("source_file"))


def read_daily_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the daily files directly under a folder, in batch or streaming mode."""
    raw_df = (
        _configure_csv_reader(reader)
        .option("header", True)
        .load(f"{folder}/{DAILY_FILE_GLOB}")
    )
    return _parse_record_fields(raw_df, input_file_name())


def read_live_records(
    spark: SparkSession, raw_zone: str, batch_ids: range | None = None
) -> DataFrame:
    """Read streamed records from the raw zone for the given micro-batches, or for all by default."""
    live_table = BatchTable(spark, f"{raw_zone}/{LIVE_RECORDS}")
    return _parse_record_fields(
        _configure_csv_reader(spark.read).load(live_table.folders(batch_ids)),
        F.lit(LIVE_RECORDS),
    )


def _read_accepted_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    # Filter the header by value, since blank lines may precede it. Validation ensures no data line equals it.
    lines_df = spark.read.text(folders).filter(
        ~F.col("value").isin(DAILY_FILE_HEADER, "")
    )
    return _parse_record_fields(with_text_fields(lines_df, "value"), input_file_name())


def list_daily_file_names(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the names of the daily files directly under a folder, or None if there are none."""
    pattern = f"{folder}/{DAILY_FILE_GLOB}"
    if not filesystem.any_match(spark, pattern):
        return None
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select(F.substring_index("path", "/", -1).alias("file_name"))


def read_new_records(
    spark: SparkSession, raw_zone: str, start_offset: Mapping[str, Any]
) -> tuple[DataFrame | None, dict[str, Any]]:
    """Return the raw zone's records added since ``start_offset`` (None if no input is new) and the new offset.

    An empty offset reads from the beginning. Files before the offset are not opened.
    """
    snapshot = OutputFolder(spark, raw_zone).snapshot()
    next_batch_id = BatchTable(spark, f"{raw_zone}/{LIVE_RECORDS}").last_batch() + 1
    direct_files = [
        posixpath.basename(path)
        for path in filesystem.matching_paths(spark, f"{raw_zone}/{DAILY_FILE_GLOB}")
    ]
    dfs = []
    if new_files := sorted(
        set(direct_files) - set(start_offset.get("placed_files", ()))
    ):
        paths = [filesystem.escape_glob(f"{raw_zone}/{name}") for name in new_files]
        dfs.append(
            _parse_record_fields(
                _configure_csv_reader(spark.read).option("header", True).load(paths),
                input_file_name(),
            )
        )
    if accepted_paths := snapshot.locations(
        ACCEPTED_ROUTE, after=start_offset.get("gate_release", 0)
    ):
        dfs.append(_read_accepted_files(spark, accepted_paths))
    if batch_ids := range(start_offset.get("live_batches", 0), next_batch_id):
        dfs.append(read_live_records(spark, raw_zone, batch_ids))
    end_offset = {
        "placed_files": direct_files,
        "gate_release": snapshot.number,
        "live_batches": next_batch_id,
    }
    return reduce(DataFrame.unionByName, dfs) if dfs else None, end_offset


def read_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read raw records from a table or a folder of daily files; raise if there are no files."""
    records_df = find_table(spark, source)
    if records_df is None:
        records_df = read_new_records(spark, os.fspath(source), {})[0]
    if records_df is None:
        raise MissingInputError(f"no file named {DAILY_FILE_GLOB} in {source}")
    require_columns(records_df, [*RECORD_FIELDS, "source_file"])
    return records_df.select(*RECORD_FIELDS, "source_file")


def _with_raw_column_names(df: DataFrame) -> DataFrame:
    df = df.toDF(*(name.lower() for name in df.columns))
    for canonical, raw in _CANONICAL_TO_RAW.items():
        if raw not in df.columns:
            df = df.withColumnRenamed(canonical, raw)
    require_columns(df, RECORD_FIELDS)
    return df


def read_records_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Read raw records from a table or arbitrarily named CSV files, resolving columns by name rather than position.

    Both raw and canonical column names are accepted. Raise ``MissingInputError`` listing any missing columns.
    """
    table_df = find_table(spark, source)
    if table_df is None:
        raw_df = _with_raw_column_names(
            read_table(spark, source).withColumn("source_file", input_file_name())
        )
        return _parse_record_fields(raw_df, F.col("source_file"))
    records_df = with_types(_with_raw_column_names(table_df), RECORD_FIELDS)
    source_file = (
        F.col("source_file") if "source_file" in records_df.columns else F.lit("table")
    )
    return records_df.select(*RECORD_FIELDS, source_file.alias("source_file"))
