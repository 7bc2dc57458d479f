"""Readers for input tables: DataFrames, Parquet, CSV with a header, or another job's published output."""

import os
import posixpath
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide import filesystem
from gridtide.errors import MissingInputError
from gridtide.functions.measures import total_columns
from gridtide.functions.times import from_instant
from gridtide.schema import DATE_COLUMN, MEASURES, TABLE_SCHEMAS, TOTALS
from gridtide.sinks.releases import MAIN_TABLE, OutputFolder

Source = DataFrame | str | os.PathLike


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def input_file_name() -> Column:
    """Return the decoded name of each row's source file; Spark reports it percent-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with a ``MissingInputError`` that lists any missing required columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingInputError(f"missing required columns: {', '.join(missing)}")


def find_table(spark: SparkSession, source: Source) -> DataFrame | None:
    """Resolve ``source`` to a DataFrame, or return None if the path contains text files instead of a table.

    ``<output folder>/<table>`` resolves to the latest version of that table published in the folder.
    """
    if isinstance(source, DataFrame):
        return source
    path = os.fspath(source).rstrip("/")
    if not filesystem.exists(spark, path):
        folder, name = posixpath.split(path)
        published_df = OutputFolder(spark, folder or ".").find(name)
        if published_df is None:
            raise MissingInputError(f"{path} does not exist")
        return published_df
    if (published_df := OutputFolder(spark, path).find(MAIN_TABLE)) is not None:
        return published_df
    if path.endswith(".parquet") or filesystem.is_parquet_path(spark, path):
        return spark.read.parquet(path)
    return None


def read_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read a table, falling back to CSV files with a common header; CSV columns are read as strings."""
    df = find_table(spark, source)
    if df is not None:
        return df
    if outputs := sorted(OutputFolder(spark, source).snapshot().folders):
        raise MissingInputError(
            f"{source} is a job's output folder; add one of its tables: {', '.join(outputs)}"
        )
    return spark.read.csv(os.fspath(source), header=True, enforceSchema=False)


def with_types(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Check that the given columns exist and cast mismatched types; time-zone-aware timestamps are converted in UTC."""
    require_columns(df, column_types)
    actual_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                from_instant(name)
                if actual_types[name] == "timestamp"
                else F.col(name).cast(dtype)
            )
            for name, dtype in column_types.items()
            if actual_types[name] != dtype
        }
    )


def read_hourly(spark: SparkSession, source: Source) -> DataFrame:
    """Read the hourly table from Parquet or CSV, returning its key columns, five measures and three totals.

    The timestamp column may be named ``ts`` or ``timestamp``. Missing totals are computed. An existing
    ``activity_date`` column is kept so that filters on it benefit from partition pruning.
    """
    df = read_table(spark, source)
    if "ts" not in df.columns:
        df = df.withColumnRenamed("timestamp", "ts")
    missing_totals = {
        name: total for name, total in total_columns().items() if name not in df.columns
    }
    numeric_cols = [name for name in (*MEASURES, *TOTALS) if name not in missing_totals]
    typed_df = with_types(
        df,
        {
            "grid_id": "bigint",
            "ts": "timestamp_ntz",
            **dict.fromkeys(numeric_cols, "double"),
        },
    )
    partition_cols = [DATE_COLUMN] if (DATE_COLUMN, "date") in df.dtypes else []
    return typed_df.withColumns(missing_totals).select(
        "grid_id", "ts", *MEASURES, *TOTALS, *partition_cols
    )
