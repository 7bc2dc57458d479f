"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gridtide import filesystem
from gridtide.errors import MissingInputError
from gridtide.session import is_local_mode

# Folders created by ``materialize`` within the innermost ``short_lived_tables`` context.
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise MissingInputError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridtide-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is accessible to all executors and is deleted when the application exits."""
    path = f"{_shared_root(spark).rstrip('/')}/gridtide-{purpose}-{uuid.uuid4().hex}"
    filesystem.create_temporary_folder(spark, path)
    return path


def write_and_reload(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    rows.write.parquet(path, partitionBy=partition_by or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table, optionally partitioned by the ``partition_by`` columns.

    Unlike a cache, the table survives executor loss and returns identical values to every reader.
    Its size is also known during join planning: Spark broadcasts it if it is under the broadcast
    threshold, and otherwise shuffles both sides, which lets adaptive query execution split skewed partitions.
    """
    folder = create_scratch_folder(rows.sparkSession, "table")
    _scoped_scratch_folders.get([]).append(folder)
    return write_and_reload(rows, f"{folder}/rows", *partition_by)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized within this context when it exits, rather than at application shutdown."""
    token = _scoped_scratch_folders.set(folders := [])
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            filesystem.remove_temporary_folder(spark, folder)
