"""Hadoop FileSystem helpers for folder listings and marker files on HDFS, object stores or local disk."""

import json
import posixpath
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = _resolve_path(spark, path)
    return fs.exists(fs_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, fs_path = _resolve_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches at least one file or folder."""
    fs, fs_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(fs_path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, fs_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(fs_path) or ()
    )


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last glob match, or None. Other matches are not fetched from the JVM."""
    fs, fs_path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(fs_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether the first data file at a path or in its partitions is Parquet, without listing the rest."""
    fs, fs_path = _resolve_path(spark, path)
    statuses = fs.listStatusIterator(fs_path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            return name.endswith(".parquet")
        if "=" in name:
            return is_parquet_path(spark, status.getPath().toString())
    return False


def create_file(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Create a small file, failing if it already exists."""
    fs, fs_path = _resolve_path(spark, path)
    stream = fs.create(fs_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def rename(
    spark: SparkSession, source: str, target: str, replace: bool = False
) -> None:
    """Atomically rename a file or folder, as Spark does for streaming checkpoints."""
    src, dst = (
        fs.makeQualified(fs_path)
        for fs, fs_path in (_resolve_path(spark, source), _resolve_path(spark, target))
    )
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_cls.getFileContext(
        dst.toUri(), spark._jsc.hadoopConfiguration()
    ).rename(src, dst, options)


def write_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small file so readers never see a partial write."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    create_file(spark, temp_path, text)
    rename(spark, temp_path, path, replace=True)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, fs_path = _resolve_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def set_modification_time(spark: SparkSession, path: str, mtime_ms: int) -> bool:
    """Set a file's modification time. Return False if the file system ignores the request."""
    fs, fs_path = _resolve_path(spark, path)
    fs.setTimes(fs_path, mtime_ms, -1)
    return fs.getFileStatus(fs_path).getModificationTime() == mtime_ms


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the Spark application exits."""
    fs, fs_path = _resolve_path(spark, path)
    if fs.exists(fs_path):
        raise FileExistsError(path)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a temporary folder early. No-op unless this application registered the path for deletion on exit."""
    fs, fs_path = _resolve_path(spark, path)
    if fs.cancelDeleteOnExit(fs_path):
        fs.delete(fs_path, True)
