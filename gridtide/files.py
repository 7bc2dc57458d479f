"""List, copy and concatenate files on the executors.

Spark's built-in writers control file names and line endings, so these tasks use Arrow file systems instead, which
support local disks, HDFS, S3, Google Cloud Storage and Azure. All paths are fully qualified.
"""

import itertools
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridtide import filesystem
from gridtide.operators.frames import figures
from gridtide.shipping import ship_library
from gridtide.sinks.scratch import create_scratch_folder

CHUNK_BYTES = 8 << 20
# Maximum lines per file part, each of which is sorted by a single task. Does not affect the output.
LINES_PER_TASK = 2_000_000


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(uri_path)}"
    )


def _read_chunks(path: str, expected_mtime_ms: int | None = None) -> Iterator[bytes]:
    fs, fs_path = _resolve_path(path)
    with fs.open_input_stream(fs_path, compression=None) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk
    if expected_mtime_ms not in (None, fs.get_file_info(fs_path).mtime_ns // 1_000_000):
        raise OSError(f"{path} was rewritten after it had been checked")


def _write_atomically(path: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and rename it, so a failed task leaves no partial file at ``path``."""
    fs, fs_path = _resolve_path(path)
    temp_path = f"{posixpath.dirname(fs_path)}/.{uuid.uuid4().hex}"
    fs.create_dir(posixpath.dirname(fs_path))
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, fs_path)


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List a folder's files, including empty ones, with ``path``, ``file_name``, ``bytes`` and mtime (``millis``)."""
    folder = filesystem.qualify_path(spark, folder)
    schema = pa.schema(
        {
            "path": pa.string(),
            "file_name": pa.string(),
            "bytes": pa.int64(),
            "millis": pa.int64(),
        }
    )

    def scan_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, fs_path = _resolve_path(folder)
        file_infos = fs.get_file_info(
            FileSelector(fs_path, allow_not_found=True, recursive=recursive)
        )
        rows = (
            (
                folder + info.path.removeprefix(fs_path),
                info.base_name,
                info.size,
                info.mtime_ns // 1_000_000,
            )
            for info in file_infos
            if info.is_file
        )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    ship_library(spark)
    return spark.range(0, 1, numPartitions=1).mapInArrow(
        scan_folder, from_arrow_schema(schema)
    )


def _copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            fs, fs_path = _resolve_path(row["target"])
            if not fs.get_file_info(fs_path).is_file:
                sources = (
                    _read_chunks(path, row.get("millis")) for path in row["sources"]
                )
                _write_atomically(row["target"], itertools.chain.from_iterable(sources))
        yield batch.select(["target"])


def copy_files(df: DataFrame) -> int:
    """Concatenate each row's ``sources`` in order into its ``target`` unless it exists, and return the row count.

    If a ``millis`` column is present, the job fails when a source's modification time does not match it.
    """
    ship_library(df.sparkSession)
    repartitioned_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "target"
    )
    return figures(
        repartitioned_df.mapInArrow(_copy_batches, "target string"),
        files=F.count("target"),
    )["files"]


def _iter_text_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Buffer]]:
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by(["target", "part"], use_threads=False)
            .aggregate([("line", "list")])
        )
        grouped = grouped.sort_by([("target", "ascending"), ("part", "ascending")])
        for target, part, text in zip(
            grouped["target"],
            grouped["part"],
            pc.binary_join(grouped["line_list"], b""),
        ):
            yield (target.as_py(), part.as_py()), text.as_buffer()


def write_lines(df: DataFrame) -> int:
    """Write the ``line_text`` values of each ``target`` file, ordered by ``line_no`` and skipping nulls.

    Large files are split into parts that are sorted in parallel and then concatenated by a single task.
    """
    parts_folder = filesystem.qualify_path(
        df.sparkSession, create_scratch_folder(df.sparkSession, "parts")
    )

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (target, part), group in itertools.groupby(
            _iter_text_parts(batches), key=lambda item: item[0]
        ):
            _write_atomically(
                path := f"{parts_folder}/{uuid.uuid4().hex}",
                (chunk for _, chunk in group),
            )
            yield pa.record_batch({"target": [target], "part": [part], "path": [path]})

    line = F.coalesce(F.concat("line_text", F.lit("\n")), F.lit("")).cast("binary")
    parts_df = (
        df.select(
            "target",
            F.floor(F.col("line_no") / LINES_PER_TASK).alias("part"),
            "line_no",
            line.alias("line"),
        )
        .repartition("target", "part")
        .sortWithinPartitions("target", "line_no")
        .mapInArrow(write_parts, "target string, part long, path string")
    )
    sorted_paths = F.sort_array(F.collect_list(F.struct("part", "path")))["path"]
    return copy_files(parts_df.groupBy("target").agg(sorted_paths.alias("sources")))
