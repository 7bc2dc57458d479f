"""Append-only tables for streaming writes from ``foreachBatch``."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtide import filesystem


@dataclass(frozen=True)
class BatchTable:
    """A table with one partition per micro-batch, each committed atomically and exactly once."""

    spark: SparkSession
    path: str

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if no batch has been committed."""
        latest_path = filesystem.last_match(self.spark, f"{self.path}/batch=*")
        return int(latest_path.rpartition("=")[2]) if latest_path else -1

    def folders(self, batch_ids: Iterable[int] | None = None) -> list[str]:
        """Return the existing paths for the given batches, or for the whole table by default."""
        candidate_paths = (
            [self.path] if batch_ids is None else map(self.folder, batch_ids)
        )
        return [
            folder
            for folder in candidate_paths
            if filesystem.exists(self.spark, folder)
        ]

    def append(
        self, batch_id: int, df: DataFrame, file_format: str = "parquet"
    ) -> None:
        """Append a micro-batch idempotently, skipping it if an earlier attempt already committed it."""
        if not self.folders([batch_id]):
            staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
            df.write.save(staging_path, file_format)
            filesystem.rename(self.spark, staging_path, self.folder(batch_id))

    def read(
        self, schema: StructType | str, batch_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given batches as Parquet, or all batches by default."""
        return (
            self.spark.read.schema(schema)
            .parquet(*self.folders(batch_ids))
            .drop("batch")
        )
