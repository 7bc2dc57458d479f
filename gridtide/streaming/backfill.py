"""Replay a stored event table through the streaming jobs."""

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide import filesystem
from gridtide.sinks.scratch import create_scratch_folder
from gridtide.streaming.events import Feed

EVENTS_PER_FILE = 2_000_000


def feed_from_table(events_df: DataFrame, min_batches: int = 2) -> Feed:
    """Write stored events as a feed that replays them in arrival order, in micro-batches of bounded size.

    The file source orders files by modification time. If the file system cannot set it, the feed is a single batch,
    which gives the same result because the jobs keep no state in memory.
    """
    spark = events_df.sparkSession
    folder = f"{create_scratch_folder(spark, 'feed')}/events"
    files_per_batch = spark.sparkContext.defaultParallelism
    num_batches = max(
        min_batches, math.ceil(events_df.count() / (files_per_batch * EVENTS_PER_FILE))
    )
    # Use the row ID as a tiebreaker so that even duplicates of a single event spread across files.
    indexed_df = events_df.withColumn("position", F.monotonically_increasing_id())
    partitioned_df = indexed_df.repartitionByRange(
        num_batches * files_per_batch, "received_at", "position"
    )
    partitioned_df.drop("position").write.parquet(folder)

    files = filesystem.matching_paths(spark, f"{folder}/part-*")
    files.sort(key=lambda path: int(path.rpartition("/part-")[2].partition("-")[0]))
    base_mtime = int(time.time()) - len(files)
    is_ordered = all(
        filesystem.set_modification_time(spark, path, 1000 * (base_mtime + i))
        for i, path in enumerate(files)
    )
    return Feed(folder, files_per_batch if is_ordered else None)
