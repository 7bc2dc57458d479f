"""Run streaming queries. Each checkpoints under its job's output directory, so jobs resume automatically."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

logger = logging.getLogger(__name__)


def checkpoint_path(output: str, name: str) -> str:
    return f"{output}/checkpoints/{name}"


def append_to_table(stream_df: DataFrame, output: str, name: str) -> DataStreamWriter:
    """Build a writer that appends a stream to the table ``name``. The sink's commit log ensures exactly-once output."""
    writer = stream_df.writeStream.format("parquet")
    return writer.options(
        path=f"{output}/{name}", checkpointLocation=checkpoint_path(output, name)
    )


def read_appended(stream_df: DataFrame, output: str, name: str) -> DataFrame:
    """Read the rows committed so far by the ``append_to_table`` writer."""
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{output}/{name}"
    )


def run_streams(writers: Sequence[DataStreamWriter], every: str | None = None) -> None:
    """Run a job's streaming queries concurrently.

    By default, they process the available data and stop. Given a trigger interval such as "1 minute", they run
    until one of them fails or is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        should_stop = any if every else all
        while not should_stop([query.awaitTermination(1) for query in queries]):
            logger.debug("streams are running")
    finally:
        for query in queries:
            query.stop()
