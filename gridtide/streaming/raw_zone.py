"""Streaming jobs that write to and read from the raw zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.measures import sum_columns
from gridtide.functions.times import hour_start
from gridtide.operators.cleaning import clean_records, rejected_records
from gridtide.schema import MEASURES, RAW_MEASURES, TABLE_SCHEMAS
from gridtide.sinks.batch_table import BatchTable
from gridtide.sinks.releases import JobResult
from gridtide.sources.daily_files import (
    LIVE_RECORDS,
    read_daily_files,
    read_live_records,
)
from gridtide.streaming.events import (
    MicroBatch,
    Feed,
    amount_for_measure,
    consume_feed,
    event_rejection_reason,
)
from gridtide.streaming.runner import append_to_table, read_appended, run_streams


def _as_decimal_text(amount: Column) -> Column:
    """Cast to string. Daily records have no infinity literal, so use a value that overflows to infinity on read."""
    return F.when(amount == float("inf"), "1e999").otherwise(amount.cast("string"))


def land_events(
    spark: SparkSession, feed: Feed, zone: str, every: str | None = None
) -> JobResult:
    """Append valid events to the raw zone as daily records, so the batch pipeline still reads a single zone.

    Late events are included, since the batch pipeline aggregates the entire zone. Invalid events are quarantined
    with a rejection reason. The result is all records landed so far, summed by hour, cell and country.
    """

    def write_batch(batch: MicroBatch) -> None:
        records_df = batch.events.select(
            hour_start("event_ts").cast("string").alias("datetime"),
            F.col("cell_id").alias("cellid"),
            F.col("country_code").alias("countrycode"),
            *(
                _as_decimal_text(amount_for_measure(measure)).alias(raw_name)
                for measure, raw_name in zip(MEASURES, RAW_MEASURES, strict=True)
            ),
        )
        BatchTable(spark, f"{zone}/{LIVE_RECORDS}").append(
            batch.number, records_df, "csv"
        )

    progress = consume_feed(
        spark,
        feed,
        zone,
        LIVE_RECORDS,
        lambda state: event_rejection_reason(check_timing=False),
        write_batch,
        every,
    )
    totals_df = (
        read_live_records(spark, zone)
        .groupBy("datetime", "cellid", "countrycode")
        .agg(*sum_columns(*RAW_MEASURES))
    )
    return JobResult(totals_df, progress.report(), zone)


def _read_raw_stream(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not source.endswith(".parquet"):
        return read_daily_files(reader, source)
    # A streaming file source requires a directory or a glob. This glob also matches a single-file table.
    return reader.schema(TABLE_SCHEMAS["raw_activity"]).parquet(
        source.removesuffix("parquet") + "{parquet}"
    )


def split_arriving_files(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> JobResult:
    """Stream a directory of daily files or a Parquet table, routing each row to the clean or rejected table.

    The result has each table's row count per source file, and the total activity of the clean rows.
    """
    records_df = _read_raw_stream(spark, str(source), files_per_batch)
    streams = {
        "clean": clean_records(records_df),
        "rejected": rejected_records(records_df),
    }
    run_streams(
        [
            append_to_table(stream_df, output, sink)
            for sink, stream_df in streams.items()
        ],
        every,
    )
    clean_df, rejected_df = (
        read_appended(stream_df, output, sink).withColumn("sink", F.lit(sink))
        for sink, stream_df in streams.items()
    )
    summary_df = (
        clean_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("source_file", "sink")
        .agg(F.count("*").alias("row_count"), *sum_columns("total_activity"))
    )
    return JobResult(
        summary_df,
        {"clean_rows": clean_df.count(), "rejected_rows": rejected_df.count()},
        output,
    )
