"""Data profiling and quality audits for raw records.

Every per-file or per-cell metric is pre-aggregated on a finer key, so a skewed file or cell is
distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.measures import is_missing, sum_or_zero, sum_columns
from gridtide.functions.parsing import parse_time
from gridtide.functions.times import date_of
from gridtide.operators.cleaning import (
    clean_records,
    has_negative,
    is_clean,
    null_counts,
    with_parsed_time,
)
from gridtide.operators.frames import alias_columns
from gridtide.operators.skew import repartition_excluding_hot_keys
from gridtide.schema import MEASURES, RECORD_FIELDS
from gridtide.sinks.scratch import materialize

_RECORD_KEY = ("ts", "grid_id", "country_code")


def audit_files(records_df: DataFrame) -> DataFrame:
    """Count each file's input, clean and rejected rows, clean cells, and nulls per measure before filling."""
    null_count_exprs = null_counts()
    per_cell_df = (
        with_parsed_time(records_df)
        .groupBy("source_file", F.when(is_clean(), F.col("cellid")).alias("clean_cell"))
        .agg(F.count("*").alias("rows"), *alias_columns(null_count_exprs))
    )
    is_valid = F.col("clean_cell").isNotNull()
    return (
        per_cell_df.groupBy("source_file")
        .agg(
            F.sum("rows").alias("input_rows"),
            sum_or_zero(F.when(is_valid, F.col("rows"))).alias("clean_rows"),
            sum_or_zero(F.when(~is_valid, F.col("rows"))).alias("rejected_rows"),
            F.count("clean_cell").alias("clean_grids"),
            *sum_columns(*null_count_exprs),
        )
        .withColumn("nulls_handled", sum(F.col(name) for name in null_count_exprs))
    )


def profile_records(records_df: DataFrame) -> DataFrame:
    """Return one row of exact statistics: row count, time range, cells, countries, missing values and duplicates."""
    occurrences = F.col("copies")
    distinct_df = records_df.groupBy(*RECORD_FIELDS).agg(F.count("*").alias("copies"))
    dimensions = ("datetime", "cellid", "countrycode")
    dimension_counts_df = distinct_df.groupingSets(
        [[name] for name in dimensions], *dimensions
    ).agg(
        (F.grouping("datetime") == 0).alias("by_time"),
        (F.grouping("cellid") == 0).alias("by_cell"),
        F.sum(occurrences).alias("rows"),
        F.sum(occurrences - 1).alias("repeats"),
        F.sum(F.when(has_negative(), occurrences)).alias("negatives"),
    )
    by_time = F.col("by_time")
    by_cell = F.col("by_cell")
    row_count = F.col("rows")
    return dimension_counts_df.withColumn("ts", parse_time(F.col("datetime"))).agg(
        sum_or_zero(F.when(by_time, row_count)).alias("row_count"),
        sum_or_zero(F.when(by_time & F.col("ts").isNull(), row_count)).alias(
            "missing_times"
        ),
        F.count("ts").alias("distinct_times"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        sum_or_zero(F.when(by_cell & F.col("cellid").isNull(), row_count)).alias(
            "missing_grids"
        ),
        F.count("cellid").alias("distinct_grids"),
        sum_or_zero(F.when(by_time, F.col("negatives"))).alias("negative_rows"),
        F.sort_array(F.collect_list("countrycode")).alias("country_codes"),
        sum_or_zero(F.when(by_time, F.col("repeats"))).alias("repeated_rows"),
    )


def profile_nulls(records_df: DataFrame) -> DataFrame:
    """Return the count and fraction of null or NaN values for each field of the daily record."""

    def build_null_stats(name: str, dtype: str) -> Column:
        missing_count = F.count_if(
            is_missing(name) if dtype == "double" else F.col(name).isNull()
        )
        share = F.try_divide(missing_count, F.count("*"))
        return F.struct(
            F.lit(name).alias("field"),
            missing_count.alias("missing_values"),
            share.alias("missing_share"),
        )

    field_stats = F.array(
        *(build_null_stats(name, dtype) for name, dtype in RECORD_FIELDS.items())
    )
    return records_df.agg(field_stats.alias("fields")).select(F.inline("fields"))


def check_cadence(records_df: DataFrame) -> DataFrame:
    """Report missing hours, off-hour row counts and the largest timestamp gap per file and date."""
    day_keys = ["source_file", "activity_date"]
    timestamps_df = (
        with_parsed_time(records_df.groupBy("source_file", "datetime").count())
        .filter(F.col("ts").isNotNull())
        .withColumn("activity_date", date_of("ts"))
        .withColumn(
            "step",
            F.col("ts") - F.lag("ts").over(Window.partitionBy(*day_keys).orderBy("ts")),
        )
    )
    is_off_hour = (F.minute("ts") != 0) | (F.second("ts") != 0)
    daily_df = timestamps_df.groupBy(*day_keys).agg(
        F.collect_set(F.hour("ts")).alias("hours"),
        sum_or_zero(F.when(is_off_hour, F.col("count"))).alias("off_hour_rows"),
        F.max("step").cast("bigint").alias("max_step_seconds"),
    )
    return daily_df.select(
        *day_keys,
        F.array_size("hours").alias("distinct_hours"),
        F.array_except(F.lit(list(range(24))), "hours").alias("missing_hours"),
        "off_hour_rows",
        "max_step_seconds",
        ((F.array_size("hours") == 24) & (F.col("off_hour_rows") == 0)).alias(
            "complete"
        ),
    )


def _count_duplicates_by_sorting(clean_df: DataFrame) -> DataFrame:
    """Count duplicates by sorting each key's rows by their measures; the last dense rank is the distinct version count."""
    ordered_window = Window.partitionBy(*_RECORD_KEY).orderBy(*MEASURES)
    key_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        clean_df.withColumn("row_count", F.count("*").over(key_window))
        .filter(F.col("row_count") > 1)
        .withColumns(
            {
                "place": F.row_number().over(ordered_window),
                "version": F.dense_rank().over(ordered_window),
            }
        )
        .filter(F.col("place") == F.col("row_count"))
        .select(
            *_RECORD_KEY,
            "row_count",
            F.col("version").cast("bigint").alias("distinct_versions"),
        )
    )


def _count_duplicates_by_grouping(clean_df: DataFrame) -> DataFrame:
    """Count duplicates by pre-aggregating each version, to avoid shuffling all of a key's rows to one task."""
    version_counts_df = clean_df.groupBy(*_RECORD_KEY, *MEASURES).count()
    return (
        version_counts_df.groupBy(*_RECORD_KEY)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_versions"))
        .filter(F.col("row_count") > 1)
    )


def find_duplicate_record_keys(records_df: DataFrame) -> DataFrame:
    """Return duplicate (time, cell, country) keys with their row counts and distinct version counts.

    When keys are mostly unique, partial aggregation reduces nothing and holds every row in a hash table. So only hot
    keys are grouped, and the rest are sorted in tasks of bounded size. Detecting hot keys takes one extra scan of the keys.
    """
    regular_df, hot_df = repartition_excluding_hot_keys(
        clean_records(records_df, negatives="keep"), *_RECORD_KEY
    )
    return _count_duplicates_by_sorting(regular_df).unionByName(
        _count_duplicates_by_grouping(hot_df)
    )


def count_country_records(records_df: DataFrame) -> DataFrame:
    """Count records with a country code, and distinct countries, per cell and hour of day."""
    return (
        clean_records(records_df, negatives="keep")
        .groupBy("grid_id", "hour_of_day")
        .agg(
            F.count("country_code").alias("country_records"),
            F.count_distinct("country_code").alias("distinct_countries"),
        )
    )


def get_peak_records_per_file(clean_df: DataFrame) -> DataFrame:
    """Return the records with the highest total activity in each file, including ties."""
    max_totals_df = materialize(
        clean_df.groupBy("source_file").agg(
            F.max("total_activity").alias("total_activity")
        )
    )
    peak_records_df = clean_df.join(
        max_totals_df, ["source_file", "total_activity"], "left_semi"
    )
    return peak_records_df.select(
        "source_file", "ts", "grid_id", "country_code", "total_activity"
    )


def estimate_distinct_cells(clean_df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return record counts and HyperLogLog estimates of distinct cells and cell-hours per date and country.

    14 bits give a standard error of 0.8% in at most 16 KB per sketch, and small counts are exact.
    """

    def estimate_cardinality(column: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, precision_bits))

    return (
        clean_df.filter(F.col("country_code").isNotNull())
        .groupBy("activity_date", "country_code")
        .agg(
            F.count("*").alias("record_count"),
            estimate_cardinality("grid_id").alias("approx_grids"),
            estimate_cardinality(F.xxhash64("grid_id", "ts")).alias(
                "approx_grid_hours"
            ),
        )
    )
