"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.operators import serving
from gridtide.plans.feature_store import append_features, look_up_profiles
from gridtide.plans.hourly_table import refresh_dates
from gridtide.queries.catalog import all_queries
from tests.builders import at, cell_map, hourly_table, table

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "attention_report",
        "signal_review",
        "within_day_anomalies",
        "sustained_anomaly_episodes",
        "recurring_anomaly_hours",
        "top_alerting_grids",
        "daily_grid_activity",
        "monthly_usage_report",
    ],
)
def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(
    spark, sample_tables, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert len(re.findall(r"FileScan.*(hourly_history|raw_activity)", plan)) == 1
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("current_hotspots", r"PushedFilters: \[.*EqualTo\(ts,"),
        ("top_movers_growth", r"PushedFilters: \[.*GreaterThanOrEqual\(ts,"),
        (
            "internet_heavy_windows",
            "ReadSchema: struct<ts:timestamp_ntz,internet_activity:double>",
        ),
        (
            "country_record_counts",
            "ReadSchema: struct<datetime:string,cellid:bigint,countrycode:int>",
        ),
        ("severity_alerts", r"WindowGroupLimit.*10, Partial"),
    ],
)
def test_pushdown_and_column_pruning_apply_before_shuffle(
    spark, sample_tables, plan_of, name, expected
):
    assert re.search(expected, plan_of(QUERIES[name](spark, sample_tables)))


def test_timestamps_are_parsed_once(spark, sample_tables, plan_of):
    assert (
        plan_of(QUERIES["daily_grid_activity"](spark, sample_tables)).count(
            "as timestamp_ntz"
        )
        == 1
    )


def test_skewed_lookups_are_spread_across_tasks_without_aqe(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lookups = spark.range(20_000).select(
        F.col("id").alias("lookup_id"),
        F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("grid_id"),
        F.lit(None).cast("timestamp_ntz").alias("as_of"),
        F.lit(None).cast("date").alias("on_date"),
        F.lit(None).cast("int").alias("at_hour"),
    )
    cells = cell_map(spark, {1: None})
    activity = serving.lookup_cell_activity(
        lookups, hourly_table(spark, {1: [4.0]}), cells
    )
    assert activity.toArrow().num_rows == 20_000
    assert re.search(
        r"hashpartitioning\(grid_id#\w+, day#\w+, _salt", plan_of(activity)
    )
    profiles = look_up_profiles(
        spark, lookups, cells, table(spark, "stored_features", [])
    )
    partition_counts = (
        profiles.groupBy(F.spark_partition_id(), "status").count().collect()
    )
    assert max(count for *_, count in partition_counts) < 7500
