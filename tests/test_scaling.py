"""Test how job cost scales with input size: history scans, rows per task and shuffle volume."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridtide.errors import DataQualityError
from gridtide.functions.times import date_of
from gridtide.operators import examples, quantiles, skew
from gridtide.operators.anomalies import as_of_date_baseline, hour_of_day_baseline
from gridtide.operators.checks import require_unique_and_count
from gridtide.operators.profiling import find_duplicate_record_keys
from gridtide.plans import daily_scoring
from gridtide.plans.activity_batch import run_activity_batch
from gridtide.plans.learning_run import run_learning
from gridtide.queries.catalog import all_queries
from gridtide.session import OPEN_FILES_SETTING, unsorted_writes
from tests.builders import (
    at,
    cell_map,
    with_read_counter,
    hourly_table,
    record,
    collect_sorted_rows,
    table,
    write_tables,
)

MODEL = ("a", at(0), -2.0, 0.1, 0.0, 0.0, 0.0, 0.0, 0.0)


@pytest.fixture
def calls_of(monkeypatch):
    """Spy on a function and record the positional arguments of each call."""

    def spy(target, name: str) -> list[tuple]:
        calls, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return calls

    return spy


def test_new_dates_are_scored_in_one_pass_over_history(spark, tmp_path, calls_of):
    scoring_calls = calls_of(daily_scoring, "with_anomaly_scores")
    raw = [
        record(str(at(24 * day)), cell, (0.0, 0.0, 0.0, 4.0, 4.0 * day))
        for day in (1, 2, 3)
        for cell in (1, 2, 3)
    ]
    records = table(spark, "raw_activity", raw)
    models = table(spark, "risk_models", [MODEL])
    history = hourly_table(spark, {1: {0: 8.0}, 2: {5: 2.0}})
    result = daily_scoring.score_new_days(spark, records, history, models, tmp_path)
    scores = [
        score
        for *_, score in collect_sorted_rows(
            result.table, "grid_id", "ts", "anomaly_score"
        )
    ]
    assert scores == [0.0, 0.5, 1.0, 3.0, 0.5, 0.6, None, 0.5, 0.6]
    assert sum(df.count() for df, *_ in scoring_calls) == history.count() + len(raw)


def test_as_of_date_baseline_matches_history_truncated_at_each_date(spark):
    rng = random.Random(4)
    hours = [24 * day + hour for day in range(5) for hour in (0, 0.5, 1, 2, 23.75)]
    cells = {
        cell: {
            hour: float(rng.randrange(7)) for hour in rng.sample(hours, 1 + cell % 25)
        }
        for cell in range(100)
    }
    hourly = hourly_table(spark, cells).withColumn(
        "total_activity", F.nullif("total_activity", F.lit(6.0))
    )
    actual = as_of_date_baseline(at(48).date())(hourly)
    columns = ("baseline_activity", "baseline_confidence")
    for day in (at(hour).date() for hour in (48, 72, 96)):
        expected = hour_of_day_baseline(hourly.filter(date_of("ts") <= day))
        actual_day, expected_day = (
            df.filter(date_of("ts") == day) for df in (actual, expected)
        )
        assert collect_sorted_rows(
            actual_day, "grid_id", "ts", *columns
        ) == collect_sorted_rows(expected_day, "grid_id", "ts", *columns)


def test_unsorted_writes_restores_session_config(spark, settings):
    with unsorted_writes(spark):
        with pytest.raises(OSError), unsorted_writes(spark):
            raise OSError("disk full")
        assert int(spark.conf.get(OPEN_FILES_SETTING)) > 1
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    settings({OPEN_FILES_SETTING: "0"})
    with unsorted_writes(spark):
        assert spark.conf.get(OPEN_FILES_SETTING) == "0"
    assert spark.conf.get(OPEN_FILES_SETTING, None) == "0"


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_key_counts_are_exact_for_edge_case_cell_ids(spark, kind):
    ids = [None, 0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    keys = ["grid_id", "hour"]
    df = spark.createDataFrame(
        [(cell, hour) for cell in ids for hour in range(3)], "grid_id bigint, hour int"
    )
    df = df.withColumn("grid_id", F.col("grid_id").cast(kind))
    is_late = F.col("hour") > 0
    for count_column, expected in ((None, 20), ("grid_id", 9), ("hour", 2)):
        assert require_unique_and_count(
            df, keys, "rows", count_column, late=is_late
        ) == {"rows": 30, "late": expected}
    with pytest.raises(DataQualityError, match="33 rows for 30 keys"):
        require_unique_and_count(
            df.union(df.filter(F.col("grid_id").isNull())), keys, "rows"
        )


@pytest.mark.parametrize(
    "name",
    [
        "recurring_anomaly_hours",
        "anomaly_threshold_sweep",
        "batch_risk_scoring",
        "signal_agreement",
        "signal_review",
        "attention_report",
        "grid_evidence",
        "top_alerting_grids",
    ],
)
def test_sort_partitions_scale_with_history_size(
    spark, tmp_path, monkeypatch, capsys, calls_of, name
):
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    history = [
        (cell, at(hour), 1.0, 1.0, 1.0, 1.0, 1.0)
        for cell in range(num_tasks)
        for hour in range(5)
    ]
    empty_tables = dict.fromkeys(("grid_cells", "job_runs", "ingestion_log"), ())
    folder = write_tables(
        tmp_path, hourly_history=history, risk_models=[MODEL], **empty_tables
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)
    writer_calls = calls_of(DataFrameWriter, "__init__")
    all_queries()[name](spark, folder).explain()
    for _, df in writer_calls:
        df.explain()
    (plan,) = (
        plan
        for plan in capsys.readouterr().out.split("== Physical Plan ==")
        if "_place" in plan
    )
    assert (
        len(
            re.findall(
                rf"Exchange hashpartitioning\(grid_id#\w+, {num_tasks}\), REPARTITION_BY_NUM",
                plan,
            )
        )
        == 1
    )


def test_learning_run_does_not_rematerialize_features_or_shuffle_reason_column(
    spark, tmp_path, calls_of
):
    hourly = hourly_table(
        spark,
        {cell: [10.0**cell + hour % 5 for hour in range(96)] for cell in range(1, 5)},
    )
    materialize_calls = calls_of(examples, "materialize")
    hint_calls = calls_of(type(hourly), "hint")
    result = run_learning(spark, hourly, tmp_path, kind="tree")
    assert result.table.dropna().count() == 384
    assert materialize_calls == []
    assert [
        "reason" in df.columns for df, name, *_ in hint_calls if name == "rebalance"
    ] == [False] * 3


def test_duplicate_check_scales_partitions_and_avoids_hash_aggregation(
    spark, tmp_path, monkeypatch, capsys
):
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    write_tables(
        tmp_path, raw_activity=[record(cell=cell) for cell in range(50 * num_tasks)]
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    find_duplicate_record_keys(
        spark.read.parquet(str(tmp_path / "raw_activity.parquet"))
    ).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == [
        str(num_tasks)
    ]
    assert [plan.count(node) for node in ("FileScan", "Sort [", "Aggregate")] == [
        1,
        1,
        0,
    ]


@pytest.mark.parametrize("hot_key", [-1, None])
def test_repartition_excludes_hot_key(spark, monkeypatch, hot_key):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    df = spark.range(20_000).select(
        F.when(F.col("id") % 5 > 0, F.col("id")).otherwise(hot_key).alias("key")
    )
    regular_df, hot_df = skew.repartition_excluding_hot_keys(df, "key")
    partition_counts = [
        count
        for _, count in regular_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_counts) <= 1000
    assert 4000 <= hot_df.count() == 20_000 - sum(partition_counts) < 4100


@pytest.mark.parametrize(
    "rows_per_task", [1, 15, 1000], ids=["all keys hot", "one key hot", "no key hot"]
)
def test_duplicate_check_is_independent_of_hot_key_threshold(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    # Synthetic records with deliberately invalid keys and measures.
    ts = str(at(0))
    nan = float("nan")
    inf = float("inf")
    measures_by_key = {
        (ts, 1, 214): [None, nan, 0.0, -0.0, -1.0, inf, inf],
        (ts, 1, None): [1.0, 1.0],
        (ts, 1, 0): [1.0],
        (ts, 2, None): [1.0, 2.0],
        (ts, None, 214): [1.0, 1.0],
        (None, 1, 214): [1.0, 1.0],
        ("2024-02-30 00:00:00", 1, 214): [1.0, 1.0],
    }
    rows = [
        (*key, 1.0, None, 1.0, 1.0, value, f"{index}.csv")
        for key, values in measures_by_key.items()
        for index, value in enumerate(values)
    ]
    duplicates = find_duplicate_record_keys(table(spark, "raw_activity", rows))
    assert collect_sorted_rows(duplicates) == [
        (at(0), 1, None, 2, 1),
        (at(0), 1, 214, 7, 3),
        (at(0), 2, None, 2, 2),
    ]
    assert duplicates.dtypes[3:] == [
        ("row_count", "bigint"),
        ("distinct_versions", "bigint"),
    ]
    assert find_duplicate_record_keys(table(spark, "raw_activity", [])).collect() == []


def test_describe_columns_scans_materialized_values_twice(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_materialize = quantiles.materialize
    monkeypatch.setattr(
        quantiles,
        "materialize",
        lambda df: with_read_counter(original_materialize(df), rows_read),
    )
    (stats,) = quantiles.describe_columns(spark.range(20_001), ["id"], "name").collect()
    assert (stats.mean, stats.p25, stats.max_value) == (10_000, 5000, 20_000)
    assert rows_read.value == 2 * 20_001


@pytest.mark.parametrize(("start", "copied"), [(0, True), (10**12, False)])
def test_exact_quantiles_materializes_small_bins_for_later_passes(
    spark, calls_of, start, copied
):
    rows_read = spark.sparkContext.accumulator(0)
    materialize_calls = calls_of(quantiles, "materialize")
    values = with_read_counter(spark.range(start, start + 200_001), rows_read)
    assert (
        quantiles.exact_quantiles(values, "id", [0.7], bins=16).first().quantile
        == start + 140_000
    )
    assert rows_read.value == (2 if copied else 3) * 200_001
    assert 0 < materialize_calls[0][0].count() <= 12_501
