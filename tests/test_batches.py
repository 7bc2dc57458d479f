import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from gridtide.errors import DataQualityError, MissingInputError
from gridtide.operators.cleaning import clean_records, rejected_records
from gridtide.plans import activity_batch
from gridtide.plans.activity_batch import run_activity_batch, run_clamped_batch
from gridtide.plans.quality import find_repeated_keys, reconcile_summaries
from gridtide.plans.usage_summary import summarize_usage
from gridtide.queries.inputs import load_raw
from gridtide.sinks.releases import OutputFolder
from gridtide.sources.tables import read_hourly
from tests.builders import (
    VALID_LINE,
    daily_file_name,
    geojson_feature,
    read_file_contents,
    geojson,
    record,
    collect_sorted_rows,
    square,
    table,
    write_daily_file,
)

NEGATIVE_LINE = "2024-03-13 05:00:00,2,214,-1,2,,,"


@pytest.fixture
def folders(tmp_path):
    write_daily_file(
        tmp_path / "raw",
        daily_file_name(12),
        VALID_LINE,
        VALID_LINE,
        "2024-03-12 01:00:00,,214,1,1,1,1,1",
    )
    write_daily_file(
        tmp_path / "raw",
        daily_file_name(13),
        "2024-03-13 05:00:00,2,0,,,,,8",
        NEGATIVE_LINE,
    )
    (tmp_path / "map").mkdir()
    (tmp_path / "map" / "abc-grid.geojson").write_text(
        geojson(geojson_feature(1, square(0, 0)), indent=2)
    )
    return tmp_path / "raw", tmp_path / "map", tmp_path / "out"


def test_batch_publishes_three_outputs_and_reports_row_counts(spark, folders):
    result = run_activity_batch(spark, *folders)

    assert collect_sorted_rows(
        result.table, "grid_id", "total_activity", "has_geometry"
    ) == [(1, 30.0, True), (2, 8.0, False)]
    metric_names = (
        "input_rows",
        "rejected_rows",
        "clean_rows",
        "nulls_handled",
        "summary_rows",
        "unmatched_grids",
    )
    assert [result.report[name] for name in metric_names] == [5, 2, 3, 7, 2, 1]
    release_dir = Path(result.path)
    assert json.loads((release_dir / "_report.json").read_text()) == result.report
    assert {
        path.parent.name
        for path in read_file_contents(release_dir / "table=clean_activity")
    } == {
        "activity_date=2024-03-12",
        "activity_date=2024-03-13",
    }
    assert [
        content.decode().splitlines()
        for content in read_file_contents(release_dir / "daily_totals").values()
    ] == [
        [
            "activity_date,total_sms,total_calls,internet_activity,total_activity",
            "2024-03-12,6.0,14.0,10.0,30.0",
            "2024-03-13,0.0,0.0,8.0,8.0",
        ]
    ]


def test_batch_is_idempotent_and_publishes_nothing_on_failure(
    spark, folders, monkeypatch
):
    first_run_rows = collect_sorted_rows(
        read_hourly(spark, run_activity_batch(spark, *folders).table)
    )
    rerun_result = run_activity_batch(spark, *folders)
    summarize = activity_batch.hourly_summary
    monkeypatch.setattr(
        activity_batch, "hourly_summary", lambda df: summarize(df).union(summarize(df))
    )
    with pytest.raises(DataQualityError, match="4 rows for 2 keys"):
        run_activity_batch(spark, *folders)

    assert OutputFolder(spark, folders[2]).current() == [rerun_result.path]
    assert (
        collect_sorted_rows(read_hourly(spark, folders[2] / "hourly_summary"))
        == first_run_rows
    )


def test_batch_requires_cell_map_with_features(spark, folders):
    raw_dir, cell_map_dir, output_dir = folders
    (cell_map_dir / "abc-grid.geojson").write_text(geojson())
    for map_source in (cell_map_dir, cell_map_dir / "absent", raw_dir):
        with pytest.raises(MissingInputError):
            run_activity_batch(spark, raw_dir, map_source, output_dir)
    assert not output_dir.exists()


def test_batch_succeeds_when_all_records_are_rejected(spark, folders):
    result = run_activity_batch(
        spark, table(spark, "raw_activity", [record(cell=None)]), *folders[1:]
    )
    assert (
        result.table.count(),
        result.report["input_rows"],
        result.report["clean_rows"],
    ) == (0, 1, 0)


@pytest.mark.parametrize("batch", [run_activity_batch, run_clamped_batch])
def test_batch_fails_on_empty_input(spark, folders, batch):
    with pytest.raises(MissingInputError, match="no daily records"):
        batch(spark, table(spark, "raw_activity", []), *folders[1:])


def test_clamped_batch_zeroes_negatives_and_includes_geometry(spark, folders):
    result = run_clamped_batch(spark, *folders)
    assert collect_sorted_rows(
        result.table, "grid_id", "total_activity", "geometry"
    ) == [(1, 30.0, square(0, 0)), (2, 10.0, None)]
    assert result.report["rejected_rows"] == 1
    assert (
        len(
            {
                path.parent
                for path in read_file_contents(f"{result.path}/table=hourly_summary")
            }
        )
        == 2
    )


def test_every_record_is_either_clean_or_rejected(spark, awkward_tables):
    raw_df = load_raw(spark, awkward_tables)
    clean_rows = (
        clean_records(raw_df)
        .selectExpr("string(ts)", "grid_id", "country_code", "source_file")
        .collect()
    )
    key_columns = ("datetime", "cellid", "countrycode", "source_file")
    rejected_rows = rejected_records(raw_df).select(*key_columns).collect()
    assert Counter(clean_rows + rejected_rows) == Counter(
        raw_df.select(*key_columns).collect()
    )


def test_clean_records_applies_negative_value_policy(spark):
    raw_df = table(
        spark,
        "raw_activity",
        [record(), record(measures=(-1.0, 3.0, None, None, None), file="b.csv")],
    )
    totals = {
        policy: collect_sorted_rows(clean_records(raw_df, policy), "total_activity")
        for policy in ("reject", "clamp", "keep")
    }
    assert totals == {
        "reject": [(15.0,)],
        "clamp": [(3.0,), (15.0,)],
        "keep": [(2.0,), (15.0,)],
    }
    with pytest.raises(PySparkException, match="negative activity in b.csv"):
        clean_records(raw_df, "fail").collect()
    with pytest.raises(ValueError, match="unknown policy"):
        clean_records(raw_df, "ignore")


def test_usage_summary_excludes_failed_files_from_exports(spark, folders):
    result = summarize_usage(spark, folders[0], folders[2])
    assert collect_sorted_rows(result.table) == [
        (daily_file_name(12), "OK", 1, 0, 2, 1, 30.0, 30.0, 30.0),
        (daily_file_name(13), "FAILED", 0, 1, None, None, None, None, None),
    ]
    for export_name in ("daily_summary", "grid_summary", "grid_hour_summary"):
        exported_df = spark.read.csv(f"{result.path}/{export_name}", header=True)
        assert collect_sorted_rows(exported_df, "source_file", "total_activity") == [
            (daily_file_name(12), "30.0")
        ]


def test_usage_summary_resolves_columns_by_name(spark, tmp_path):
    header = "internet_activity,grid_id,timestamp,country_code,sms_in,sms_out,call_in,call_out"
    csv_path = write_daily_file(
        tmp_path, "any.csv", "7,1,2024-03-12 00:00:00,214,1,,,", header=header
    )
    assert collect_sorted_rows(
        summarize_usage(spark, csv_path, tmp_path / "out").table, "max_total_activity"
    ) == [(8.0,)]
    clean_df = clean_records(table(spark, "raw_activity", [record()])).drop(
        "source_file"
    )
    assert collect_sorted_rows(
        summarize_usage(spark, clean_df, tmp_path / "out").table, "max_total_activity"
    ) == [(15.0,)]
    with pytest.raises(MissingInputError, match="cellid, internet"):
        summarize_usage(
            spark, clean_df.drop("grid_id", "internet_activity"), tmp_path / "out"
        )
    with pytest.raises(TypeError):
        summarize_usage(spark, 42, tmp_path / "out")


def test_reconciliation_reports_mismatches_and_supports_file_filter(spark, folders):
    raw_dir, _, output_dir = folders
    full_result, filtered_result = (
        reconcile_summaries(spark, raw_dir, output_dir, file_filter)
        for file_filter in (None, "03-12")
    )
    assert full_result.report == {
        "distinct_grids_agree": True,
        "sms_agrees": False,
        "calls_agrees": True,
        "total_agrees": False,
    }
    assert collect_sorted_rows(
        full_result.table, "grid_id", "status", "total_a", "total_b"
    ) == [(2, "differs", 8.0, 10.0)]
    assert all(filtered_result.report.values())
    assert filtered_result.table.isEmpty()


@pytest.mark.parametrize(("cells", "unique"), [((1, 2), True), ((1, 1), False)])
def test_duplicate_key_check_reports_uniqueness(spark, tmp_path, cells, unique):
    raw_df = table(spark, "raw_activity", [record(cell=cell) for cell in cells])
    assert find_repeated_keys(spark, raw_df, tmp_path).report["key_is_unique"] is unique
