"""Test that incremental daily jobs match a full rebuild and process only new data."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridtide.errors import DataQualityError, MissingInputError
from gridtide.functions.times import utc_now
from gridtide.operators.cleaning import clean_records
from gridtide.plans import daily_scoring
from gridtide.plans.activity_batch import run_activity_batch
from gridtide.plans.clean_layer import refresh_clean_layer
from gridtide.plans.daily_run import run_day
from gridtide.plans.ingestion import route_deliveries
from gridtide.plans.retention import apply_retention
from gridtide.sinks.releases import OutputFolder
from gridtide.sources.daily_files import read_records
from gridtide.sources.tables import read_table
from gridtide.streaming.raw_zone import land_events
from tests.builders import (
    at,
    cell_map,
    daily_file_name,
    read_file_contents,
    hourly_table,
    record,
    collect_sorted_rows,
    table,
    unreadable,
    write_daily_file,
)


def csv_line(day: int, hour: int = 0, amount: int = 1) -> str:
    return f"2024-03-{day} {hour:02d}:00:00,1,214,,,,,{amount}"


def test_clean_layer_processes_each_file_once_including_late_arrivals(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    clean_dir = tmp_path / "layer"
    write_daily_file(raw_dir, daily_file_name(11), csv_line(11), csv_line(11))
    write_daily_file(
        raw_dir,
        daily_file_name(12),
        csv_line(12),
        csv_line(11),
        csv_line(10, amount=-1),
    )
    updated_dates = refresh_clean_layer(spark, raw_dir, clean_dir).report[
        "dates_by_file_day"
    ]
    assert updated_dates == {
        "2024-03-11": [date(2024, 3, 11)],
        "2024-03-12": [date(2024, 3, 11), date(2024, 3, 12)],
    }
    with unreadable(list(raw_dir.iterdir())):
        write_daily_file(raw_dir, daily_file_name(11, "late"), csv_line(11))
        reports = [
            refresh_clean_layer(spark, raw_dir, clean_dir).report["dates_by_file_day"]
            for _ in range(2)
        ]
    assert reports == [{"2024-03-11": [date(2024, 3, 11)]}, {}]
    assert collect_sorted_rows(
        read_table(spark, clean_dir / "clean_activity")
    ) == collect_sorted_rows(clean_records(read_records(spark, raw_dir)))


def test_scoring_resumes_from_failed_date_without_appending_duplicates(
    spark, tmp_path, monkeypatch
):
    history_df = hourly_table(spark, {1: [5.0]})
    models_df = table(spark, "risk_models", [("1", at(0), 2.0, *[0.0] * 6)])
    raw_df = table(
        spark, "raw_activity", [record(f"2024-03-0{day} 00:00:00") for day in (4, 5, 6)]
    )
    validate = daily_scoring.validate_scores

    def fail_validation_on_second_date(scores_df):
        return validate(scores_df.union(scores_df.filter("day(ts) = 6")))

    with monkeypatch.context() as patch, pytest.raises(DataQualityError):
        patch.setattr(daily_scoring, "validate_scores", fail_validation_on_second_date)
        daily_scoring.score_new_days(spark, raw_df, history_df, models_df, tmp_path)
    results = [
        daily_scoring.score_new_days(spark, raw_df, history_df, models_df, tmp_path)
        for _ in range(2)
    ]
    assert [result.report["dates"] for result in results] == [[date(2024, 3, 6)], []]
    assert collect_sorted_rows(
        results[1].table, "ts", "anomaly_score", "attention_rank"
    ) == [(at(24), 2.0, 1), (at(48), 0.5, 1)]
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "features"), "activity_growth"
    ) == [(0.5,), (2.0,)]
    assert (
        daily_scoring.score_new_days(
            spark, raw_df.limit(0), history_df, models_df, tmp_path / "none"
        ).table.count()
        == 0
    )
    with pytest.raises(MissingInputError, match="no saved model"):
        daily_scoring.score_new_days(
            spark, raw_df, history_df, models_df.limit(0), tmp_path
        )


def test_retention_archives_once_and_lists_removable_paths_without_deleting(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    work_dir = tmp_path / "work"
    archive_dir = tmp_path / "archive"
    valid_file = write_daily_file(landing_dir, daily_file_name(11), csv_line(11))
    invalid_file = write_daily_file(landing_dir, daily_file_name(12), "junk")
    route_deliveries(spark, landing_dir, work_dir / "raw_zone")
    write_daily_file(landing_dir, daily_file_name(13), csv_line(13))
    superseded_release, _ = (
        OutputFolder(spark, work_dir / "activity")
        .publish("numbers", spark.range(1))
        .path
        for _ in range(2)
    )
    original_contents = read_file_contents(tmp_path, "*")

    def run_retention(days_ahead: int) -> set[Path]:
        result = apply_retention(
            spark,
            landing_dir,
            work_dir,
            archive_dir,
            utc_now() + timedelta(days=days_ahead),
        )
        return {Path(path.removeprefix("file:")) for (path,) in result.table.collect()}

    assert run_retention(89) == {valid_file, invalid_file, Path(superseded_release)}
    assert run_retention(91) == {
        valid_file,
        invalid_file,
        Path(superseded_release),
        *work_dir.rglob(daily_file_name(12)),
    }
    (archived_file,) = read_file_contents(archive_dir, "*")
    original_mtime_ns = archived_file.stat().st_mtime_ns
    run_retention(92)
    assert (read_file_contents(archive_dir, "*"), archived_file.stat().st_mtime_ns) == (
        {archived_file: invalid_file.read_bytes()},
        original_mtime_ns,
    )
    assert read_file_contents(tmp_path, "*").items() >= original_contents.items()
