from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from gridtide import filesystem
from gridtide.errors import DataQualityError, GridtideError, MissingInputError
from gridtide.functions.times import to_instant
from gridtide.plans.hourly_table import refresh_dates, upsert_hours
from gridtide.plans.quality import verify_hourly_table
from gridtide.schema import TOTALS
from gridtide.sinks.releases import OutputFolder
from gridtide.sinks.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_tables,
)
from gridtide.sources.tables import read_hourly
from tests.builders import (
    at,
    cell_map,
    read_file_contents,
    hourly_table,
    collect_sorted_rows,
)


def test_full_release_overwrites_and_incremental_release_appends(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    folder.publish("numbers", spark.range(1))
    folder.publish("numbers", spark.range(1, 2))
    with folder.release(addition=True) as release:
        release.write_table("numbers", spark.range(2, 3))
        assert collect_sorted_rows(folder.read("numbers")) == [(1,)]
    assert collect_sorted_rows(folder.read("numbers")) == [(1,), (2,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder.superseded()[0]}/numbers")
    ) == [(0,)]


def test_failed_release_is_not_visible_to_readers(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    with pytest.raises(InterruptedError), folder.release() as release:
        release.write_table("numbers", spark.range(1))
        raise InterruptedError
    with pytest.raises(MissingInputError):
        folder.read("numbers")


def test_release_is_rejected_after_concurrent_commit(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    with pytest.raises(GridtideError, match="another run"), folder.release(
        addition=True
    ):
        folder.publish("numbers", spark.range(1))
    assert len(folder.current()) == 1


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in (first, *materialize(spark.range(3)).inputFiles())
    )


def test_cleanup_removes_only_tables_created_in_scope(spark, tmp_path):
    retained_df = materialize(spark.range(1))
    with short_lived_tables(spark):
        (temp_file,) = materialize(retained_df.coalesce(1)).inputFiles()
    filesystem.remove_temporary_folder(spark, str(tmp_path))
    assert (
        filesystem.exists(spark, temp_file),
        retained_df.count(),
        tmp_path.exists(),
    ) == (False, 1, True)


def test_read_hourly_is_consistent_across_parquet_and_csv(spark, tmp_path):
    hourly = hourly_table(spark, {1: {0: 4.0, 146.5: 8.0}})
    stored = hourly.drop(*TOTALS).withColumnRenamed("ts", "timestamp")
    stored.write.csv(str(tmp_path / "text"), header=True)
    stored.withColumn("timestamp", to_instant("timestamp")).write.parquet(
        str(tmp_path / "instants")
    )
    hourly.write.partitionBy("grid_id").parquet(str(tmp_path / "by_cell"))
    for layout in ("text", "instants", "by_cell"):
        assert read_hourly(spark, tmp_path / layout).dtypes == hourly.dtypes
        assert collect_sorted_rows(
            read_hourly(spark, tmp_path / layout)
        ) == collect_sorted_rows(hourly)


def test_hourly_check_rejects_duplicate_keys_out_of_range_ids_and_negative_measures(
    spark,
):
    valid_df = hourly_table(spark, {1: [4.0, 8.0], 5: [0.0]})
    cells = cell_map(spark, {1: None, 9: None})
    assert set(verify_hourly_table(spark, valid_df, cells).report.values()) == {0}
    violations = {
        "keys_unique": {1: [4.0]},
        "ids_in_map_range": {10: [4.0]},
        "measures_valid": {2: [-4.0]},
    }
    for invariant, invalid_data in violations.items():
        with pytest.raises(DataQualityError, match=f"'{invariant}': 1"):
            verify_hourly_table(
                spark, valid_df.union(hourly_table(spark, invalid_data)), cells
            )


def test_refresh_replaces_date_partitions_without_modifying_existing_files(
    spark, tmp_path
):
    refresh_dates(spark, hourly_table(spark, {1: {0: 4.0, 24: 4.0, 25: 4.0}}), tmp_path)
    before = read_file_contents(tmp_path)
    for _ in range(2):
        result = refresh_dates(spark, hourly_table(spark, {2: {26: 8.0}}), tmp_path)
        assert result.report == {"dates": [date(2024, 3, 5)]}
        assert collect_sorted_rows(result.table, "grid_id", "ts", "refreshed") == [
            (1, at(0), False),
            (2, at(26), True),
        ]
    assert read_file_contents(tmp_path).items() >= before.items()
    assert {
        path.parent.name for path in read_file_contents(tmp_path).keys() - before.keys()
    } == {"activity_date=2024-03-05"}


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(spark, tmp_path):
    for total in (4.0, 8.0):
        refresh_dates(spark, hourly_table(spark, {1: [total]}), tmp_path)
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))
    assert collect_sorted_rows(read_hourly(spark, tmp_path), "total_activity") == [
        (8.0,)
    ]
    assert len(OutputFolder(spark, tmp_path).superseded()) == 1


def test_upsert_merges_by_key_and_is_idempotent(spark, tmp_path):
    upsert_hours(spark, hourly_table(spark, {1: {0: 4.0, 24: 4.0, 25: 4.0}}), tmp_path)
    updates = hourly_table(spark, {1: {25: 8.0, 26: 12.0}})
    merged = collect_sorted_rows(
        upsert_hours(spark, updates, tmp_path).table, "ts", "sms_in", "action"
    )
    assert merged == [
        (at(0), 1.0, "kept"),
        (at(24), 1.0, "kept"),
        (at(25), 2.0, "updated"),
        (at(26), 3.0, "inserted"),
    ]
    upsert_hours(spark, updates, tmp_path)
    assert collect_sorted_rows(read_hourly(spark, tmp_path), "ts", "sms_in") == [
        row[:2] for row in merged
    ]
    assert (
        sum(
            Path(path).parent.name.endswith("03-04")
            for path in read_file_contents(tmp_path)
        )
        == 1
    )


def test_upsert_with_duplicate_keys_leaves_table_unchanged(spark, tmp_path):
    stored = hourly_table(spark, {1: {0: 4.0, 24: 4.0}})
    refresh_dates(spark, stored, tmp_path)
    invalid_df = hourly_table(spark, {1: {0: 8.0, 24: 8.0}}).union(
        hourly_table(spark, {1: {24: 9.0}})
    )
    with pytest.raises(DataQualityError):
        upsert_hours(spark, invalid_df, tmp_path)
    assert collect_sorted_rows(
        read_hourly(spark, tmp_path), *stored.columns
    ) == collect_sorted_rows(stored)
