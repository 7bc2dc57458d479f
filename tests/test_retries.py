"""Test that retrying tasks that fail midway, as on executor loss, leaves results and reported metrics unchanged."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridtide.plans.activity_batch import run_activity_batch
from gridtide.plans.alerting import export_alerts
from gridtide.plans.clean_layer import CLEAN_RECORDS
from gridtide.plans.ingestion import route_deliveries
from gridtide.queries.inputs import load_cells, load_hourly, load_raw
from gridtide.sinks.database import Database
from gridtide.sources.tables import load_table, read_table
from tests.builders import read_file_contents
from tests.comparison import assert_same_rows


@pytest.fixture
def flaky(settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})

    def fail_first_attempts(df: DataFrame) -> DataFrame:
        def yield_then_fail(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("this task is meant to fail")

        return df.mapInArrow(yield_then_fail, df.schema)

    return fail_first_attempts


def test_batch_counts_and_writes_each_record_once_on_retry(
    spark, awkward_tables, tmp_path, flaky
):
    raw = load_raw(spark, awkward_tables)
    cells = load_cells(spark, awkward_tables)
    baseline = run_activity_batch(spark, raw, cells, tmp_path / "calm")
    retried = run_activity_batch(spark, flaky(raw), cells, tmp_path / "retried")
    assert retried.report == baseline.report
    assert (
        read_table(spark, tmp_path / "retried" / CLEAN_RECORDS).count()
        == baseline.report["clean_rows"]
    )
    assert_same_rows(retried.table.toArrow(), baseline.table.toArrow())


def test_ingestion_routes_each_line_once_on_retry(
    spark, awkward_tables, tmp_path, flaky
):
    lines = load_table(spark, awkward_tables, "landing_lines")
    baseline = route_deliveries(spark, lines, tmp_path / "calm")
    retried = route_deliveries(spark, flaky(lines), tmp_path / "retried")
    assert retried.report == baseline.report
    assert (
        list(read_file_contents(retried.path, "*.csv").values())
        == list(read_file_contents(baseline.path, "*.csv").values())
        != []
    )


def test_alert_report_is_unchanged_on_retry(spark, awkward_tables, tmp_path, flaky):
    hourly = load_hourly(spark, awkward_tables)
    assert (
        export_alerts(spark, flaky(hourly), tmp_path).report
        == export_alerts(spark, hourly, tmp_path).report
    )


def test_database_insert_writes_no_duplicates_on_retry(spark, flaky):
    database = Database(Database.embedded(spark).url, connections=2, batch_size=10)
    staging_table = database.stage_table("numbers", flaky(spark.range(0, 1000, 1, 2)))
    assert database.read_table(spark, staging_table, "id", 0, 1000).count() == 1000
