"""Test ingestion validation and routing with files on disk. The malformed lines are synthetic."""

import os

import pytest

from gridtide.errors import MissingInputError
from gridtide.operators.cleaning import clean_records
from gridtide.operators.rollups import hourly_summary
from gridtide.plans import ingestion
from gridtide.plans.hourly_table import add_accepted_files
from gridtide.plans.ingestion import (
    INGESTION_LOG,
    read_unchecked_records,
    route_deliveries,
)
from gridtide.schema import DAILY_FILE_HEADER
from gridtide.sinks.releases import OutputFolder
from gridtide.sources.daily_files import read_records
from gridtide.sources.landing import read_landing
from gridtide.sources.tables import read_hourly
from tests.builders import (
    VALID_LINE,
    at,
    daily_file_name,
    read_file_contents,
    collect_sorted_rows,
    table,
    unreadable,
    write_daily_file,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def zone(tmp_path):
    return tmp_path / "zone"


def read_routed_files(zone, route: str) -> list[bytes]:
    return [
        content
        for path, content in read_file_contents(zone, "*.csv").items()
        if route in path.parts
    ]


def test_logs_rejection_reasons_and_accepts_only_valid_files(spark, landing, zone):
    valid_file = write_daily_file(landing, daily_file_name(1), VALID_LINE)
    write_daily_file(
        landing,
        daily_file_name(2),
        VALID_LINE,
        header=DAILY_FILE_HEADER.removesuffix(",internet"),
    )
    write_daily_file(
        landing,
        daily_file_name(3),
        "never,1,214,1,2,3,4,5",
        "2024-03-12 00:00:00,1,214,-1,2,3,4,5",
    )
    write_daily_file(landing, daily_file_name(4), "2024-03-12 00:00:00,,214,1,2,3,4,5")
    write_daily_file(
        landing, daily_file_name(5), "2024-03-12 00:00:00,1,214,-1,abc,3,4,5"
    )
    write_daily_file(
        landing, daily_file_name(6), *["2024-03-12 00:00:00,1,214,1,2,3,abc,5"] * 2
    )
    write_daily_file(landing, daily_file_name(7))
    (landing / daily_file_name(8)).touch()
    write_daily_file(landing, "sms-call-internet-abc (copy).csv", VALID_LINE)
    (landing / "abc-grid.geojson").write_text("{}")
    original_contents = read_file_contents(landing, "*")

    result = route_deliveries(spark, landing, zone)

    schema_error = f"Schema mismatch: the header must be {DAILY_FILE_HEADER}"
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result.table, "filename", "status", "row_count", "reason"
        )
    ] == [
        ("VALID", 1, "All checks passed"),
        ("REJECTED", 0, schema_error),
        ("REJECTED", 2, "Malformed timestamps: 1"),
        ("REJECTED", 1, "Missing CellID: 1"),
        ("REJECTED", 1, "Negative activity values in smsin: 1"),
        ("REJECTED", 2, "Non-numeric values in callout: 2"),
        ("REJECTED", 0, "The file has zero data rows"),
        ("REJECTED", 0, schema_error),
    ]
    assert result.report == {"deliveries": {"VALID": 1, "REJECTED": 7}}
    assert read_routed_files(zone, "accepted") == [valid_file.read_bytes()]
    assert len(read_routed_files(zone, "quarantine")) == 7
    assert read_file_contents(landing, "*") == original_contents


def test_duplicate_filename_is_quarantined_and_original_is_preserved(
    spark, landing, zone
):
    original_content = write_daily_file(
        landing, daily_file_name(1), VALID_LINE
    ).read_bytes()
    route_deliveries(spark, landing, zone)
    for mtime in (2_000_000_000, 2_000_000_001):
        os.utime(
            write_daily_file(landing, daily_file_name(1), VALID_LINE, VALID_LINE),
            (mtime, mtime),
        )
        route_deliveries(spark, landing, zone)

    log_df = OutputFolder(spark, zone).read(INGESTION_LOG)
    assert [
        status for _, status in collect_sorted_rows(log_df, "arrived_at", "status")
    ] == ["VALID", "DUPLICATE", "DUPLICATE"]
    assert read_routed_files(zone, "accepted") == [original_content]
    assert len(read_routed_files(zone, "quarantine")) == 2


def test_file_added_manually_to_raw_zone_is_treated_as_accepted(spark, landing, zone):
    write_daily_file(zone, daily_file_name(1), VALID_LINE)
    write_daily_file(landing, daily_file_name(1), VALID_LINE)
    write_daily_file(landing, daily_file_name(2), VALID_LINE)
    assert route_deliveries(spark, landing, zone).report == {
        "deliveries": {"DUPLICATE": 1, "VALID": 1}
    }
    assert collect_sorted_rows(read_records(spark, zone), "source_file") == [
        (daily_file_name(1),),
        (daily_file_name(2),),
    ]


def test_files_are_routed_and_logged_exactly_once_after_restart(
    spark, landing, zone, monkeypatch
):
    write_daily_file(landing, daily_file_name(1), VALID_LINE)
    route_files = ingestion._route_files

    def fail_after_routing(*args):
        route_files(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingestion, "_route_files", fail_after_routing)
        route_deliveries(spark, landing, zone)

    assert route_deliveries(spark, landing, zone).report == {"deliveries": {"VALID": 1}}
    assert route_deliveries(spark, landing, zone).report == {"deliveries": {}}
    assert OutputFolder(spark, zone).read(INGESTION_LOG).count() == 1
    assert read_records(spark, zone).count() == 1


def test_accepted_and_quarantined_files_are_byte_identical_to_source(
    spark, landing, zone
):
    valid_csv = f"{DAILY_FILE_HEADER}\n{VALID_LINE}\n".encode()
    accepted = [
        valid_csv.replace(b"\n", b"\r\n"),
        b"\xef\xbb\xbf" + valid_csv,
        valid_csv.rstrip(),
        b"\n" + valid_csv,
    ]
    rejected = [
        *(content + b"\r\n\xff junk" for content in accepted),
        b"\xef\xbb\xbf",
        b"\n",
    ]
    for day, content in enumerate(accepted + rejected, 1):
        (landing / daily_file_name(day)).write_bytes(content)
    route_deliveries(spark, landing, zone)
    assert (
        read_routed_files(zone, "accepted"),
        sorted(read_routed_files(zone, "quarantine")),
    ) == (accepted, sorted(rejected))
    records = collect_sorted_rows(read_records(spark, zone), "source_file", "internet")
    assert records == [(daily_file_name(day), 5.0) for day in (1, 2, 3, 4)]


def test_file_modified_after_validation_is_not_accepted(
    spark, landing, zone, monkeypatch
):
    write_daily_file(landing, daily_file_name(1), VALID_LINE)
    route_files = ingestion._route_files

    def overwrite_before_routing(*args):
        write_daily_file(landing, daily_file_name(1), "junk")
        route_files(*args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="was rewritten"
    ):
        patch.setattr(ingestion, "_route_files", overwrite_before_routing)
        route_deliveries(spark, landing, zone)
    assert route_deliveries(spark, landing, zone).report == {
        "deliveries": {"REJECTED": 1}
    }


def test_large_file_is_validated_across_partitions_and_written_as_single_file(
    spark, landing, zone, settings
):
    lines = [
        f"2024-03-12 00:00:00,{cell},214,{'1' * (cell % 9)},,,,5"
        for cell in range(3000)
    ]
    original_file = write_daily_file(landing, daily_file_name(1), *lines)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
        }
    )

    ordered_lines = [
        text
        for _, text in collect_sorted_rows(
            read_landing(spark, landing), "line_no", "line_text"
        )
    ]
    assert ordered_lines == [DAILY_FILE_HEADER, *lines]
    sparsely_numbered_rows = [
        (daily_file_name(1), at(0), 10_000 * index, text)
        for index, text in enumerate(ordered_lines)
    ]
    for source, target in (
        (landing, zone / "a"),
        (table(spark, "landing_lines", sparsely_numbered_rows[::-1]), zone / "b"),
    ):
        route_deliveries(spark, source, target)
        assert read_routed_files(target, "accepted") == [original_file.read_bytes()]
        assert collect_sorted_rows(read_records(spark, target), "cellid") == [
            (cell,) for cell in range(3000)
        ]


def test_routed_files_are_not_read_again(spark, landing, zone):
    write_daily_file(landing, daily_file_name(1), VALID_LINE)
    log_df = route_deliveries(spark, landing, zone).table
    write_daily_file(landing, daily_file_name(2), VALID_LINE)
    with unreadable([landing / daily_file_name(1)]):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_landing(spark, landing).collect()
        assert collect_sorted_rows(
            log_df.union(route_deliveries(spark, landing, zone).table), "status"
        ) == [("VALID",), ("VALID",)]


def test_incremental_load_of_accepted_files_matches_full_rebuild(
    spark, landing, zone, tmp_path
):
    def make_line(day: int) -> str:
        return VALID_LINE.replace("03-12", f"03-{day}")

    updated_days = []
    for day, lines in (
        (11, [make_line(11)]),
        (12, [make_line(12)]),
        (13, [make_line(13), make_line(12)]),
    ):
        write_daily_file(landing, daily_file_name(day), *lines)
        route_deliveries(spark, landing, zone)
        updated_days += [
            [
                date.day
                for date in add_accepted_files(spark, zone, tmp_path / "hourly").report[
                    "dates"
                ]
            ]
        ]
    assert updated_days == [[11], [12], [12, 13]]
    assert add_accepted_files(spark, zone, tmp_path / "hourly").report == {"dates": []}
    rebuilt_df = hourly_summary(clean_records(read_records(spark, zone)))
    assert collect_sorted_rows(
        read_hourly(spark, tmp_path / "hourly"), *rebuilt_df.columns
    ) == collect_sorted_rows(rebuilt_df)


def test_empty_landing_directory_routes_no_files(spark, landing, zone):
    assert route_deliveries(spark, landing, zone).table.count() == 0


def test_unvalidated_files_are_parsed_permissively(spark, landing):
    filename = "sms-call-internet-a+b (100%).csv"
    write_daily_file(
        landing, filename, "", "soon,c17,214,1e2,abc,,4,5,extra", header="any header"
    )
    expected = ("soon", None, 214, 100.0, None, None, 4.0, 5.0)
    assert collect_sorted_rows(read_unchecked_records(spark, landing)) == [
        (filename, *expected, None, None)
    ]
    assert collect_sorted_rows(read_records(spark, landing)) == [(*expected, filename)]


@pytest.mark.parametrize("read", [read_unchecked_records, read_records])
def test_read_fails_when_no_filename_matches_pattern(spark, landing, read):
    write_daily_file(landing, "notes.csv", VALID_LINE)
    with pytest.raises(MissingInputError, match="no file named"):
        read(spark, landing)
