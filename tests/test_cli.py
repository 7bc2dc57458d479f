import json

import pytest

from gridtide import cli
from gridtide.operators.alerts import AlertRules
from gridtide.streaming.events import Feed
from tests.builders import (
    VALID_LINE,
    daily_file_name,
    geojson_feature,
    geojson,
    square,
    write_daily_file,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def invoke_cli(*args) -> tuple[int, str]:
        return cli.main([str(arg) for arg in args]), capsys.readouterr().out

    return invoke_cli


def test_downstream_jobs_read_upstream_output(run, tmp_path, caplog):
    write_daily_file(
        tmp_path / "raw",
        daily_file_name(12),
        VALID_LINE,
        "2024-03-12 01:00:00,1,214,,,,,99",
    )
    (tmp_path / "abc-grid.geojson").write_text(
        geojson(geojson_feature(1, square(0, 0)))
    )
    input_args = ("--records", tmp_path / "raw", "--cell-map", tmp_path)
    exit_code, stdout = run("batch", *input_args, "--output", tmp_path / "batch")
    assert (exit_code, json.loads(stdout)["report"]["summary_rows"]) == (0, 2)
    hourly_path = tmp_path / "batch" / "hourly_summary"
    exit_code, stdout = run(
        "alerts",
        "--hourly",
        hourly_path,
        "--output",
        tmp_path / "alerts",
        "--high-factor",
        50,
    )
    assert (exit_code, json.loads(stdout)["report"]["alerts_by_type"]["ALL"]) == (0, 2)
    exit_code, stdout = run(
        "cell", "--hourly", hourly_path, "--grid-id", 1, "--as-of", "2024-03-12 00:30"
    )
    assert (exit_code, stdout.count("2024-03-12")) == (0, 1)
    assert run("hotspots", "--hourly", hourly_path.parent) == (1, "")
    assert (
        "add one of its tables: clean_activity, daily_totals, hourly_summary"
        in caplog.text
    )


def test_failed_job_returns_nonzero_exit_code(run, tmp_path, caplog):
    assert run(
        "batch", "--records", tmp_path, "--cell-map", tmp_path, "--output", tmp_path
    ) == (1, "")
    assert "no file named" in caplog.text
    assert run(
        "stream-hours", "--folder", tmp_path / "absent", "--output", tmp_path
    ) == (1, "")


def test_query_prints_results(run, sample_tables):
    exit_code, stdout = run(
        "query", "--name", "current_hotspots", "--data", sample_tables
    )
    assert (exit_code, stdout.count("high_activity")) == (0, 10)


def test_model_info_describes_saved_model(run, sample_tables):
    exit_code, stdout = run(
        "model-info", "--model", f"{sample_tables}/risk_models.parquet"
    )
    assert (exit_code, stdout.count("logistic")) == (0, 6)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"gridtide {job}" in capsys.readouterr().out


def test_grouped_options_are_parsed_into_config_objects(spark):
    argv = "stream-spikes --folder in --files-per-batch 3 --output out --spike-factor 2".split()
    job_args = cli._build_job_arguments(
        cli.JOBS["stream-spikes"], cli.build_parser().parse_args(argv), spark
    )
    assert list(job_args.values()) == [
        spark,
        Feed("in", 3),
        "out",
        None,
        AlertRules(spike_factor=2.0),
    ]
