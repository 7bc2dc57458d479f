from datetime import date

import numpy as np
import pytest

from gridtide.operators import serving
from gridtide.operators.profiling import estimate_distinct_cells
from gridtide.queries.catalog import sql_definition
from gridtide.queries.records import approx_active_grids
from gridtide.queries.usage import approx_activity_thresholds
from tests.builders import at, hourly_table, collect_sorted_rows
from tests.comparison import connect


@pytest.fixture
def hourly(spark):
    return hourly_table(
        spark,
        {
            1: {0: 100, 23: 4, 24: 5000, 30: 4},
            2: {0: 10, 24: 3000, 30: 9000},
            3: {24: 8},
        },
    )


def test_serving_queries_support_as_of_timestamp(hourly):
    assert collect_sorted_rows(serving.overview(hourly, at(24))) == [
        (at(24), 8122.0, 3, 0, 1)
    ]
    assert collect_sorted_rows(
        serving.hotspots(hourly, at(24), limit=2), "rank", "grid_id"
    ) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(
        serving.movers_by_ratio(hourly, at(24)), "rank", "growth"
    ) == [(1, 300.0), (2, 50.0), (3, None)]
    assert collect_sorted_rows(
        serving.movers_by_growth(hourly, at(24), limit=1),
        "grid_id",
        "baseline_activity",
    ) == [(2, 10.0)]


def test_implied_baseline_is_null_when_activity_drops_to_zero(spark):
    movers = serving.movers_by_growth(hourly_table(spark, {1: {0: 4.0, 30: 0.0}}))
    assert collect_sorted_rows(movers, "growth", "baseline_activity") == [(-1.0, None)]


@pytest.mark.parametrize(
    ("severity", "cells"),
    [(None, [1, 2]), ("CRITICAL", [1]), ("High", [2]), ("medium", [])],
)
def test_severity_filter_is_case_insensitive_and_applied_after_limit(
    hourly, severity, cells
):
    assert collect_sorted_rows(
        serving.graded_alerts(hourly, at(24), 2, severity), "grid_id"
    ) == [(cell,) for cell in cells]


@pytest.mark.parametrize(
    ("filters", "hours"),
    [
        ({}, [23, 24, 30]),
        ({"as_of": at(23)}, [0, 23]),
        ({"on_date": date(2024, 3, 5)}, [24, 30]),
        ({"at_hour": 0}, [24]),
    ],
)
def test_cell_activity_defaults_to_last_24_hours_and_applies_filters(
    hourly, filters, hours
):
    assert [
        row.ts for row in serving.cell_activity(hourly, 1, **filters).collect()
    ] == list(map(at, hours))


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, tables):
    folder = request.getfixturevalue(tables)
    group_keys = {
        "grid_hour": "grid_id, ts",
        "grid_day": "grid_id, ts::DATE",
        "grid": "grid_id",
    }
    estimates = approx_activity_thresholds(spark, folder).collect()
    assert len(estimates) == 9
    for population, percentile, count, estimate in estimates:
        total_expr = "sum(sms_in + sms_out + call_in + call_out + internet_activity)"
        sql = (
            f"SELECT {total_expr} FROM hourly_history GROUP BY {group_keys[population]}"
        )
        values = np.array(connect(folder).sql(sql).fetchall())
        assert count == len(values)
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_approx_distinct_counts_are_close_to_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact_counts = connect(folder).sql(f"""
        SELECT activity_date, country_code, count(*), count(DISTINCT grid_id), count(DISTINCT (grid_id, ts))
        FROM ({sql_definition("clean_activity_records")}) WHERE country_code IS NOT NULL GROUP BY ALL ORDER BY ALL
        """)
    for approx_row, exact_row in zip(
        collect_sorted_rows(approx_active_grids(spark, folder)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    columns = (
        "0 AS activity_date",
        "1 AS country_code",
        "id DIV 3 AS grid_id",
        "id % 3 AS ts",
    )
    clean_df = spark.range(600_000).selectExpr(*columns)
    assert tuple(estimate_distinct_cells(clean_df).first())[3:] == pytest.approx(
        (200_000, 600_000), rel=0.05
    )
