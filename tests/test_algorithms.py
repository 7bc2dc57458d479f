"""Test the distributed algorithms against single-process reference implementations."""

import random
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridtide.functions.measures import is_finite
from gridtide.operators.components import connected_components
from gridtide.operators.medians import (
    compute_expanding_medians,
    with_leave_one_out_median,
)
from gridtide.operators.quantiles import (
    describe_columns,
    exact_quantile,
    exact_quantiles,
)
from gridtide.operators.ranking import with_row_numbers, top_n
from gridtide.operators.skew import join_salted
from gridtide.operators.spatial import classify_spillover
from tests.builders import at, cell_map, hourly_table, collect_sorted_rows, square

SCORE_SCHEMA = "grid_id bigint, ts timestamp_ntz, anomaly_score double"


@pytest.mark.parametrize("bins", [4, 65_536])
def test_exact_quantiles_match_numpy_across_distributions(spark, bins):
    rng = np.random.default_rng(1)
    groups = {
        "one": np.array([3.0]),
        "tied": rng.integers(0, 3, 500).astype(float),
        "signed": np.append(rng.normal(size=500), [0.0, -0.0]),
        "narrow": 1e6 + rng.random(500) * 1e-6,
        "wide": 10.0 ** rng.uniform(-300, 300, 500),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in (*values, None, float("nan"), float("inf"))
    ]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), names=["name", "x"]))
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    quantiles = exact_quantiles(df, "x", probabilities, ["name"], bins).collect()
    actual = {(name, p): value for name, p, value in quantiles}
    expected = {
        (name, p): np.quantile(values, p)
        for name, values in groups.items()
        for p in probabilities
    }
    assert actual == pytest.approx(expected, rel=1e-15, abs=0)


def test_exact_quantile_returns_none_for_empty_input(spark):
    assert exact_quantile(spark.range(0), "id", 0.5) is None
    assert exact_quantile(spark.range(1), "id", 0.5) == 0.0


def test_exact_quantiles_exclude_null_group_keys(spark):
    rows = [(name, value) for name in ("a", None) for value in (1.0, 1.0001, 1.0002)]
    df = spark.createDataFrame(rows, "name string, x double")
    assert collect_sorted_rows(exact_quantiles(df, "x", [0.25], ["name"])) == [
        ("a", 0.25, pytest.approx(1.00005))
    ]


def test_describe_columns_computes_stats_over_finite_values(spark):
    rng = np.random.default_rng(2)
    invalid_values = [None, float("nan"), float("inf"), float("-inf")] * 200
    columns = {
        "signed": [*rng.normal(size=500), 0.0, -0.0],
        "narrow": [*(1e6 + rng.random(500))],
        "wide": [*(10.0 ** rng.uniform(-100, 100, 500))],
        "constant": [0.1] * 600,
        "one": [3.0],
        "none": [],
    }
    df = spark.createDataFrame(
        pa.table(
            {name: [*values, *invalid_values][:600] for name, values in columns.items()}
        )
    )
    actual = {
        name: stats
        for name, *stats in describe_columns(df, list(columns), "name").collect()
    }
    assert actual.pop("none") == [0, 600, *[None] * 7]
    assert actual.pop("one") == [1, 599, 3.0, None, *[3.0] * 5]
    for name, stats in actual.items():
        values, moments = (
            columns[name],
            df.filter(is_finite(name)).agg(F.avg(name), F.stddev_samp(name)).first(),
        )
        expected = [
            len(values),
            600 - len(values),
            *moments,
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        ]
        assert stats == pytest.approx(expected, rel=1e-9, abs=0)
    for empty_df in (df.limit(0), df.repartition("one").filter("one = 0")):
        assert collect_sorted_rows(describe_columns(empty_df, ["one"], "name")) == [
            ("one", 0, 0, *[None] * 7)
        ]


def test_leave_one_out_median_matches_reference_for_small_groups(spark):
    rng = random.Random(2)
    totals_by_cell = {
        cell: [float(rng.randrange(5)) for _ in range(1 + cell % 8)]
        for cell in range(80)
    }
    result_df = with_leave_one_out_median(
        hourly_table(spark, totals_by_cell), ["grid_id"], "median", "others"
    )
    assert collect_sorted_rows(result_df, "grid_id", "ts", "median", "others") == [
        (
            cell,
            at(hour),
            median(totals[:hour] + totals[hour + 1 :]) if totals[1:] else None,
            len(totals) - 1,
        )
        for cell, totals in totals_by_cell.items()
        for hour in range(len(totals))
    ]


def test_expanding_medians_preserve_state_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = random.Random(3)
    totals_by_cell = {
        cell: [float(rng.randrange(20)) for _ in range(size)]
        for cell, size in enumerate((16, 1, 100, 3, 60))
    }
    result_df = compute_expanding_medians(hourly_table(spark, totals_by_cell))
    assert collect_sorted_rows(
        result_df, "grid_id", "ts", "past_median", "bucket_median"
    ) == [
        (
            cell,
            at(hour),
            median(totals[:hour] or [None]),
            median(totals[hour % 24 : hour : 24] or [None]),
        )
        for cell, totals in totals_by_cell.items()
        for hour in range(len(totals))
    ]


@pytest.mark.parametrize("edges_per_block", [1, 50, 10_000])
def test_connected_components_handles_chains_stars_and_rings(
    spark, settings, monkeypatch, edges_per_block
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_block)})
    monkeypatch.setattr("gridtide.operators.components.BATCHES_PER_BLOCK", 1)
    ids = random.Random(4).sample(range(-(2**40), 2**40), 720)
    chain = ids[:300]
    ordered_chain = sorted(ids[300:500])
    star = ids[500:700]
    ring = ids[700:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ordered_chain, ordered_chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges += [(leaf, star[0]) for leaf in star] * 2
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    components = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    )
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, (chain, ordered_chain, star, ring))
    )
    assert all(component in nodes for component, nodes in components)


def test_spillover_deduplicates_neighbours_sharing_multiple_vertices(spark):
    rng = random.Random(5)
    vertices = {
        cell: {(float(int(rng.paretovariate(0.4))), 0.0) for _ in range(4)}
        for cell in range(120)
    }
    scores = {cell: float(rng.randrange(8)) for cell in vertices}
    scores_df = spark.createDataFrame(
        [(cell, at(0), score) for cell, score in scores.items()], SCORE_SCHEMA
    )
    result_df = classify_spillover(
        scores_df,
        cell_map(
            spark,
            {cell: [list(map(list, points))] for cell, points in vertices.items()},
        ),
    )
    neighbour_scores = {
        cell: [
            scores[other]
            for other in vertices
            if other != cell and vertices[other] & vertices[cell]
        ]
        for cell in vertices
    }
    assert collect_sorted_rows(
        result_df,
        "grid_id",
        "neighbours",
        "anomalous_neighbours",
        "mean_neighbour_score",
    ) == [
        (
            cell,
            len(values),
            sum(score > 3 for score in values),
            sum(values) / len(values) if values else None,
        )
        for cell, values in neighbour_scores.items()
        if scores[cell] > 3
    ]


def test_neighbour_mean_is_unaffected_by_extreme_own_score(spark):
    own_score_by_size = {2: 1e17, 16: 1e17, 17: 1e17, 40: float("inf")}
    members = [
        (100 * size + index, size)
        for size in own_score_by_size
        for index in range(size)
    ]
    rows = [
        (cell, at(0), 0.5 if cell % 100 else own_score_by_size[size])
        for cell, size in members
    ]
    cells_df = cell_map(spark, {cell: square(10 * size, 0) for cell, size in members})
    result_df = classify_spillover(spark.createDataFrame(rows, SCORE_SCHEMA), cells_df)
    assert collect_sorted_rows(result_df, "neighbours", "mean_neighbour_score") == [
        (size - 1, 0.5) for size in own_score_by_size
    ]


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(8000).selectExpr(
        "id", "CASE WHEN id % 10 > 0 THEN 6 WHEN id > 0 THEN id END AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = join_salted(skewed_df, lookup_df, "key", spread_by="id", how="left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("value"))
            .collect()
        )
        < 3000
    )


def test_spillover_avoids_pairwise_join_when_many_cells_share_geometry(spark):
    num_cells = 50_000
    scores_df = spark.range(num_cells).selectExpr(
        "id AS grid_id", "timestamp_ntz'2024-03-04' AS ts", "4d AS anomaly_score"
    )
    result_df = classify_spillover(
        scores_df, cell_map(spark, dict.fromkeys(range(num_cells), square(0, 0)))
    )
    assert result_df.groupBy(
        "neighbours", "mean_neighbour_score"
    ).count().collect() == [(num_cells - 1, 4.0, num_cells)]


def test_row_numbers_are_contiguous_across_buckets(spark):
    numbered_df = with_row_numbers(
        spark.range(0, 300, 3), "number", F.floor(F.sqrt("id")), "id", after=10
    )
    assert collect_sorted_rows(numbered_df) == list(enumerate(range(0, 300, 3), 11))


def test_top_n_requires_positive_limit(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_n(spark.range(3), 0, "id")
