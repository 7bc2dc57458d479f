"""Spatial analysis of neighbouring cells. Neighbours are distinct cells whose shapes share a vertex.

On a valid map only a few cells share a vertex, but a placeholder geometry can put any number of cells
on one vertex. These operators never enumerate the pairs of cells at such a vertex.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.geometry import LATITUDE, LONGITUDE
from gridtide.functions.labels import first_label
from gridtide.functions.measures import sum_or_zero
from gridtide.functions.times import plus_hours, time_literal
from gridtide.operators.anomalies import find_anomaly_episodes, is_anomalous
from gridtide.operators.components import build_star_edges, with_component
from gridtide.operators.frames import filter_at_time
from gridtide.operators.geography import deduplicate_cells
from gridtide.operators.skew import find_hot_keys, join_salted
from gridtide.schema import HOURLY_KEY
from gridtide.sinks.scratch import materialize

_POINT_COLUMNS = ["longitude", "latitude"]


def _cell_vertices(cells: DataFrame) -> DataFrame:
    """Return one row per distinct vertex of each cell's shape."""
    points = deduplicate_cells(cells).select(
        "grid_id", F.explode("shape").alias("point")
    )
    point = F.col("point")
    return points.select(
        "grid_id",
        point[LONGITUDE].alias("longitude"),
        point[LATITUDE].alias("latitude"),
    ).distinct()


def _shared_vertex_groups(cells: DataFrame) -> DataFrame:
    """Return one row per cell and ``contact`` (a group of cells sharing a vertex), with the cell's ``larger`` groups.

    Two cells may share several groups. The pair is counted only in the largest, the one where their ``larger`` arrays
    are disjoint. High-cardinality groups sort first, so their ``larger`` arrays are short and have few distinct values.
    """
    vertices = _cell_vertices(cells)
    hashes = (F.bit_xor(F.xxhash64("grid_id", F.lit(seed))) for seed in range(2))
    fingerprint = F.array(F.count("*"), F.min("grid_id"), F.max("grid_id"), *hashes)
    shared_vertices = (
        vertices.groupBy(*_POINT_COLUMNS)
        .agg(fingerprint.alias("contact"))
        .filter(F.col("contact")[0] > 1)
    )
    sorted_groups = F.sort_array(F.collect_set("contact"), asc=False)
    cell_groups = (
        vertices.join(materialize(shared_vertices), _POINT_COLUMNS)
        .groupBy("grid_id")
        .agg(sorted_groups.alias("contacts"))
    )
    return cell_groups.select(
        "*", F.posexplode("contacts").alias("place", "contact")
    ).select(
        "grid_id", "contact", F.slice("contacts", 1, F.col("place")).alias("larger")
    )


def _score_magnitude_bucket() -> Column:
    """Bucket anomalous scores on a log scale, so that scores in a bucket are within a factor of 1000 of each other."""
    return F.when(is_anomalous(), F.floor(F.log(1000.0, "anomaly_score")))


def _neighbour_partial_aggregates(
    anomalies: DataFrame, scores: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return partial aggregates over the neighbours of each anomalous cell-hour, counting each neighbour once.

    Scores are summed per vertex group, only for hours in which one of its cells is anomalous. Each magnitude bucket
    is summed separately to avoid catastrophic cancellation when a cell's own score is subtracted.
    """
    vertex_groups = materialize(_shared_vertex_groups(cells))
    hot_keys = find_hot_keys(vertex_groups, "contact")
    anomaly_groups = anomalies.join(vertex_groups, "grid_id")
    member_hours = join_salted(
        vertex_groups,
        anomaly_groups.select("contact", "ts").distinct(),
        "contact",
        "grid_id",
        hot=hot_keys,
    )
    group_totals = (
        member_hours.join(scores, list(HOURLY_KEY))
        .groupBy(
            "contact",
            "ts",
            F.col("larger").alias("their_larger"),
            _score_magnitude_bucket().alias("magnitude"),
        )
        .agg(F.count("*").alias("cells"), F.sum("anomaly_score").alias("total"))
    )
    joined = join_salted(
        anomaly_groups, group_totals, ["contact", "ts"], "grid_id", hot=hot_keys
    )
    includes_self = (F.col("larger") == F.col("their_larger")) & F.col(
        "magnitude"
    ).eqNullSafe(_score_magnitude_bucket())
    neighbour_count = F.col("cells") - includes_self.cast("int")
    neighbour_sum = F.nanvl(
        F.col("total") - F.when(includes_self, F.col("anomaly_score")).otherwise(0.0),
        F.col("total"),
    )
    return joined.filter(
        ~F.arrays_overlap("larger", "their_larger") & (neighbour_count > 0)
    ).select(
        *HOURLY_KEY,
        neighbour_count.alias("neighbours"),
        F.when(F.isnotnull("magnitude"), neighbour_count).alias("anomalous_neighbours"),
        neighbour_sum.alias("score_sum"),
    )


def classify_spillover(scored: DataFrame, cells: DataFrame) -> DataFrame:
    """Classify each anomalous cell-hour as localized or area-wide, based on whether any neighbour is also anomalous."""
    scores = materialize(
        scored.select(*HOURLY_KEY, "anomaly_score").filter(
            F.col("anomaly_score").isNotNull()
        )
    )
    anomalies = scores.filter(is_anomalous())
    neighbour_stats = (
        anomalies.unionByName(
            _neighbour_partial_aggregates(anomalies, scores, cells),
            allowMissingColumns=True,
        )
        .groupBy(*HOURLY_KEY)
        .agg(
            F.max("anomaly_score").alias("anomaly_score"),
            sum_or_zero("neighbours").cast("int").alias("neighbours"),
            sum_or_zero("anomalous_neighbours")
            .cast("int")
            .alias("anomalous_neighbours"),
            F.try_divide(F.sum("score_sum"), F.sum("neighbours")).alias(
                "mean_neighbour_score"
            ),
        )
    )
    patterns = {
        "unknown": F.col("neighbours") == 0,
        "area_wide": F.col("anomalous_neighbours") > 0,
    }
    return neighbour_stats.withColumn("pattern", first_label(patterns, "localized"))


def find_incidents(scored: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per connected component of anomalous cell-hours that are adjacent in space or time.

    Each cell's consecutive anomalous hours are merged into episodes first, and only episodes become graph nodes.
    """
    episodes = materialize(
        find_anomaly_episodes(scored).withColumn(
            "episode", F.monotonically_increasing_id()
        )
    )
    episode_hours = episodes.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("hours") - 1))
    ).select(
        "episode", "grid_id", plus_hours(F.col("start_ts"), F.col("step")).alias("ts")
    )
    edges = build_star_edges(
        episode_hours.join(_cell_vertices(cells), "grid_id"),
        "episode",
        [*_POINT_COLUMNS, "ts"],
    )
    first_episode = F.min(F.struct("start_ts", "grid_id"))
    return (
        with_component(episodes, "episode", edges)
        .groupBy("component")
        .agg(
            first_episode["start_ts"].alias("start_ts"),
            first_episode["grid_id"].alias("first_grid_id"),
            F.max("end_ts").alias("end_ts"),
            F.count_distinct("grid_id").alias("grids"),
            F.sum("hours").alias("grid_hours"),
            F.max("peak_score").alias("peak_score"),
        )
        .drop("component")
    )


def find_contiguous_zones(
    hourly: DataFrame, cells: DataFrame, as_of: datetime | None, threshold: float | None
) -> DataFrame:
    """Assign each cell with activity at or above ``threshold`` at ``as_of`` to a contiguous zone of such cells."""
    current_activity = filter_at_time(hourly, time_literal(as_of))
    high_activity = current_activity.filter(
        F.col("total_activity") >= threshold
    ).select("grid_id", "total_activity")
    edges = build_star_edges(
        _cell_vertices(cells).join(high_activity, "grid_id", "left_semi"),
        "grid_id",
        _POINT_COLUMNS,
    )
    zone_cells = materialize(with_component(high_activity, "grid_id", edges))
    zone_stats = zone_cells.groupBy("component").agg(
        F.min("grid_id").alias("zone_id"),
        F.count("*").alias("zone_grids"),
        F.sum("total_activity").alias("zone_activity"),
    )
    return zone_cells.join(materialize(zone_stats), "component").drop(
        "component", "total_activity"
    )
