"""Per-cell evidence, severity and map status for network operators."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.geometry import LATITUDE, LONGITUDE, box_centre
from gridtide.functions.labels import all_labels, first_label, is_true
from gridtide.functions.times import plus_hours, time_literal
from gridtide.operators.alerts import (
    ALERT_TYPES,
    HIGH_ACTIVITY,
    apply_activity_floor,
    generate_alerts,
    with_rule_flags,
)
from gridtide.operators.anomalies import is_anomalous, with_anomaly_scores
from gridtide.operators.features import features_at
from gridtide.operators.frames import filter_time_range, latest_time
from gridtide.operators.geography import cell_locations, deduplicate_cells
from gridtide.operators.risk import ATTENTION, HIGH, NORMAL
from gridtide.operators.serving import hotspots
from gridtide.sinks.scratch import materialize

# Maps each evidence type to the column that is null when it is missing. Severity requires all but the location.
_REQUIRED = {
    "current": "current_activity",
    "baseline": "baseline_activity",
    "anomaly": "anomaly_score",
    "status": "area_state",
}
_EVIDENCE = {**_REQUIRED, "location": "centroid_latitude"}


def _signals_at(hourly: DataFrame, as_of_ts: Column) -> DataFrame:
    """Return each cell's anomaly score and alerts at ``as_of_ts``, with a summary of its prior anomalies."""
    ts = F.col("ts")

    def current_value(name: str) -> Column:
        return F.max(F.when(ts == as_of_ts, F.col(name)))

    return (
        with_rule_flags(with_anomaly_scores(hourly), apply_activity_floor(hourly))
        .groupBy("grid_id")
        .agg(
            current_value("anomaly_score").alias("anomaly_score"),
            current_value("direction").alias("direction"),
            all_labels(
                {name: current_value(name) for name in sorted(ALERT_TYPES)}
            ).alias("rule_alerts"),
            F.count_if((ts < as_of_ts) & is_anomalous()).alias("prior_anomalies"),
            F.bool_or((ts == plus_hours(as_of_ts, -1)) & is_anomalous()).alias(
                "anomalous_hour_before"
            ),
        )
    )


def gather_evidence(
    hourly: DataFrame,
    cells: DataFrame,
    area_states: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row of evidence per cell at ``as_of``. Absent evidence is listed in ``missing``, never imputed."""
    as_of_ts = time_literal(as_of or latest_time(hourly))
    hourly = filter_time_range(hourly, None, as_of_ts)
    features = features_at(hourly, as_of_ts).withColumnsRenamed(
        {"total_activity": "current_activity", "earlier_mean": "baseline_activity"}
    )
    states = materialize(area_states.select("area", F.col("state").alias("area_state")))
    locations = cell_locations(cells).join(states, "area", "left")
    return (
        _signals_at(hourly, as_of_ts)
        .join(features, "grid_id", "left")
        .join(locations, "grid_id", "left")
        .select(
            "grid_id",
            as_of_ts.alias("as_of"),
            "current_activity",
            "baseline_activity",
            "activity_growth",
            "peak_ratio",
            "variability",
            "internet_share",
            "anomaly_score",
            "direction",
            "rule_alerts",
            "prior_anomalies",
            "anomalous_hour_before",
            "centroid_latitude",
            "centroid_longitude",
            "area_state",
            all_labels(
                {kind: F.col(column).isNull() for kind, column in _EVIDENCE.items()}
            ).alias("missing"),
        )
    )


def classify_severity(evidence: DataFrame) -> DataFrame:
    """Return each cell's ``severity``, or null if required evidence is missing.

    HIGH requires a HEALTHY area and an anomaly that coincides with an alert or follows one in the previous hour.
    """
    anomalous = F.col("anomalous")
    sustained = F.col("sustained")
    alerted = F.col("alerted")
    severity_conditions = {
        HIGH: anomalous & (alerted | sustained) & (F.col("area_state") == "HEALTHY"),
        ATTENTION: anomalous | alerted,
    }
    is_complete = ~F.arrays_overlap("missing", F.lit(list(_REQUIRED)))
    flags = {
        "anomalous": is_anomalous(),
        "sustained": is_anomalous() & F.col("anomalous_hour_before"),
        "alerted": F.array_size("rule_alerts") > 0,
    }
    return evidence.withColumns(flags).select(
        "grid_id",
        *flags,
        "area_state",
        F.when(is_complete, first_label(severity_conditions, NORMAL)).alias("severity")
    )


def map_statuses(
    hourly: DataFrame,
    cells: DataFrame,
    as_of: datetime | None = None,
    hotspot_count: int = 20,
) -> DataFrame:
    """Return the status and centre of each mapped cell that is a hotspot or has an alert at ``as_of``."""
    as_of = as_of or latest_time(hourly)
    hourly = filter_time_range(hourly, None, time_literal(as_of))
    alerts = generate_alerts(hourly, apply_activity_floor(hourly)).filter(
        F.col("ts") == time_literal(as_of)
    )
    alerts_and_hotspots = alerts.select("grid_id", "alert_type").unionByName(
        hotspots(hourly, as_of, hotspot_count).select("grid_id"),
        allowMissingColumns=True,
    )
    alert_type = F.col("alert_type")
    statuses = alerts_and_hotspots.groupBy("grid_id").agg(
        F.when(is_true(F.bool_or(alert_type == HIGH_ACTIVITY)), HIGH)
        .otherwise(ATTENTION)
        .alias("status"),
        F.bool_or(alert_type.isNull()).alias("is_hotspot"),
        F.count(alert_type).cast("int").alias("alert_count"),
    )
    centres = deduplicate_cells(cells).select(
        "grid_id",
        box_centre(F.col("shape"), LONGITUDE).alias("centre_longitude"),
        box_centre(F.col("shape"), LATITUDE).alias("centre_latitude"),
    )
    return statuses.join(centres, "grid_id")
