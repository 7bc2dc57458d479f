"""Rule-based alerts that compare a busy cell's hourly activity with its median and its previous hour."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.labels import is_true, conditional_labels, map_codes
from gridtide.functions.measures import sum_or_zero
from gridtide.operators.frames import figures, fill_missing_labels
from gridtide.operators.medians import with_leave_one_out_median
from gridtide.operators.periods import with_numeric_time
from gridtide.operators.quantiles import exact_quantile, exact_quantiles
from gridtide.operators.ranking import top_n
from gridtide.operators.skew import repartition_by_size
from gridtide.sinks.scratch import materialize

HIGH_ACTIVITY = "HIGH_ACTIVITY"
ACTIVITY_DROP = "ACTIVITY_DROP"
ACTIVITY_SPIKE = "ACTIVITY_SPIKE"
ALERT_TYPES = (HIGH_ACTIVITY, ACTIVITY_DROP, ACTIVITY_SPIKE)


@dataclass(frozen=True)
class AlertRules:
    """Thresholds for the three alert rules, and the quantile of cell totals below which alerts are suppressed."""

    high_factor: float = 2.0
    drop_factor: float = 0.5
    spike_factor: float = 1.5
    floor_quantile: float = 0.25

    def against_baseline(self, current: Column, baseline: Column) -> dict[str, Column]:
        return {
            HIGH_ACTIVITY: current > self.high_factor * baseline,
            ACTIVITY_DROP: current < self.drop_factor * baseline,
        }

    def against_previous(self, current: Column, previous: Column) -> dict[str, Column]:
        return {ACTIVITY_SPIKE: current > self.spike_factor * previous}

    def reasons(self) -> dict[str, str]:
        """Return the reason text exported with each alert type."""
        return {
            HIGH_ACTIVITY: f"Current activity exceeds {self.high_factor:g}x baseline",
            ACTIVITY_DROP: f"Current activity below {self.drop_factor:.0%} of baseline",
            ACTIVITY_SPIKE: f"Current activity increased more than {self.spike_factor - 1:.0%} from previous hour",
        }


DEFAULT_RULES = AlertRules()


def apply_activity_floor(
    hourly: DataFrame, rules: AlertRules = DEFAULT_RULES, period: Sequence[str] = ()
) -> DataFrame:
    """Return each cell's ``grid_total``, ``grid_hours``, ``floor_value`` and whether it meets the floor (``kept``).

    Low-activity cells routinely double their activity, so they are excluded from alerting. With ``period`` columns,
    such as the date, the floor is computed per period. The totals are materialized because recomputing a
    floating-point sum in a different order could change the last bit and drop the cell that defines the floor.
    """
    cells = materialize(
        hourly.groupBy(*period, "grid_id").agg(
            F.sum("total_activity").alias("grid_total"),
            F.count("*").alias("grid_hours"),
        )
    )
    if period:
        floors = exact_quantiles(cells, "grid_total", [rules.floor_quantile], by=period)
        cells = cells.join(
            floors.select(*period, F.col("quantile").alias("floor_value")), list(period)
        )
    else:
        floor = exact_quantile(cells, "grid_total", rules.floor_quantile)
        cells = cells.withColumn("floor_value", F.lit(floor).cast("double"))
    return cells.withColumn("kept", F.col("grid_total") >= F.col("floor_value"))


def with_rule_flags(
    hourly: DataFrame,
    cell_floors: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    period: Sequence[str] = (),
) -> DataFrame:
    """Add ``cell_median``, ``floor_value`` and a boolean column named after each alert type.

    Rows are retained for every cell in ``cell_floors``, so the flags can be computed alongside features and anomaly
    scores, reusing their median and sort order.
    """
    series_keys = ["grid_id", *period]
    floors = cell_floors.select(*series_keys, "floor_value", "kept")
    if period or "cell_median" not in hourly.columns:
        df = repartition_by_size(hourly, *series_keys).join(floors, series_keys)
        df = with_leave_one_out_median(df, series_keys, "cell_median", "cell_rows")
    else:
        df = hourly.join(floors, series_keys)
    current = F.col("total_activity")
    previous = F.lag(current).over(Window.partitionBy(*series_keys).orderBy("clock"))
    conditions = rules.against_baseline(
        current, F.col("cell_median")
    ) | rules.against_previous(current, F.col("previous"))
    flags = {
        name: F.col("kept") & is_true(condition)
        for name, condition in conditions.items()
    }
    return (
        with_numeric_time(df)
        .withColumn("previous", previous)
        .withColumns(flags)
        .drop("kept", "previous")
    )


def explode_alerts(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Explode each row into one row per triggered rule, with the rule name in ``alert_type``."""
    exploded = df.withColumn(
        "alert_type", F.explode(F.array(*conditional_labels(conditions)))
    )
    return exploded.filter(F.col("alert_type").isNotNull())


def generate_alerts(
    hourly: DataFrame,
    cell_floors: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    period: Sequence[str] = (),
) -> DataFrame:
    """Return one row per alert, up to three per cell-hour. A rule does not fire if its baseline is missing."""
    flagged = with_rule_flags(hourly, cell_floors.filter("kept"), rules, period)
    return explode_alerts(flagged, {name: F.col(name) for name in ALERT_TYPES}).select(
        "grid_id",
        "ts",
        "alert_type",
        F.col("total_activity").alias("current_activity"),
        F.col("cell_median").alias("baseline_activity"),
        "floor_value",
        map_codes(F.col("alert_type"), rules.reasons()).alias("reason"),
    )


def summarize_floor(cell_floors: DataFrame) -> dict:
    """Return the ``activity_floor`` and the total ``grid_hours`` of the cells eligible for alerting."""
    return figures(
        cell_floors.filter("kept"),
        activity_floor=F.max("floor_value"),
        grid_hours=sum_or_zero("grid_hours"),
    )


def summarize_alert_types(alerts: DataFrame, grid_hours: int) -> DataFrame:
    """Return the alert count, alerted cell count and alerts per cell-hour, by alert type and overall (``ALL``)."""
    per_cell = (
        alerts.withColumn("alert_type", F.explode(F.array("alert_type", F.lit("ALL"))))
        .groupBy("grid_id", "alert_type")
        .count()
    )
    counts = per_cell.groupBy("alert_type").agg(
        F.sum("count").alias("alert_count"), F.count("*").alias("alerted_grids")
    )
    hours = F.lit(grid_hours).cast("bigint")
    return fill_missing_labels(counts, "alert_type", [*ALERT_TYPES, "ALL"]).withColumns(
        {"grid_hours": hours, "alert_ratio": F.try_divide("alert_count", hours)}
    )


def most_alerted(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the cells with the most alerts."""
    counts = alerts.groupBy("grid_id").agg(F.count("*").alias("alert_count"))
    return top_n(counts, limit, F.desc("alert_count"), "grid_id")
