"""Training and test examples: a cell's features at one hour, labelled with the next hour's outcome."""

from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.concurrency import run_concurrently
from gridtide.functions.labels import is_true
from gridtide.functions.times import plus_hours, time_literal
from gridtide.operators.alerts import (
    HIGH_ACTIVITY,
    apply_activity_floor,
    with_rule_flags,
)
from gridtide.operators.checks import require
from gridtide.operators.features import with_features
from gridtide.operators.frames import figures
from gridtide.operators.periods import RelativeTimeRange, with_numeric_time
from gridtide.operators.quantiles import exact_quantile
from gridtide.schema import FEATURES
from gridtide.sinks.scratch import materialize


@dataclass(frozen=True)
class LabellingConfig:
    """Settings for the high-activity threshold and the train/test cutoff.

    The threshold is the ``high_quantile`` of all totals. With ``threshold_from_train``, only totals before
    the cutoff are used, so test data cannot leak into the label. The cutoff, ``cut``, defaults to the start
    of the day containing the point ``train_share`` of the way from the first label timestamp to the last.
    """

    high_quantile: float = 0.75
    threshold_from_train: bool = False
    train_share: float = 0.7
    cut: datetime | None = None

    def threshold_of(self, hourly: DataFrame) -> float | None:
        return exact_quantile(hourly, "total_activity", self.high_quantile)

    def cut_between(
        self, first: datetime | None, last: datetime | None
    ) -> datetime | None:
        if self.cut is not None or first is None:
            return self.cut
        return datetime.combine(
            (first + (last - first) * self.train_share).date(), time.min
        )


DEFAULT_LABELLING = LabellingConfig()


@dataclass(frozen=True)
class Examples:
    """Materialized examples with a ``split`` column, the name of their binary label, and its threshold."""

    rows: DataFrame
    label: str
    threshold: float | None = None

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")


def with_next_hour(rows: DataFrame, outcome: str = "total_activity") -> DataFrame:
    """Add the timestamp and ``outcome`` of the cell's row exactly one hour later, or nulls if there is none.

    The window shares the feature windows' partitioning and order, so it adds no shuffle after ``with_features``.
    """
    next_hour = RelativeTimeRange(1, 1).frame
    return with_numeric_time(rows).withColumns(
        {
            "label_timestamp": F.max("ts").over(next_hour),
            "outcome": F.max(outcome).over(next_hour),
        }
    )


def pair_with_next_hour(rows: DataFrame, outcome: str = "total_activity") -> DataFrame:
    """Pair each hourly row with its cell's next-hour timestamp and ``outcome``, dropping unmatched rows."""
    return (
        with_next_hour(rows, outcome)
        .dropna(subset="label_timestamp")
        .withColumnRenamed("ts", "feature_timestamp")
    )


def feature_table_with_outcomes(hourly: DataFrame) -> DataFrame:
    """Build the feature table with each row's next-hour timestamp and total activity."""
    rows = with_next_hour(with_features(hourly)).withColumnRenamed(
        "ts", "feature_timestamp"
    )
    return rows.select(
        "grid_id", "feature_timestamp", *FEATURES, "label_timestamp", "outcome"
    )


def has_outcomes(features: DataFrame) -> bool:
    return "outcome" in features.columns


def join_with_next_hour(features: DataFrame, hourly: DataFrame) -> DataFrame:
    """Join a separately saved feature table to its next-hour outcomes, matching ``pair_with_next_hour``.

    The join is skipped if the table already contains outcomes.
    """
    if has_outcomes(features):
        return features.dropna(subset="label_timestamp")
    outcomes = hourly.select(
        "grid_id",
        plus_hours(F.col("ts"), -1).alias("feature_timestamp"),
        F.col("ts").alias("label_timestamp"),
        F.col("total_activity").alias("outcome"),
    )
    return features.join(outcomes, ["grid_id", "feature_timestamp"])


def _split_chronologically(
    paired: DataFrame, labelling: LabellingConfig, stored: bool = False
) -> tuple[DataFrame, datetime | None]:
    """Materialize the pairs, validate the one-hour label offset and split by time; a random split would leak."""
    feature_cols = [name for name in FEATURES if name in paired.columns]
    rows = paired.select(
        "grid_id", "feature_timestamp", "label_timestamp", *feature_cols, "outcome"
    )
    rows = rows if stored else materialize(rows)
    label_ts = F.col("label_timestamp")
    stats = figures(
        rows,
        first=F.min(label_ts),
        last=F.max(label_ts),
        misaligned=F.count_if(label_ts != plus_hours(F.col("feature_timestamp"), 1)),
    )
    require(
        stats["misaligned"] == 0,
        f"{stats['misaligned']} labels are not one hour after their features",
    )
    cutoff = labelling.cut_between(stats["first"], stats["last"])
    return (
        rows.withColumn(
            "split", F.when(label_ts < time_literal(cutoff), "train").otherwise("test")
        ),
        cutoff,
    )


def _build_labelled_examples(
    rows: DataFrame, label: str, is_positive: Column, threshold: float | None = None
) -> Examples:
    base_cols = rows.drop("outcome", "split").columns
    return Examples(
        rows.select(*base_cols, is_true(is_positive).cast("int").alias(label), "split"),
        label,
        threshold,
    )


def high_activity_examples(
    hourly: DataFrame,
    labelling: LabellingConfig = DEFAULT_LABELLING,
    paired: DataFrame | None = None,
    stored: bool = False,
) -> Examples:
    """Build examples labelled ``high_activity`` if the next hour's total is at or above the threshold.

    ``paired`` supplies precomputed feature/outcome pairs instead of deriving them from ``hourly``. Set
    ``stored`` to skip materialization when they are read directly from a saved table.
    """
    pairs = pair_with_next_hour(with_features(hourly)) if paired is None else paired
    if labelling.threshold_from_train:
        rows, cutoff = _split_chronologically(pairs, labelling, stored)
        threshold = labelling.threshold_of(
            hourly.filter(F.col("ts") < time_literal(cutoff))
        )
    else:
        (rows, _), threshold = run_concurrently(
            hourly.sparkSession,
            lambda: _split_chronologically(pairs, labelling, stored),
            lambda: labelling.threshold_of(hourly),
        )
    return _build_labelled_examples(
        rows, "high_activity", F.col("outcome") >= threshold, threshold
    )


def rule_examples(
    hourly: DataFrame, labelling: LabellingConfig = DEFAULT_LABELLING
) -> Examples:
    """Build examples labelled ``rule_label`` if the high-activity rule fires in the next hour."""
    flagged = with_features(with_rule_flags(hourly, apply_activity_floor(hourly)))
    rows, _ = _split_chronologically(
        pair_with_next_hour(flagged, HIGH_ACTIVITY), labelling
    )
    return _build_labelled_examples(rows, "rule_label", F.col("outcome"))


def describe_splits(examples: Examples) -> DataFrame:
    """Summarize the label threshold, class balance and time range of each split."""
    return examples.rows.groupBy("split").agg(
        F.lit(examples.threshold).cast("double").alias("threshold"),
        F.count("*").alias("examples"),
        F.sum(examples.label).alias("positives"),
        F.avg(examples.label).alias("base_rate"),
        F.min("label_timestamp").alias("first_label_ts"),
        F.max("label_timestamp").alias("last_label_ts"),
    )
