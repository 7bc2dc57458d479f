"""Compute features, risk scores and an attention list for each new day of raw records."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.concurrency import run_concurrently
from gridtide.functions.times import date_of, plus_hours, time_literal
from gridtide.operators.anomalies import (
    Baseline,
    cells_with_unseen_hours,
    as_of_date_baseline,
    with_anomaly_scores,
)
from gridtide.operators.cleaning import clean_records
from gridtide.operators.features import LOOKBACK_HOURS, with_features
from gridtide.operators.frames import (
    filter_after,
    distinct_dates,
    filter_time_range,
    latest_time,
)
from gridtide.operators.models import RiskModel
from gridtide.operators.risk import (
    rank_for_attention,
    validate_scores,
    with_risk_scores,
)
from gridtide.operators.rollups import hourly_summary
from gridtide.operators.skew import repartition_by_size
from gridtide.plans.feature_store import FEATURE_TABLE, FEATURE_TIMESTAMP_COLUMN
from gridtide.plans.scoring import RISK_SCORES
from gridtide.schema import DATE_COLUMN, FEATURES, HOURLY_KEY
from gridtide.sinks.model_store import load_model
from gridtide.sinks.releases import JobResult, OutputFolder, Release
from gridtide.sinks.scratch import materialize
from gridtide.sources.daily_files import read_records
from gridtide.sources.tables import Source, read_hourly

ATTENTION_LISTS = "attention"

_SCORE_COLUMNS = (
    *HOURLY_KEY,
    "run_date",
    "risk_score",
    "risk_level",
    "model_version",
    "anomaly_score",
    "anomaly_direction",
)


def _score_cells(
    hourly_df: DataFrame, first: date, baseline: Baseline, model: RiskModel
) -> DataFrame:
    """Return the rows dated ``first`` or later, with their features and scores.

    Anomaly baselines use a cell's full history, while features use only the last week. Both share one shuffle.
    """
    start = time_literal(datetime.combine(first, time.min))
    anomaly_df = with_anomaly_scores(
        repartition_by_size(hourly_df, "grid_id"), baseline
    )
    lookback_df = filter_time_range(
        anomaly_df, plus_hours(start, -LOOKBACK_HOURS), None
    )
    scored_df = with_risk_scores(with_features(lookback_df, since=start), model)
    return scored_df.withColumns(
        {"run_date": date_of("ts"), "anomaly_direction": F.col("direction")}
    ).select(*_SCORE_COLUMNS, *FEATURES)


def _score_days(hourly_df: DataFrame, first: date, model: RiskModel) -> DataFrame:
    """Score all dates from ``first`` onward in one batch, using only data available by the end of each date."""
    sparse_cells = materialize(cells_with_unseen_hours(hourly_df, first)).toDF(
        "sparse_id"
    )
    join_condition = F.col("grid_id").eqNullSafe(F.col("sparse_id"))
    regular_scores, sparse_scores = (
        _score_cells(
            hourly_df.join(sparse_cells, join_condition, how),
            first,
            as_of_date_baseline(first, unseen_hours),
            model,
        )
        for how, unseen_hours in (("left_anti", False), ("left_semi", True))
    )
    return regular_scores.unionByName(sparse_scores)


def _append_daily_scores(release: Release, scored_df: DataFrame) -> None:
    features = scored_df.select(
        "grid_id", F.col("ts").alias(FEATURE_TIMESTAMP_COLUMN), *FEATURES
    )
    scores, _ = run_concurrently(
        release.spark,
        lambda: release.write_dated(
            RISK_SCORES, scored_df.select(*_SCORE_COLUMNS), regroup=False
        ),
        lambda: release.write_dated(
            FEATURE_TABLE, features, FEATURE_TIMESTAMP_COLUMN, regroup=False
        ),
    )
    level_counts, _ = run_concurrently(
        release.spark,
        lambda: validate_scores(scores),
        lambda: release.write_dated(
            ATTENTION_LISTS, rank_for_attention(scores), regroup=False
        ),
    )
    release.report(rows_per_level=level_counts)


def score_new_days(
    spark: SparkSession, records: Source, history: Source, model: Source, output: str
) -> JobResult:
    """Aggregate raw records newer than the history by hour and score each date not already scored.

    Each date's features, validated scores and attention list are published atomically and are immutable.
    Return the full risk table, with each row's rank in its date's attention list, if any.
    """
    folder = OutputFolder(spark, output)
    risk_model = load_model(spark, model)
    history_df = read_hourly(spark, history)
    history_end = latest_time(history_df)
    new_df = materialize(
        hourly_summary(
            filter_after(clean_records(read_records(spark, records)), history_end)
        )
    )
    hourly_df = (
        history_df.drop(DATE_COLUMN).filter(F.col("ts").isNotNull()).unionByName(new_df)
    )
    pending_dates = sorted(
        set(distinct_dates(new_df, date_of("ts")))
        - set(folder.snapshot().dates(RISK_SCORES))
    )
    if pending_dates:
        scored_df = materialize(
            filter_after(
                _score_days(hourly_df, pending_dates[0], risk_model), history_end
            ),
            "run_date",
        )
        for run_date in pending_dates:
            with folder.release(addition=True) as release:
                _append_daily_scores(
                    release, scored_df.filter(F.col("run_date") == run_date)
                )
    snapshot = folder.snapshot()
    if (scores := snapshot.find(RISK_SCORES)) is None:
        scores = _score_days(new_df, date.max, risk_model).limit(0)
        attention_lists = rank_for_attention(scores)
    else:
        attention_lists = snapshot.read(ATTENTION_LISTS)
    ranks = attention_lists.select(*HOURLY_KEY, F.col("rank").alias("attention_rank"))
    return JobResult(
        scores.select(*_SCORE_COLUMNS).join(ranks, list(HOURLY_KEY), "left"),
        {"dates": pending_dates},
        folder.path,
    )
