from gridtide.operators.examples import join_with_next_hour
from gridtide.plans.feature_store import build_features
from gridtide.queries.inputs import load_hourly
from tests.comparison import assert_same_rows


def test_precomputed_outcomes_produce_same_examples_without_join(
    spark, awkward_tables, tmp_path
):
    hourly_df = load_hourly(spark, awkward_tables)
    features_df = build_features(spark, hourly_df, f"{tmp_path}/plain").table
    with_outcomes_df = build_features(
        spark, hourly_df, f"{tmp_path}/saved", with_outcomes=True
    ).table
    examples_df = join_with_next_hour(with_outcomes_df, hourly_df)
    assert_same_rows(
        with_outcomes_df.select(*features_df.columns).toArrow(), features_df.toArrow()
    )
    assert_same_rows(
        examples_df.toArrow(), join_with_next_hour(features_df, hourly_df).toArrow()
    )
    assert 0 < examples_df.count() < with_outcomes_df.count()
    assert set(examples_df.inputFiles()) == set(with_outcomes_df.inputFiles())
