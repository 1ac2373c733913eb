"""Tests that large-market contributions are computed from stored bars and never materialized."""

from factorloom.plans import models
from tests.brute_force import predict, fit_ridge, split
from tests.compare import assert_close, to_indexed_pandas
from tests.scale.plans import get_shuffle_row_counts


def test_contributions_are_not_materialized(
    spark, awkward_dir, examples, small_tasks, stored
):
    contributions_df = models.prediction_attribution(spark, awkward_dir)
    assert not any("pred" in df.columns for df in stored)
    assert get_shuffle_row_counts(contributions_df.repartition(2)) == [
        len(split(examples, "test"))
    ]
    expected = predict(
        fit_ridge(split(examples, "train"), 0.1), split(examples, "test")
    )
    assert_close(to_indexed_pandas(contributions_df, "dt", "trade_code").pred, expected)
