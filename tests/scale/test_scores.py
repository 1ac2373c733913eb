"""Tests for scoring a panel that is too large to cache."""

from factorloom.plans import models
from tests.brute_force import predict, fit_ridge, split
from tests.compare import assert_close, to_indexed_pandas
from tests.scale.plans import holds_factors


def test_scores_from_recomputed_factors_match_reference(
    spark, awkward_dir, examples, stored
):
    expected = predict(
        fit_ridge(split(examples, "train"), 0.1), split(examples, "test")
    )
    assert_close(
        to_indexed_pandas(
            models.model_score(spark, awkward_dir), "dt", "trade_code"
        ).pred,
        expected,
    )
    assert not any(map(holds_factors, stored))
