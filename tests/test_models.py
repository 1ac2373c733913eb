"""Compare the models with reference solutions fitted on the SQL-generated training set."""

import json
import random
from dataclasses import replace
from datetime import date

import pytest

from factorloom.operators.bounded import create_local_dataframe
from factorloom.plans import models
from factorloom.plans.factors.catalogue import get_factors_by_name
from factorloom.plans.models.ridge import get_score_table
from tests.brute_force import ALL_FACTORS, predict, fit_ridge, rmse, split
from tests.compare import assert_close, to_indexed_pandas, collect_sorted_tuples
from tests.markets import calendar, numbered


@pytest.fixture(scope="module")
def direct_fit(examples):
    return fit_ridge(split(examples, "train"), 0.1)


def test_returned_and_stored_scores_match_reference(
    spark, awkward_dir, folder, examples, direct_fit
):
    expected = predict(direct_fit, split(examples, "test"))
    returned_df = models.model_score(spark, awkward_dir, folder.path)
    for scores_df in (returned_df, get_score_table(folder).read()):
        assert_close(to_indexed_pandas(scores_df, "dt", "trade_code").pred, expected)


def test_rewriting_scores_overwrites_only_matching_dates(spark, folder):
    day1, day2 = date(2025, 1, 6), date(2025, 1, 7)
    table = get_score_table(folder)
    schema = "dt date, trade_code string, pred double"
    table.replace_periods(
        create_local_dataframe(spark, [(day1, "A", 1), (day2, "A", 1)], schema)
    )
    table.replace_periods(create_local_dataframe(spark, [(day2, "B", 2)], schema))
    assert collect_sorted_tuples(table.read()) == [(day1, "A", 1), (day2, "B", 2)]


def test_unknown_factor_name_raises():
    with pytest.raises(ValueError, match="alpha_121"):
        get_factors_by_name(["alpha_001", "alpha_121"])


def test_family_contributions_sum_to_score(spark, awkward_dir, examples, direct_fit):
    attribution = to_indexed_pandas(
        models.prediction_attribution(spark, awkward_dir), "dt", "trade_code"
    )
    test_set = split(examples, "test")
    assert_close(attribution.pred, predict(direct_fit, test_set))
    bounds = [0, 12, 20, 28, 40, 100, 120]
    for family, start, end in zip(
        attribution.filter(like="from_"), bounds[:-1], bounds[1:], strict=True
    ):
        family_factors = ALL_FACTORS[start:end]
        assert_close(
            attribution[family], test_set[family_factors] @ direct_fit[family_factors]
        )


def test_importance_refits_without_each_measure(
    spark, awkward_dir, examples, direct_fit
):
    report = to_indexed_pandas(
        models.factor_importance(spark, awkward_dir), "measure_no"
    )
    train_set = split(examples, "train")
    validation_set = split(examples, "valid")
    assert list(report.first_factor) == ALL_FACTORS[::4]
    assert list(report.rmse_full) == pytest.approx(
        [rmse(direct_fit, validation_set)] * 30, abs=1e-10
    )
    for measure_no in (1, 17, 30):
        model = fit_ridge(
            train_set,
            0.1,
            ALL_FACTORS[: 4 * measure_no - 4] + ALL_FACTORS[4 * measure_no :],
        )
        assert report.rmse_without[measure_no] == pytest.approx(
            rmse(model, validation_set), abs=1e-10
        )
