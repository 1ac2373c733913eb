"""Monte Carlo trial returns are compounded before the shuffle."""

from factorloom.plans import portfolio
from tests.scale.plans import get_max_shuffle_rows


def test_shuffles_at_most_one_row_per_strategy_and_trial(spark, awkward_dir):
    report = portfolio.strategy_luck_test(spark, awkward_dir, trials=1000)
    assert get_max_shuffle_rows(report) <= 1000 * len(report.collect())
