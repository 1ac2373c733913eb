"""Check research jobs that have no SQL equivalent against brute force or injected signals."""

import math
import random
from datetime import date

import numpy as np
import pytest

from factorloom.plans import market as market_jobs
from factorloom.plans import research
from factorloom.plans.research.cross_section import STYLES
from tests.brute_force import ALL_FACTORS, fit_ridge, split
from tests.compare import (
    SQL_STATEMENTS,
    assert_close,
    assert_same_table,
    to_indexed_pandas,
    run_sql,
    collect_sorted_tuples,
)
from tests.markets import bar, calendar, cents, numbered, weekdays, write_tables


def test_factor_correlations(spark, awkward_dir):
    expected = (
        run_sql(SQL_STATEMENTS["scaled_examples"], awkward_dir)
        .to_pandas()[ALL_FACTORS]
        .corr()
    )
    pairs = to_indexed_pandas(
        research.factor_correlations(spark, awkward_dir), "factor_a", "factor_b"
    )
    assert_close(
        pairs.correlation,
        expected.where(np.triu(np.ones(expected.shape, bool), 1)).stack(),
    )


def test_pruning_keeps_strongest_non_redundant_factors(
    spark, awkward_dir, folder, examples
):
    abs_corr = (
        split(examples, "train")[[*ALL_FACTORS, "label"]]
        .corr()
        .abs()
        .fillna(0)
        .round(8)
    )
    report = (
        research.factor_pruning(spark, awkward_dir, folder.path)
        .orderBy("visit_no")
        .collect()
    )
    ranked_factors = sorted(ALL_FACTORS, key=lambda name: (-abs_corr.label[name], name))
    assert [row.factor for row in report] == ranked_factors
    selected_factors = []
    for row in report:
        correlated_factor = next(
            (other for other in selected_factors if abs_corr[row.factor][other] > 0.8),
            None,
        )
        assert (row.kept, row.blocked_by) == (
            correlated_factor is None,
            correlated_factor,
        )
        assert row.strength == pytest.approx(abs_corr.label[row.factor], abs=1e-7)
        selected_factors += [row.factor] * row.kept
    assert folder.read_text("kept_factors.txt").split() == sorted(selected_factors)


def test_components_match_leading_singular_vectors(spark, awkward_dir, examples):
    matrix = split(examples, "train")[ALL_FACTORS]
    _, singular_values, vectors = np.linalg.svd(
        matrix - matrix.mean(), full_matrices=False
    )
    report = to_indexed_pandas(
        research.factor_components(spark, awkward_dir), "component", "factor"
    )
    assert len(report) == 1200
    for component_no, vector in enumerate(vectors[:10], start=1):
        component = report.loc[component_no]
        expected_loadings = vector * np.sign(max(vector, key=abs))
        np.testing.assert_allclose(component.loading, expected_loadings, atol=1e-7)
        np.testing.assert_allclose(
            component.variance_share,
            singular_values[component_no - 1] ** 2 / sum(singular_values**2),
        )


def test_factor_returns_match_daily_ridge_regression(spark, awkward_dir, examples):
    report = to_indexed_pandas(research.factor_returns(spark, awkward_dir), "dt")
    by_date = examples.dropna(subset="label").groupby("dt")
    expected = by_date.apply(
        lambda group: fit_ridge(group, 0.001, list(STYLES.values()))
    )
    assert_close(report.stock_count, by_date.size())
    for style, factor in {"intercept": "intercept", **STYLES}.items():
        assert_close(report[style], expected[factor])


def test_each_stock_is_assigned_to_nearest_centroid(spark, awkward_dir, examples):
    by_stock = split(examples, "test").groupby("trade_code")
    profiles = by_stock[ALL_FACTORS].mean()
    report = to_indexed_pandas(
        research.stock_clusters(spark, awkward_dir), "trade_code"
    )
    centroids = profiles.groupby(report.cluster_no).mean()
    distances = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1) ** 0.5, axis=1
    )
    assert list(report.cluster_no.unique()) == list(range(1, 9))
    assert_close(report.day_count, by_stock.size())
    assert_close(report.cluster_no, distances.idxmin())
    assert_close(report.distance, distances.min())


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, tmp_path):
    days = weekdays(date(2025, 1, 6), date(2025, 1, 31))
    period_by_code = {"000001.SZ": 3, "000002.SZ": 5, "000003.SZ": 3}
    rows = [
        bar(code, day, 20 + day.day % period)
        for code, period in period_by_code.items()
        for day in days
    ]
    data_dir = write_tables(
        tmp_path, marketinfo=numbered(rows), trade_calendar=calendar(days)
    )
    clusters = collect_sorted_tuples(
        research.stock_clusters(spark, data_dir), "trade_code", "cluster_no"
    )
    assert clusters == list(zip(period_by_code, [1, 2, 1]))


def assert_within_rank_error(
    estimate: float, values: np.ndarray, quantile: float
) -> None:
    count = len(values)
    rank_bounds = (
        math.floor((quantile - 0.005) * count),
        math.ceil((quantile + 0.005) * count) + 1,
    )
    low, high = values[np.clip(rank_bounds, 1, count) - 1]
    assert low - 1e-9 <= estimate <= high + 1e-9


def test_search_finds_injected_signal_missing_from_catalogue(spark, tmp_path):
    """Prices drift up when long upper shadows coincide with high volume, and down with low volume."""
    rng = random.Random(0)
    days = weekdays(date(2024, 5, 1), date(2025, 2, 28))
    rows = []
    for stock_no in range(30):
        close, sign = 50.0, (-1) ** stock_no
        for day in days:
            close = close * rng.gauss(1 + 0.002 * sign, 0.02)
            shock = rng.uniform(-1, 1)
            high = cents(close * (1.02 + sign * shock / 50))
            volume = 900 + int(500 * shock)
            rows.append(
                bar(
                    f"6000{stock_no:02d}.SH", day, close, high_price=high, volume=volume
                )
            )
    data_dir = write_tables(
        tmp_path, marketinfo=numbered(rows), trade_calendar=calendar(days)
    )
    report = to_indexed_pandas(research.factor_search(spark, data_dir), "formula")
    assert {int(formula.rpartition(" ")[2]) for formula in report.index} == {
        5,
        10,
        20,
        60,
    }
    new_factors = report[report.verdict == "new"]
    best_formula = new_factors.train_ic.abs().idxmax()
    assert best_formula.startswith(
        ("corr(upper_shadow, volume", "corr(log_range, volume")
    )
    assert new_factors.test_ic[best_formula] > 0.1
    assert (new_factors.similarity <= 0.7).all()
    duplicate = report.loc["sd(ret) over 20"]
    assert (duplicate.verdict, duplicate.nearest_factor) == ("known", "alpha_023")


def test_correlated_stock_pairs_match_exhaustive_search(spark, either_dir):
    actual = market_jobs.correlated_stock_pairs(spark, either_dir).toArrow()
    assert actual.num_rows > 0
    assert_same_table(
        actual, run_sql(SQL_STATEMENTS["all_correlated_pairs"], either_dir)
    )
