"""Check risk metrics against their definitions and verify the strategy signal files."""

import csv
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from factorloom.operators.skew import MAX_GROUP_ROWS_SETTING
from factorloom.plans import portfolio
from factorloom.sources.tables import read_table
from tests.compare import SQL_STATEMENTS, to_indexed_pandas, run_sql
from tests.markets import calendar, numbered


@pytest.mark.parametrize("max_group_rows", [1000, 4])
def test_risk_parity_weights_give_equal_risk_contributions(
    spark, settings, monkeypatch, awkward_dir, market, max_group_rows
):
    monkeypatch.setattr(portfolio.parity, "_OVERSIZED_PER_BLOCK", 2)
    settings(MAX_GROUP_ROWS_SETTING, max_group_rows)
    report = to_indexed_pandas(
        portfolio.risk_parity_weights(spark, awkward_dir), "strategy_id", "trade_code"
    )
    closes = (
        to_indexed_pandas(market.closes, "dt", "trade_code")
        .close_price.astype(float)
        .unstack()
    )
    prices = closes.ffill().reindex(market.calendar.days, method="ffill")
    latest_signals = run_sql(
        SQL_STATEMENTS["strategy_signal_files"], awkward_dir
    ).to_pandas()
    checked_count = 0
    for (strategy, exec_date), holdings in latest_signals.groupby(
        ["strategy_id", "exec_date"]
    ):
        recent_prices = (
            prices[prices.index < exec_date]
            .tail(61)
            .reindex(columns=holdings.trade_code)
            .dropna(axis=1)
        )
        covariance = (
            recent_prices.loc[:, recent_prices.nunique() > 1].pct_change().cov()
        )
        if covariance.empty:
            continue
        rows = report.loc[strategy].loc[covariance.index]
        shrunk_covariance = (covariance + np.diag(np.diag(covariance))) / 2
        risk_contributions = rows.parity_weight * (
            shrunk_covariance @ rows.parity_weight
        )
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-8
        )
        np.testing.assert_allclose(rows.daily_volatility**2, np.diag(covariance))
        assert (
            rows.parity_weight.min() > 0
            and rows.parity_weight.sum() == pytest.approx(1)
        )
        checked_count += len(rows)
    assert checked_count == len(report) > 15


def test_each_strategy_has_one_signal_file_after_rerun(spark, awkward_dir, folder):
    portfolio.strategy_signal_files(spark, awkward_dir, folder.path)
    signals = portfolio.strategy_signal_files(
        spark, awkward_dir, folder.path
    ).toPandas()
    for strategy, expected in signals.groupby("strategy_id"):
        (file,) = Path(folder.path, "latest", f"strategy_id={strategy}").glob("*.csv")
        assert file.name == "latest_signal.csv"
        header, *csv_rows = csv.reader(file.read_text(encoding="utf-8").splitlines())
        assert header == ["TRADE_CODE", "weight", "pred", "signal_date", "exec_date"]
        assert [(row[0], float(row[1]), row[4]) for row in csv_rows] == sorted(
            zip(expected.trade_code, expected.weight, map(str, expected.exec_date))
        )


def test_strategy_significance_matches_reference_simulation(spark, awkward_dir, market):
    report = to_indexed_pandas(
        portfolio.strategy_luck_test(spark, awkward_dir), "strategy_id"
    )
    holdings, universe, flags = (
        run_sql(SQL_STATEMENTS[name], awkward_dir).to_pandas()
        for name in ("stock_attribution", "main_board_universe", "limit_up_flags")
    )
    buyable_by_date = (
        universe.merge(flags[~flags.limit_up]).groupby("dt").trade_code.agg(list)
    )
    closes = (
        flags.set_index(["dt", "trade_code"])
        .close_price.astype(float)
        .unstack()
        .ffill()
    )
    rng = np.random.default_rng(0)
    assert list(report.index) == sorted(set(holdings.strategy_id))
    for strategy, strategy_holdings in holdings.groupby("strategy_id"):
        actual_growth = 1
        expected_growth = 1
        simulated_growth = np.ones(5000)
        for (start, end), period in strategy_holdings.groupby(
            ["exec_date", "end_date"]
        ):
            buyable_codes = buyable_by_date[
                max(day for day in market.calendar.days if day <= start)
            ]
            returns = (closes.loc[:end].iloc[-1] / closes.loc[:start].iloc[-1] - 1)[
                buyable_codes
            ].to_numpy()
            actual_growth *= 1 + period.contribution.sum()
            expected_growth *= 1 + period.weight.sum() * returns.mean()
            simulated_growth *= (
                1 + rng.choice(returns, (5000, len(period))) @ period.weight.to_numpy()
            )
        row = report.loc[strategy]
        assert (row.total_return, row.random_return) == pytest.approx(
            (actual_growth - 1, expected_growth - 1)
        )
        assert row.p_value == pytest.approx(
            (simulated_growth >= actual_growth - 1e-9).mean(), abs=0.06
        )
