"""Small test cases with hand-calculated expected results, independent of any SQL."""

from datetime import date, datetime, timedelta
from math import log, sqrt

import pytest

from factorloom.plans import factors, market, portfolio, selection
from tests.compare import collect_sorted_tuples
from tests.markets import bar, calendar, cents, numbered, weekdays, write_tables

A, B, C = "600001.SH", "600002.SH", "600003.SH"
DAYS = weekdays(date(2025, 1, 6), date(2025, 2, 28))

# Nine bars for one stock. Open is the previous close; high is 1 above the body and low is 2 below.
CLOSES = [20, 10, 10, 10, 12, 9, 18, 9, 9]
VOLUMES = [100, 100, 100, 100, 200, 100, 400, 200, 100]
# Returns over the last five bars are 0.2, -0.25, 1, -0.5 and 0. Deviations from their mean (0.09):
DEVIATIONS = [0.11, -0.34, 0.91, -0.59, -0.09]
# Sums of squared deviations are 1.312 for returns, 61.2 for closes (mean 11.4) and 60,000 for
# volumes (mean 200). Log2 volume changes are 1, -1, 2, -1 and -1. Drawdowns are -0.4, -0.25,
# 0, -0.5 and -0.5.
FIVE_BAR_FACTORS = {
    "trailing return": 9 / 10 - 1,
    "gap to the moving average": 9 / 11.4 - 1,
    "risk-adjusted return": 0.09 / sqrt(1.312 / 4),
    "negated price z-score": 2.4 / sqrt(61.2 / 4),
    "downward share of movement": 0.75 / 1.95,
    "return volatility": sqrt(1.312 / 4),
    "range volatility": sqrt(
        sum(log(x) ** 2 for x in (13 / 8, 13 / 7, 19 / 7, 19 / 7, 10 / 7))
        / (20 * log(2))
    ),
    "relative volume": 0.5,
    "volume variability": sqrt(60_000 / 4) / 200,
    "log traded value": log((2400 + 900 + 7200 + 1800 + 900) / 5),
    "price and volume correlation": (240 + 1320 + 240) / sqrt(61.2 * 60_000),
    "return and volume change correlation": (0.2 + 0.25 + 2 + 0.5) / sqrt(1.312 * 8),
    "illiquidity": 1e6 * (0.2 / 2400 + 0.25 / 900 + 1 / 7200 + 0.5 / 1800) / 5,
    "signed volume balance": (200 - 100 + 400 - 200) / 1000,
    "gap to the volume-weighted price": 9 / 13.2 - 1,
    "overnight return": 0,
    "intraday return": 0.09,
    "upper shadow": (1 / 12 + 3 / 9 + 1 / 18) / 5,
    "lower shadow": (2 / 12 + 6 / 9 + 2 / 18) / 5,
    "position in the range": (9 - 7) / (19 - 7),
    "return skewness": sum(x**3 for x in DEVIATIONS) / 5 / (1.312 / 5) ** 1.5,
    "best day": 1,
    "return autocorrelation": (-0.05 - 0.25 - 0.5 - 5 * 0.09**2) / 1.312,
    "trend slope": 2 * log(9 / 12) / 10,
    "path efficiency": 1 / (2 + 3 + 9 + 9),
    "current drawdown": -0.5,
    "worst drawdown": -0.5,
    "root-mean-square drawdown": sqrt((0.16 + 0.0625 + 0.25 + 0.25) / 5),
    "downside deviation": sqrt((0.0625 + 0.25) / 5),
    "worst day": -0.5,
}


def series(code: str, closes: list) -> list[dict]:
    return [bar(code, day, close) for day, close in zip(DAYS, closes) if close]


def tables(
    tmp_path, bars: list[dict], portfolios: dict[int, dict] = {}, **extra_tables
) -> str:
    """Write test tables. ``portfolios`` maps indexes in ``DAYS`` to one strategy's weights."""
    signal_rows = [
        {
            "strategy_id": 1,
            "exec_date": DAYS[day_index],
            "trade_code": code,
            "weight": weight,
        }
        for day_index, weights in portfolios.items()
        for code, weight in weights.items()
    ]
    base_tables = {
        "marketinfo": numbered(bars),
        "signal_archive": numbered(signal_rows, "line_id"),
    }
    return write_tables(
        tmp_path, trade_calendar=calendar(DAYS), **base_tables, **extra_tables
    )


def assert_rows(df, columns: str, *expected: tuple) -> None:
    assert collect_sorted_tuples(df, *columns.split()) == [
        pytest.approx(r) for r in sorted(expected, key=str)
    ]


@pytest.fixture
def two_periods(tmp_path) -> str:
    bars = (
        series(A, [10, 16, 15, 12])
        + series(B, [20, 18, None, 27])
        + series(C, [10, 9, 11, 11])
    )
    industries = [{"trade_code": code, "industry": "banks"} for code in (A, C)]
    strategy = {
        "strategy_id": 1,
        "risk_profile": "aggressive",
        "top_n": 2,
        "capital": cents(1e4),
    }
    portfolios = {0: {A: 0.5, B: 0.5}, 2: {A: 0.25, C: 0.75}}
    return tables(
        tmp_path, bars, portfolios, securities=industries, strategies=[strategy]
    )


def test_stock_and_industry_attribution(spark, two_periods):
    assert_rows(
        portfolio.stock_attribution(spark, two_periods),
        "exec_date trade_code stock_return contribution",
        *((DAYS[0], A, 0.5, 0.25), (DAYS[0], B, -0.1, -0.05)),
        *((DAYS[2], A, -0.2, -0.05), (DAYS[2], C, 0, 0)),
    )
    assert_rows(
        portfolio.industry_attribution(spark, two_periods),
        "exec_date industry industry_return industry_effect selection_effect",
        (DAYS[0], "banks", 0.3, 0.15, 0.1),
        (DAYS[0], "unknown", 0, 0, -0.05),
        (DAYS[2], "banks", -0.1, -0.1, 0.05),
    )


def test_turnover_uses_drifted_weights_and_orders_use_round_lots(spark, two_periods):
    """The first portfolio's weights drift to 0.625 and 0.375 before the next rebalance."""
    assert_rows(
        portfolio.portfolio_turnover(spark, two_periods),
        "exec_date bought sold gross_return net_return",
        (DAYS[0], 1, 0, 0.2, 0.199),
        (DAYS[2], 0.75, 0.75, -0.05, -0.0515),
    )
    orders_df = portfolio.basket_orders(spark, two_periods)
    expected = (A, 16, 100, 1600), (C, 9, 800, 7200)
    assert_rows(orders_df, "trade_code ref_price shares order_value", *expected)


def test_round_trips_include_best_and_worst_returns(spark, two_periods):
    assert_rows(
        portfolio.trade_round_trips(spark, two_periods),
        "trade_code entry_date exit_date is_open rebalance_count "
        "trip_return best_return worst_return",
        (A, DAYS[0], DAYS[3], True, 2, 0.2, 0.6, 0),
        (B, DAYS[0], DAYS[2], False, 1, -0.1, 0, -0.1),
        (C, DAYS[2], DAYS[3], True, 1, 0, 0, 0),
    )


def test_sale_is_delayed_by_limit_down_or_trading_halt(spark, tmp_path):
    bars = (
        series(A, [10.05, 9.05, 8.15, 7.34, 7])
        + series(B, [10])
        + series(C, [10, 9.01])
    )
    data_dir = tables(tmp_path, bars, {0: {A: 0.5, B: 0.25, C: 0.25}, 1: {A: 0.1}})
    assert_rows(
        portfolio.blocked_sales(spark, data_dir),
        "trade_code reason sold_weight sale_date delay_effect",
        (A, "limit_down", 0.4, DAYS[4], 0.4 * (7 / 9.05 - 1)),
        (B, "no_bar", 0.25, None, None),
    )


def test_value_at_risk_is_second_largest_loss_of_21_scenarios(spark, tmp_path):
    data_dir = tables(
        tmp_path, series(A, [100, 80, 72, *[72] * 19, 54]), {21: {A: 0.5, B: 0.5}}
    )
    assert_rows(
        portfolio.portfolio_value_at_risk(spark, data_dir),
        "scenario_count value_at_risk expected_shortfall next_loss breached",
        (21, 0.05, 0.075, 0.125, True),
    )


def test_monte_carlo_p_value_with_two_periods_and_two_eligible_stocks(spark, tmp_path):
    """Random picks return +5% or -5% per period; the third stock is limit-up on both days."""
    bars = (
        series(A, [100, 105, 110.25])
        + series(B, [100, 95, 90.25])
        + series(C, [10, 11, 50])
    )
    bars.append(bar(C, DAYS[0] - timedelta(days=3), 9))
    data_dir = tables(tmp_path, bars, {0: {A: 1.0}, 1: {B: 1.0}})
    (row,) = portfolio.strategy_luck_test(spark, data_dir).collect()
    assert row[1:4] == pytest.approx((2, 1.05 * 0.95 - 1, 0))
    assert row.p_value == pytest.approx(0.75, abs=0.05)


def test_trading_gaps_span_weekends_and_include_ongoing_gaps(spark, tmp_path):
    bars = [*series(A, [1, 1, 1, 1, None, None, 1]), *series(B, [1] * 9)]
    bars.append(bar(A, DAYS[5], 1, volume=0))
    data_dir = tables(tmp_path, bars, securities=[{"trade_code": A}, {"trade_code": B}])
    assert_rows(
        market.trading_gaps(spark, data_dir),
        "trade_code first_dt last_dt idle_days is_open",
        (A, DAYS[4], DAYS[5], 2, False),
        (A, DAYS[7], DAYS[8], 2, True),
    )


def test_look_ahead_audit_detects_late_arriving_correction(spark, tmp_path):
    correction = bar(A, DAYS[24], 101, loaded_at=datetime(2025, 2, 8))
    bars = [*series(A, [100] * 24 + [105]), *series(B, [100] * 24 + [103]), correction]
    assert_rows(
        selection.look_ahead_audit(spark, tables(tmp_path, bars)),
        "signal_date trade_code known_rank known_pred final_rank final_pred",
        (DAYS[24], A, 1, 0.05, 2, 0.01),
        (DAYS[24], B, 2, 0.03, 1, 0.03),
    )
