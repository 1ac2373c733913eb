"""Cleaned bars and directly derived datasets: universe, price limits, gaps and indexes."""

from factorloom.plans.market.gaps import trading_gaps
from factorloom.plans.market.indexes import market_beta, pool_style_returns
from factorloom.plans.market.limits import limit_up_flags, limit_up_streaks
from factorloom.plans.market.pairs import correlated_stock_pairs
from factorloom.plans.market.resample import calendar_filled_prices, weekly_bars
from factorloom.plans.market.universe import main_board_universe

__all__ = [
    "calendar_filled_prices",
    "correlated_stock_pairs",
    "limit_up_flags",
    "limit_up_streaks",
    "main_board_universe",
    "market_beta",
    "pool_style_returns",
    "trading_gaps",
    "weekly_bars",
]
