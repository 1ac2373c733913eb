"""Performance, trading and risk analytics for strategy portfolios."""

from factorloom.plans.portfolio.attribution import (
    final_holdings,
    industry_attribution,
    stock_attribution,
)
from factorloom.plans.portfolio.compliance import signal_validation
from factorloom.plans.portfolio.exits import blocked_sales, trade_round_trips
from factorloom.plans.portfolio.luck import strategy_luck_test
from factorloom.plans.portfolio.parity import risk_parity_weights
from factorloom.plans.portfolio.tail_risk import portfolio_value_at_risk
from factorloom.plans.portfolio.trading import (
    basket_orders,
    portfolio_turnover,
    position_crowding,
    rebalance_trades,
    strategy_signal_files,
)

__all__ = [
    "basket_orders",
    "blocked_sales",
    "final_holdings",
    "industry_attribution",
    "portfolio_turnover",
    "portfolio_value_at_risk",
    "position_crowding",
    "rebalance_trades",
    "risk_parity_weights",
    "signal_validation",
    "stock_attribution",
    "strategy_luck_test",
    "strategy_signal_files",
    "trade_round_trips",
]
