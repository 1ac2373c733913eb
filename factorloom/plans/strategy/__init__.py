"""End-to-end pipelines: the daily signal and the backtest."""

from factorloom.plans.strategy.backtest import factor_list_backtest, factor_model_run

__all__ = [
    "factor_list_backtest",
    "factor_model_run",
]
