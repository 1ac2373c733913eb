"""Stock selection: building tradable weekly portfolios from scores."""

from factorloom.plans.selection.audit import look_ahead_audit
from factorloom.plans.selection.baseline import daily_top_n
from factorloom.plans.selection.buffered import buffered_holdings
from factorloom.plans.selection.funnel import selection_funnel
from factorloom.plans.selection.momentum import (
    latest_signal_export,
    signal_candidates,
    top_n_sweep,
    weekly_holdings,
)

__all__ = [
    "buffered_holdings",
    "daily_top_n",
    "latest_signal_export",
    "look_ahead_audit",
    "selection_funnel",
    "signal_candidates",
    "top_n_sweep",
    "weekly_holdings",
]
