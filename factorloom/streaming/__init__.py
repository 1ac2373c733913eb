"""Structured Streaming jobs that update tables incrementally as bars and signals arrive.

Late data is always accepted, so there is no watermark: state is persisted in tables that each
micro-batch updates. Every upsert keeps the row with the highest sequence number, which makes
results independent of batch boundaries, arrival order and restarts.

Each job is a class whose ``start`` takes any streaming DataFrame. The functions exported here
replay the stored tables through those same jobs.
"""

from factorloom.streaming.alerts import stream_limit_up_alerts
from factorloom.streaming.execution import stream_execution_check
from factorloom.streaming.factors import stream_rolling_factors
from factorloom.streaming.history import stream_history_upsert
from factorloom.streaming.monitor import stream_feed_monitor

__all__ = [
    "stream_execution_check",
    "stream_feed_monitor",
    "stream_history_upsert",
    "stream_limit_up_alerts",
    "stream_rolling_factors",
]
