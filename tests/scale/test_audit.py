"""Tests that the audit's partition size stays bounded as the market data grows."""

from factorloom.functions.calendar import Calendar
from factorloom.plans.selection import audit


def test_partition_count_scales_with_deliveries(market, monkeypatch):
    monkeypatch.setattr(audit, "_VERSIONS_PER_TASK", market.deliveries.count() // 10)
    signal_days = Calendar(day for day, _ in market.calendar.weekly_rebalances())
    assert (
        audit.get_point_in_time_closes(
            market.deliveries, signal_days, 21
        ).rdd.getNumPartitions()
        >= 10
    )
