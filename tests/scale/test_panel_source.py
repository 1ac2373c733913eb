"""A filtered panel is computed from the bars in its lookback window."""

from datetime import date

from pyspark.sql.functions import col

from factorloom.plans.factors.panel import PanelSource, compute_factor_vectors
from factorloom.plans.market.bars import read_bars
from tests.compare import collect_sorted_tuples
from tests.markets import bar, numbered, weekdays, write_tables


def test_filtered_panel_matches_full_history_factors(spark, tmp_path):
    days = weekdays(date(2024, 1, 1), date(2025, 3, 31))
    rows = [bar("A", day, 10 + day.toordinal() % 97) for day in days]
    rows += [bar("B", day, 10 + day.day % 7) for day in days[190:205]]
    bars = read_bars(spark, write_tables(tmp_path, marketinfo=numbered(rows)))
    date_filter = col("dt").between(days[200], days[210])
    actual = collect_sorted_tuples(PanelSource.of_all(bars).where(date_filter).rows)
    assert len(actual) == 16 and actual == collect_sorted_tuples(
        compute_factor_vectors(bars).where(date_filter)
    )
