"""Runs of consecutive rows that meet a condition (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import count_if


def find_consecutive_runs(
    df: DataFrame, window: WindowSpec, condition: Column
) -> DataFrame:
    """Return rows matching ``condition``; consecutive rows in a partition share a ``run`` ID."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("run", count_if(~condition).over(cumulative_window)).where(
        condition
    )
