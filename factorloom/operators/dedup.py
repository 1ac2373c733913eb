"""Deduplicate rows by keeping the latest record for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key, plus any per-key ``aggregates``.

    Null keys are treated as equal, and ``order_by`` must be unique within a key. This uses an
    aggregation rather than a window, so each task emits one row even for a key with millions of
    versions. Aggregating each column separately lets Spark use hash aggregation for numeric rows
    and prune unused columns.
    """
    latest_cols = [
        max_by(f"`{name}`", order_by).alias(name) for name in df.drop(*keys).columns
    ]
    return df.groupBy(*keys).agg(*latest_cols, *aggregates)
