"""Compute daily cross-sectional summaries in chunks of factors.

Factors are computed by stock and compared by day, so every value has to be shuffled. Chunking
limits both the shuffle data on disk and the per-day data in a task to one chunk of factors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.reuse import materialize_and_free_shuffles
from factorloom.plans.factors.panel import PanelSource

MAX_SHUFFLED_VALUES_SETTING = "spark.factorloom.maxShuffledValues"

_DEFAULT_MAX_SHUFFLED_VALUES = 500_000_000
_MAX_DAY_VALUES = 2_500_000
# Each chunk rescans all bars, so a minimum chunk size caps the number of scans as the data grows.
_MIN_FACTORS = 12


def summarise_in_chunks(
    source: PanelSource, summarise: Callable[[PanelSource], DataFrame]
) -> DataFrame:
    """Summarise each chunk and union the results. ``summarise`` must treat factors separately."""
    conf = source.bars.sparkSession.conf
    max_values = int(
        conf.get(MAX_SHUFFLED_VALUES_SETTING, str(_DEFAULT_MAX_SHUFFLED_VALUES))
    )
    with source.cached() as cached:
        daily_counts = cached.keys.groupBy("dt").count()
        total_rows, max_day_rows = (
            n or 1 for n in daily_counts.agg(F.sum("count"), F.max("count")).first()
        )
        chunk_size = max(
            min(max_values // total_rows, _MAX_DAY_VALUES // max_day_rows), _MIN_FACTORS
        )
        if chunk_size >= len(source.factors):
            return summarise(cached)
        summaries = [
            materialize_and_free_shuffles(
                summarise(replace(cached, factors=chunk, in_batches=True))
            )
            for chunk in batched(source.factors, chunk_size)
        ]
    return reduce(lambda left, right: left.unionByName(right), summaries)
