"""Rolling-window statistics whose cost per row is independent of the window length.

Spark evaluates a sliding frame by re-aggregating all of its rows for every output row. With dozens
of statistics over 60 rows, this dominates the runtime of a factor job. Here each window length is
a multiple of the previous one, and a window's statistics are merged from those of shorter,
non-overlapping windows. For example, a 60-row window combines three 20-row blocks.

Moments are merged using deviations from the block means (Chan, Golub and LeVeque 1983), which
avoids catastrophic cancellation and gives constant inputs a standard deviation of exactly 0. Nulls
propagate, so a statistic is null unless its window is full and contains no nulls.

Merging uses plain ``lag`` arithmetic in Spark SQL by default. It falls back to Arrow batches when
there are so many statistics that the generated code is too large for the JVM to run efficiently.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from factorloom.operators.rolling import on_batches, with_lags
from factorloom.operators.rolling.frame import Frame

_MAX_STATISTICS_WITH_LAGS = 20


class Rolling:
    """Trailing-window statistics over double columns, for series of bounded length.

    Build expressions from the frames first, then call ``attach`` to add the columns they reference::

        rolling = Rolling("trade_code", "dt", lengths=(5, 20))
        volatility = rolling.last(20).sd("r")
        rolling.attach(returns).selectExpr("trade_code", "dt", volatility)
    """

    def __init__(self, key: str, order: str, lengths: Sequence[int]):
        if any(
            length <= prev or length % prev for prev, length in pairwise((1, *lengths))
        ):
            raise ValueError(
                f"each length must be a larger multiple of the last: {lengths}"
            )
        self._key, self._order = key, order
        self._frames = {length: Frame(length) for length in lengths}

    def last(self, length: int) -> Frame:
        return self._frames[length]

    def attach(
        self, df: DataFrame, keep: Sequence[str] = (), use_arrow: bool = False
    ) -> DataFrame:
        """Return the key, order and ``keep`` columns plus the referenced statistics.

        Requires one shuffle and sort. Set ``use_arrow`` to force the Arrow batch implementation
        regardless of the number of statistics.
        """
        frames = list(self._frames.values())
        statistics = set().union(*(frame.used for frame in frames))
        use_arrow = use_arrow or len(statistics) > _MAX_STATISTICS_WITH_LAGS
        backend = on_batches if use_arrow else with_lags
        return backend.attach(df, self._key, self._order, frames, keep)
