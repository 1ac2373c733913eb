"""Daily means, standard deviations and cross products of a vector column, without exploding it.

Each task aggregates its rows into one partial summary per day, and the partial summaries are then
merged by day (Chan, Golub and LeVeque, 1979). Both steps stream, so a task holds only one batch and
one summary per day in memory, regardless of the number of rows per day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode

from factorloom.functions.vectors import from_matrix, to_matrix
from factorloom.operators.bounded import MAX_DAYS, collect_arrow_bounded

_SCHEMA = "dt date, counts array<bigint>, means array<double>, squares array<double>"
# Pairwise arrays use several times the memory of their input rows, so limit the rows per chunk.
_PAIRED_ROWS = 500


class _Summary(NamedTuple):
    """Per-element count, mean (0 if empty) and sum of squared deviations from the mean."""

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> _Summary:
        """Summarise values, shifting by the minimum so that constants have exactly zero variance."""
        counts = len(values) - np.isnan(values).sum(axis=0)
        min_values = np.where(counts > 0, np.fmin.reduce(values, initial=np.inf), 0)
        offsets = np.fmax(values - min_values, 0)
        mean_offset = offsets.sum(axis=0) / np.maximum(counts, 1)
        sum_squares = np.einsum("ij,ij->j", offsets, offsets) - counts * mean_offset**2
        return cls(counts, min_values + mean_offset, sum_squares)

    def pooled_with(self, other: _Summary) -> _Summary:
        counts = self.counts + other.counts
        delta = other.means - self.means
        fraction = other.counts / np.maximum(counts, 1)
        sum_squares = (
            self.squares + other.squares + self.counts * fraction * delta * delta
        )
        return _Summary(counts, self.means + delta * fraction, sum_squares)


class _PairSummary(NamedTuple):
    """Counts, means and centred cross products per element pair, over pairwise-complete rows."""

    counts: np.ndarray
    x: np.ndarray
    y: np.ndarray
    xx: np.ndarray
    xy: np.ndarray
    yy: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, targets: np.ndarray) -> _PairSummary:
        """Summarise pairs, shifting by the first complete one so constants have exactly zero variance."""
        x, y = values[:, None, :], targets[:, :, None]
        is_complete = ~np.isnan(x) & ~np.isnan(y)
        counts = is_complete.sum(axis=0, dtype=float)
        first_idx = is_complete.argmax(axis=0)
        x, y = np.where(np.isnan(x), 0, x), np.where(np.isnan(y), 0, y)
        x0, y0 = (
            np.take_along_axis(arr, first_idx[None], 0)[0] * (counts > 0)
            for arr in (x, y)
        )
        x, y = (x - x0) * is_complete, (y - y0) * is_complete
        dx, dy = (arr.sum(axis=0) / np.maximum(counts, 1) for arr in (x, y))
        xx, xy, yy = (
            np.einsum("ijk,ijk->jk", a, b) for a, b in ((x, x), (x, y), (y, y))
        )
        products = xx - counts * dx * dx, xy - counts * dx * dy, yy - counts * dy * dy
        return cls(*(field.ravel() for field in (counts, x0 + dx, y0 + dy, *products)))

    def pooled_with(self, other: _PairSummary) -> _PairSummary:
        counts = self.counts + other.counts
        dx = other.x - self.x
        dy = other.y - self.y
        fraction = other.counts / np.maximum(counts, 1)
        weight = self.counts * fraction
        return _PairSummary(
            counts,
            self.x + dx * fraction,
            self.y + dy * fraction,
            self.xx + other.xx + weight * dx * dx,
            self.xy + other.xy + weight * dx * dy,
            self.yy + other.yy + weight * dy * dy,
        )


_DailySummaries = Iterator[tuple[np.datetime64, _Summary | _PairSummary]]


def compute_daily_statistics(
    df: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted days with the daily mean and sample standard deviation per ``vector`` element.

    Only rows where ``measured`` is true contribute, but every ``dt`` is returned. Null elements are
    ignored, and the standard deviation of fewer than two values is NaN.
    """
    partial_df = df.select("dt", "vector", "measured").mapInArrow(
        partial(_merge_daily_summaries, _summarise_rows), _SCHEMA
    )
    daily_df = partial_df.repartition("dt").mapInArrow(
        partial(_merge_daily_summaries, _deserialize_summaries), _SCHEMA
    )
    table = collect_arrow_bounded(daily_df, MAX_DAYS, "days").sort_by("dt")
    if not table.num_rows:
        return table["dt"].to_numpy(), np.empty((0, width)), np.empty((0, width))
    counts, means, sum_squares = (to_matrix(table[name]) for name in _Summary._fields)
    degrees_of_freedom = np.where(counts > 1, counts - 1, np.nan)
    return table["dt"].to_numpy(), means, np.sqrt(sum_squares / degrees_of_freedom)


def compute_daily_cross_products(df: DataFrame, width: int) -> DataFrame:
    """Compute daily cross products per ``slot`` of ``vector`` (x) and ``target`` of ``targets`` (y).

    ``xx``, ``xy`` and ``yy`` are mean-centred sums over the ``count`` rows where both are present.
    """
    schema = ", ".join(
        ["dt date", *(f"{name} array<double>" for name in _PairSummary._fields)]
    )
    pair_stats = arrays_zip(col("counts").alias("count"), "xx", "xy", "yy")
    return (
        df.select("dt", "vector", "targets")
        .mapInArrow(partial(_merge_daily_summaries, _summarise_pairs), schema)
        .repartition("dt")
        .mapInArrow(
            partial(
                _merge_daily_summaries,
                partial(_deserialize_summaries, kind=_PairSummary),
            ),
            schema,
        )
        .select("dt", posexplode(pair_stats))
        .selectExpr(
            "dt", f"pos % {width} AS slot", f"int(pos div {width}) AS target", "col.*"
        )
    )


def _days(batch: pa.RecordBatch) -> Iterator[tuple[np.datetime64, np.ndarray]]:
    """Group the batch's row indices by day."""
    dates = batch["dt"].to_numpy(zero_copy_only=False)
    sorted_indices = np.argsort(dates, kind="stable")
    days, start_offsets = np.unique(dates[sorted_indices], return_index=True)
    return zip(days, np.split(sorted_indices, start_offsets[1:]))


def _summarise_rows(batch: pa.RecordBatch) -> _DailySummaries:
    values = to_matrix(batch["vector"])
    is_measured = batch["measured"].fill_null(False).to_numpy(zero_copy_only=False)
    for day, row_indices in _days(batch):
        yield day, _Summary.of(values[row_indices[is_measured[row_indices]]])


def _summarise_pairs(batch: pa.RecordBatch) -> _DailySummaries:
    values = to_matrix(batch["vector"])
    targets = to_matrix(batch["targets"])
    for day, row_indices in _days(batch):
        for start in range(0, len(row_indices), _PAIRED_ROWS):
            chunk_indices = row_indices[start : start + _PAIRED_ROWS]
            yield day, _PairSummary.of(values[chunk_indices], targets[chunk_indices])


def _deserialize_summaries(
    batch: pa.RecordBatch, kind: type = _Summary
) -> _DailySummaries:
    summaries = map(kind, *(to_matrix(batch[name]) for name in kind._fields))
    return zip(batch["dt"].to_numpy(zero_copy_only=False), summaries)


def _merge_daily_summaries(
    summarise: Callable[[pa.RecordBatch], _DailySummaries],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals: dict[np.datetime64, _Summary] = {}
    for batch in batches:
        for day, summary in summarise(batch):
            totals[day] = totals[day].pooled_with(summary) if day in totals else summary
    if totals:
        columns = (from_matrix(np.array(field)) for field in zip(*totals.values()))
        yield pa.record_batch(
            [pa.array(np.array([*totals])), *columns], ["dt", *summary._fields]
        )
