"""Rolling window aggregation on Arrow batches that Spark has partitioned and sorted."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.types import DoubleType, StructField, StructType

from factorloom.functions.vectors import to_matrix
from factorloom.operators.rolling.frame import DRAWDOWN_KINDS, Frame, Statistic

_COMBINE = {"sum": np.add, "min": np.minimum, "max": np.maximum}


def attach(
    df: DataFrame, key: str, order: str, frames: Sequence[Frame], keep: Sequence[str]
) -> DataFrame:
    requested = [
        (statistic, frame.length)
        for frame in frames
        for statistic in sorted(frame.used)
    ]
    series = sorted({x for statistic, _ in requested for x in statistic.series})
    lengths = [frame.length for frame in frames]
    overlap = max(statistic.rows_needed(length) for statistic, length in requested)
    passthrough_cols = [key, order, *keep]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A batch holds many consecutive series and is prefixed with the previous batch's last rows.
        # Windows that cross a series boundary are masked using the row number.
        inputs = [np.empty(0)] * (len(series) + 1)
        for batch in batches:
            columns = zip(inputs, to_matrix(batch["inputs"]).T)
            inputs = [np.concatenate([old[-overlap:], new]) for old, new in columns]
            aggregator = _HierarchicalAggregator(dict(zip(series, inputs[1:])), lengths)
            row_number = inputs[0][-len(batch) :]
            result = {name: batch[name] for name in passthrough_cols}
            for statistic, length in requested:
                values = aggregator.get(statistic, length)[-len(batch) :]
                null_mask = np.isnan(values) | (
                    row_number < statistic.rows_needed(length)
                )
                result[statistic.column(length)] = pa.array(values, mask=null_mask)
            yield pa.record_batch(result)

    row_number_col = (
        F.row_number().over(Window.partitionBy(key).orderBy(order)).cast("double")
    )
    packed_df = df.select(
        *passthrough_cols, array(row_number_col, *series).alias("inputs")
    )
    fields = [
        StructField(statistic.column(length), DoubleType())
        for statistic, length in requested
    ]
    schema = StructType(packed_df.schema.fields[:-1] + fields)
    return packed_df.sortWithinPartitions(key, order).mapInArrow(
        aggregate_batches, schema
    )


class _HierarchicalAggregator:
    """Computes and caches one batch's statistics, deriving each from the next shorter window."""

    def __init__(self, series: dict[str, np.ndarray], lengths: Sequence[int]):
        self._series = series
        self._block_of = dict(zip(lengths, (1, *lengths)))
        self._known: dict[tuple[Statistic, int], np.ndarray] = {}
        self._offsets: dict[tuple[str, int], list[np.ndarray]] = {}

    def get(self, statistic: Statistic, length: int) -> np.ndarray:
        if length == 1:
            values = self._series[statistic.series[0]]
            return np.zeros_like(values) if statistic.kind == "moment" else values
        if (statistic, length) not in self._known:
            self._known[statistic, length] = self._pooled(statistic, length)
        return self._known[statistic, length]

    def _parts(self, statistic: Statistic, length: int) -> list[np.ndarray]:
        block_size = self._block_of[length]
        latest = self.get(statistic, block_size)
        return [
            latest,
            *(np.roll(latest, lag) for lag in range(block_size, length, block_size)),
        ]

    def _mean_offsets(self, x: str, length: int) -> list[np.ndarray]:
        if (x, length) not in self._offsets:
            sums = self._parts(Statistic("sum", (x,)), length)
            deltas = [(sums[0] - other) / self._block_of[length] for other in sums[1:]]
            latest_offset = sum(deltas) / len(sums)
            self._offsets[x, length] = [
                latest_offset,
                *(latest_offset - delta for delta in deltas),
            ]
        return self._offsets[x, length]

    def _pooled(self, statistic: Statistic, length: int) -> np.ndarray:
        if statistic.kind in DRAWDOWN_KINDS:
            return self._drawdown_summary(statistic, length)
        partials = self._parts(statistic, length)
        if statistic.kind != "moment":
            return reduce(_COMBINE[statistic.kind], partials)
        offsets = [self._mean_offsets(x, length) for x in statistic.series]
        between_blocks = sum(
            reduce(np.multiply, block_offsets) for block_offsets in zip(*offsets)
        )
        merged = sum(partials) + self._block_of[length] * between_blocks
        if len(statistic.series) == 3:
            second_moments = self._parts(
                Statistic("moment", statistic.series[:2]), length
            )
            merged += 3 * sum(map(np.multiply, second_moments, offsets[0]))
        return merged

    def _drawdown_summary(self, statistic: Statistic, length: int) -> np.ndarray:
        peak = self.get(Statistic("max", statistic.series), length)
        drawdown = self._series[statistic.series[0]] / peak - 1
        is_worst_drawdown = statistic.kind == "worst_drawdown"
        name = statistic.column(length)
        self._series[name] = drawdown if is_worst_drawdown else drawdown * drawdown
        return self.get(
            Statistic("min" if is_worst_drawdown else "sum", (name,)), length
        )
