"""Histograms and exact quantiles for each element of a vector column, without exploding it.

Elements are identified by their index, ``slot``. Nulls are skipped, and other values are rounded to
``RANKING_DECIMALS`` decimal places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, collect_set, posexplode

from factorloom.functions.numeric import RANKING_DECIMALS
from factorloom.functions.vectors import collect_in_order, to_matrix
from factorloom.operators.bounded import collect_bounded
from factorloom.operators.order_statistics import select_values_at_ranks
from factorloom.operators.reuse import materialize

# Doubles are bucketed by sign, exponent and top 8 mantissa bits, for magnitudes from 2^-35 to 2^29.
_DROPPED_BITS = 44
_FIRST_BUCKET = (1023 - 35) << 8
_BUCKETS_PER_SIGN = 64 << 8

_Batches = Iterator[pa.RecordBatch]


def select_elements_at_ranks(
    df: DataFrame, width: int, ranks_fn: Callable[[Column], list[Column]]
) -> dict[int, list[float]]:
    """Return the values at ranks ``ranks_fn(n)`` for each ``vector`` slot with ``n`` > 0 values.

    Ranks are ascending and 1-based. The first pass counts values in fixed buckets (``cell``). The
    second filters to the few buckets that contain a target rank, and only those are searched.
    """
    vectors_df = df.select("vector")
    slot_window = Window.partitionBy("slot")
    targets_df = materialize(
        vectors_df.mapInArrow(
            partial(_count_buckets, width), "slot bigint, cell bigint, held bigint"
        )
        .groupBy("slot", "cell")
        .agg(F.sum("held").alias("held"))
        .withColumn(
            "before", F.sum("held").over(slot_window.orderBy("cell")) - col("held")
        )
        .withColumn("total", F.sum("held").over(slot_window))
        .select(
            "*", posexplode(array(*ranks_fn(col("total")))).alias("number", "wanted")
        )
        .withColumn("wanted", col("wanted") - col("before"))
        .where(col("wanted").between(1, col("held")))
    )
    buckets = collect_bounded(
        targets_df.groupBy("slot").agg(collect_set("cell")), width, "slots"
    )
    schema = "slot bigint, cell bigint, value double, copies bigint"
    candidates_df = materialize(
        vectors_df.mapInArrow(partial(_filter_values_in_buckets, dict(buckets)), schema)
    )
    selected_df = select_values_at_ranks(
        candidates_df.join(broadcast(targets_df), ["slot", "cell"]),
        ["slot", "number", "wanted"],
        "value",
        lambda _: [col("wanted")],
        col("copies"),
    )
    ordered_df = selected_df.groupBy("slot").agg(
        collect_in_order(col("values")[0], "number")
    )
    return dict(collect_bounded(ordered_df, width, "slots"))


def compute_bin_counts(
    df: DataFrame, edges: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Count values by ``period`` (a non-null date), ``slot`` and ``bin``, for slots in ``edges``.

    A value's bin is the number of its slot's ascending edges that lie strictly below it.
    """
    schema = "period date, slot int, bin bigint, count bigint"
    partials_df = df.select("period", "vector").mapInArrow(
        partial(_count_bins, edges), schema
    )
    return partials_df.groupBy("period", "slot", "bin").agg(
        F.sum("count").alias("count")
    )


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    return (
        np.ascontiguousarray(to_matrix(batch["vector"]).T).round(RANKING_DECIMALS) + 0.0
    )


def _bucketize(values: np.ndarray) -> np.ndarray:
    """Map values to bucket indices. The mapping is monotonically non-decreasing."""
    magnitudes = (np.abs(values).view(np.int64) >> _DROPPED_BITS) - _FIRST_BUCKET
    magnitudes = magnitudes.clip(0, _BUCKETS_PER_SIGN - 1)
    return _BUCKETS_PER_SIGN + np.where(values < 0, -magnitudes, magnitudes)


def _count_buckets(width: int, batches: _Batches) -> _Batches:
    counts = np.zeros((width, 2 * _BUCKETS_PER_SIGN), np.int64)
    for batch in batches:
        for slot_counts, values in zip(counts, _columns(batch)):
            np.add.at(slot_counts, _bucketize(values[~np.isnan(values)]), 1)
    slots, buckets = np.nonzero(counts)
    yield pa.record_batch(
        {"slot": slots, "cell": buckets, "held": counts[slots, buckets]}
    )


def _filter_values_in_buckets(
    cells: Mapping[int, Sequence[int]], batches: _Batches
) -> _Batches:
    for columns in map(_columns, batches):
        matches = []
        for slot, column in enumerate(columns):
            values = column[~np.isnan(column)]
            buckets = cells.get(slot, [])
            values, counts = np.unique(
                values[np.isin(_bucketize(values), buckets)], return_counts=True
            )
            matches.append(
                (np.full(len(values), slot), _bucketize(values), values, counts)
            )
        fields = [np.concatenate(field) for field in zip(*matches)]
        yield pa.record_batch(fields, ["slot", "cell", "value", "copies"])


def _count_bins(edges: Mapping[int, Sequence[float]], batches: _Batches) -> _Batches:
    totals = {}
    num_bins = max(map(len, edges.values()), default=0) + 1
    for batch in batches:
        dates = batch["period"].to_numpy(zero_copy_only=False)
        columns = _columns(batch)
        periods, period_indices = np.unique(dates, return_inverse=True)
        counts = np.zeros((len(columns), len(periods) * num_bins), np.int64)
        for slot, slot_edges in edges.items():
            bins = period_indices * num_bins + np.searchsorted(
                slot_edges, columns[slot]
            )
            np.add.at(counts[slot], bins[~np.isnan(columns[slot])], 1)
        for period, period_counts in zip(periods, np.hsplit(counts, len(periods))):
            totals[period] = totals.get(period, 0) + period_counts
    for period, counts in totals.items():
        slots, bins = np.nonzero(counts)
        fields = [
            np.full(len(slots), period),
            slots.astype(np.int32),
            bins,
            counts[slots, bins],
        ]
        yield pa.record_batch(fields, ["period", "slot", "bin", "count"])
