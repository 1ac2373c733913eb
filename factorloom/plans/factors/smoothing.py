"""Trend and volatility factors based on exponential moving averages (EMAs)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, row_number

from factorloom.plans.market.bars import stock_window, read_bars, with_stock_return

# Smoothing factors for the standard 12, 26 and 9-bar MACD spans, and a volatility decay of 0.94.
FAST_WEIGHT = 2 / 13
SLOW_WEIGHT = 2 / 27
SIGNAL_WEIGHT = 0.2
VOLATILITY_WEIGHT = 0.06

_SCHEMA = (
    "dt date, trade_code string, ema_fast double, ema_slow double, trend double, "
    "trend_signal double, smooth_volatility double"
)


def compute_exponential_factors(bars: DataFrame) -> DataFrame:
    """Compute close-price EMAs, the MACD and signal lines, and exponentially weighted volatility.

    Each value depends on the previous one, which window functions cannot express. Spark partitions
    and sorts the bars, and the recurrence runs on Arrow batches that hold many stocks at once.
    """
    closes = with_stock_return(bars).select(
        "dt",
        "trade_code",
        row_number().over(stock_window()).alias("bar_no"),
        col("close_price").cast("double"),
        coalesce("stock_return", lit(0.0)).alias("stock_return"),
    )
    return closes.sortWithinPartitions("trade_code", "dt").mapInArrow(
        _smooth_batches, _SCHEMA
    )


def _smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = (FAST_WEIGHT, SLOW_WEIGHT, SIGNAL_WEIGHT, VOLATILITY_WEIGHT)
    fast_ema, slow_ema, signal_ema, variance_ema = map(
        _ExponentialMovingAverage, weights
    )
    for batch in batches:
        bar_no, close, returns = (column.to_numpy() for column in batch.columns[2:])
        is_first_bar = bar_no == 1
        fast = fast_ema.over(close, is_first_bar)
        slow = slow_ema.over(close, is_first_bar)
        variance = variance_ema.over(returns**2, restarts=bar_no <= 2)
        yield pa.record_batch(
            {
                "dt": batch["dt"],
                "trade_code": batch["trade_code"],
                "ema_fast": fast,
                "ema_slow": slow,
                "trend": fast - slow,
                "trend_signal": signal_ema.over(fast - slow, is_first_bar),
                "smooth_volatility": pa.array(np.sqrt(variance), mask=is_first_bar),
            }
        )


@dataclass
class _ExponentialMovingAverage:
    """An exponential moving average that carries its state across batches."""

    weight: float
    last: float = 0.0

    def over(self, values: np.ndarray, restarts: np.ndarray) -> np.ndarray:
        """Return the EMA at each value, using a prefix scan that doubles its stride each step."""
        decay = np.append(0, np.where(restarts, 0, 1 - self.weight))
        sums = np.append(self.last, np.where(restarts, values, self.weight * values))
        stride = 1
        while decay.any():
            sums[stride:] += decay[stride:] * sums[:-stride]
            decay[stride:] *= decay[:-stride]
            stride *= 2
        self.last = sums[-1]
        return sums[1:]


def smoothed_trend_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bars and compute EMAs, MACD and exponentially weighted volatility for each."""
    return compute_exponential_factors(read_bars(spark, data_dir))
