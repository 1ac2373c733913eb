"""Limit-up detection: bars that close at the daily upper price limit and cannot be bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, max_by, min_by

from factorloom.functions.exchange import is_main_board, upper_limit_price
from factorloom.functions.numeric import simple_return
from factorloom.operators.runs import find_consecutive_runs
from factorloom.plans.market.bars import stock_window, read_bars


def with_limit_up(bars: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add ``prev_close``, ``limit_price`` and ``limit_up`` (false for a stock's first bar)."""
    at_limit = col("close_price") >= col("limit_price")
    return (
        bars.withColumn("prev_close", lag("close_price").over(window or stock_window()))
        .withColumn("limit_price", upper_limit_price("prev_close"))
        .withColumn("limit_up", coalesce(at_limit, lit(False)))
    )


def find_limit_up_streaks(bars: DataFrame) -> DataFrame:
    """Find each stock's limit-up streaks, with the streak's return and the next bar's return."""
    flagged = with_limit_up(bars).withColumn(
        "next_close", lead("close_price").over(stock_window())
    )
    last_close = max_by("close_price", "dt")
    return (
        find_consecutive_runs(flagged, stock_window(), col("limit_up"))
        .groupBy("trade_code", "run")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").alias("bar_count"),
            simple_return(last_close, min_by("prev_close", "dt")).alias(
                "streak_return"
            ),
            simple_return(max_by("next_close", "dt"), last_close).alias("next_return"),
        )
        .drop("run")
    )


def limit_up_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with its upper limit price and a limit-up flag."""
    return with_limit_up(
        read_bars(spark, data_dir).select("dt", "trade_code", "close_price")
    )


def limit_up_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return main-board limit-up streaks with their lengths and subsequent returns."""
    return find_limit_up_streaks(read_bars(spark, data_dir).where(is_main_board()))
