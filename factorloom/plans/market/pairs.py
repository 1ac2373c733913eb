"""Highly correlated stock pairs, for replacing untradable picks or detecting concentration risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    flatten,
    lag,
    lit,
    size,
)

from factorloom.functions.calendar import Calendar
from factorloom.functions.vectors import collect_in_order
from factorloom.operators.similarity import find_correlated_pairs
from factorloom.plans.market.bars import Market, stock_window, with_stock_return


def build_return_series(
    bars: DataFrame, calendar: Calendar, min_bars: int
) -> DataFrame:
    """Build a zero-filled ``values`` array of returns over ``calendar`` for each stock ``id``.

    Stocks with fewer than ``min_bars`` bars in the calendar, or a constant series, are excluded.
    """
    zero = lit(0.0)
    day_no = calendar.count_through("dt")
    gap_length = day_no - lag(day_no, default=0).over(stock_window()) - 1
    padded_return = array_append(
        array_repeat(zero, gap_length), coalesce("stock_return", zero)
    )
    trailing_zeros = array_repeat(zero, len(calendar.days) - size("values"))
    return (
        with_stock_return(bars)
        .where(calendar.contains("dt"))
        .withColumn("piece", padded_return)
        .groupBy("trade_code")
        .agg(
            flatten(collect_in_order("piece", "dt")).alias("values"),
            count("*").alias("bars"),
        )
        .where(col("bars") >= min_bars)
        .select(
            col("trade_code").alias("id"),
            concat("values", trailing_zeros).alias("values"),
        )
        .where(array_min("values") < array_max("values"))
    )


def correlated_stock_pairs(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    threshold: float = 0.8,
    min_bars: int = 120,
    miss_rate: float = 0.025,
) -> DataFrame:
    """Find stock pairs whose daily return correlation in ``year`` is at least ``threshold``.

    Correlations are exact, but the search is approximate. ``miss_rate`` is the false negative
    rate at the threshold; more strongly correlated pairs are missed far less often.
    """
    market = Market.read(spark, data_dir)
    calendar = Calendar(day for day in market.calendar.days if day.year == year)
    pairs = find_correlated_pairs(
        build_return_series(market.closes, calendar, min_bars), threshold, miss_rate
    )
    return pairs.toDF("code_a", "code_b", "correlation")
