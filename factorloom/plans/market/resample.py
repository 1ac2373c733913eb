"""Resample bars by forward-filling missing days or aggregating to weekly frequency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    trunc,
    try_element_at,
)

from factorloom.functions.calendar import Calendar
from factorloom.functions.numeric import simple_return
from factorloom.functions.vectors import collect_in_order
from factorloom.operators.reuse import materialize
from factorloom.plans.market.bars import Market, stock_window, read_bars


def forward_fill_bars(
    bars: DataFrame, calendar: Calendar, past_last_bar: bool = True
) -> DataFrame:
    """Forward-fill each stock's bars over ``calendar``.

    ``dt`` is the calendar date and ``price_dt`` is the date of the source bar.
    This turns an as-of lookup into an equi-join on stock and date.
    """
    valid_until = date_sub(lead("dt").over(stock_window()), 1)
    if not past_last_bar:
        valid_until = coalesce(valid_until, "dt")
    return (
        bars.withColumn("valid_until", valid_until)
        .withColumnRenamed("dt", "price_dt")
        .withColumn("dt", explode(calendar.between("price_dt", "valid_until")))
        .drop("valid_until")
    )


def with_price(
    df: DataFrame, prices: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Add the close on ``date_col`` from ``forward_fill_bars`` output, or null if there is none.

    Spark cannot estimate how many rows the forward fill adds, so a merge hint prevents a broadcast.
    """
    price_lookup = prices.select(
        "trade_code", col("dt").alias(date_col), col("close_price").alias(output_col)
    )
    return df.join(price_lookup.hint("merge"), ["trade_code", date_col], "left")


def with_price_path(df: DataFrame, closes: DataFrame, calendar: Calendar) -> DataFrame:
    """Add each stock's ``price_path`` array, so one join supports lookups for any number of dates.

    A path runs from the stock's first price to the end of ``calendar``, which bounds its length.
    Paths are materialized and reshuffled so that adaptive execution can split skewed partitions.
    """
    path = collect_in_order(col("close_price").cast("double"), "dt").alias("price_path")
    paths = materialize(
        forward_fill_bars(closes, calendar).groupBy("trade_code").agg(path)
    )
    return df.join(paths.hint("merge"), "trade_code", "left")


def price_on(date_col: str, calendar: Calendar) -> Column:
    """Look up the close on ``date_col`` in ``price_path``, or null if there is none.

    The date must be in ``calendar``.
    """
    return try_element_at(
        "price_path", calendar.count_through(date_col) - len(calendar.days) - 1
    )


def fill_calendar_prices(closes: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute a price and a return for every trading day from a stock's first bar to its last."""
    return forward_fill_bars(closes, calendar, past_last_bar=False).select(
        "trade_code",
        "dt",
        "price_dt",
        "close_price",
        (col("price_dt") != col("dt")).alias("is_filled"),
        simple_return("close_price", lag("close_price").over(stock_window())).alias(
            "daily_return"
        ),
    )


def resample_weekly(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per stock and Monday-based week, with the return since the prior bar."""
    weekly_window = Window.partitionBy("trade_code").orderBy("week_start")
    return (
        bars.repartition("trade_code")
        .groupBy("trade_code", trunc("dt", "week").alias("week_start"))
        .agg(
            min_by("open_price", "dt").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "dt").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.sum("amount").alias("amount"),
            count("*").alias("bar_count"),
        )
        .withColumn(
            "week_return",
            simple_return("close_price", lag("close_price").over(weekly_window)),
        )
    )


def calendar_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each stock to the trading calendar, forward-filling missing closes."""
    market = Market.read(spark, data_dir)
    return fill_calendar_prices(market.closes, market.calendar)


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly bars, matching the portfolio rebalancing frequency."""
    return resample_weekly(read_bars(spark, data_dir))
