"""Trading gaps: periods in which a listed stock has no trades due to halts or missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lead, least, lit, row_number, when

from factorloom.functions.calendar import date_literal
from factorloom.plans.market.bars import Market, stock_window
from factorloom.sources.tables import read_table


def find_trading_gaps(market: Market, securities: DataFrame) -> DataFrame:
    """Find runs of consecutive trading days on which a stock has no volume.

    Each stock is checked from its first bar until the latest market date or its delisting.
    Gaps are derived from the distance between traded days, so missing days are never generated.
    """
    calendar = market.calendar
    is_traded = coalesce(calendar.contains("dt") & (col("volume") > 0), lit(False))
    boundary_bars = market.bars.select(
        "trade_code",
        "dt",
        is_traded.alias("traded"),
        (row_number().over(stock_window()) == 1).alias("is_first"),
        calendar.count_before("dt").alias("days_before"),
    ).where(col("traded") | col("is_first"))

    gap_start = col("first")
    gap_end = col("last")
    last_expected = col("last_due")
    gaps = boundary_bars.select(
        "trade_code",
        (col("days_before") + when(col("traded"), 2).otherwise(1)).alias("first"),
        lead("days_before", default=len(calendar.days))
        .over(stock_window())
        .alias("last"),
    ).where(gap_start <= gap_end)

    cutoff_date = least("delist_date", date_literal(market.newest_day))
    cutoffs = securities.select(
        "trade_code", calendar.count_through(cutoff_date).alias("last_due")
    )
    return (
        gaps.join(cutoffs, "trade_code")
        .withColumn("last", least(gap_end, last_expected))
        .where(gap_start <= gap_end)
        .select(
            "trade_code",
            calendar.numbered(gap_start).alias("first_dt"),
            calendar.numbered(gap_end).alias("last_dt"),
            (gap_end - gap_start + 1).cast("bigint").alias("idle_days"),
            (gap_end == last_expected).alias("is_open"),
        )
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed stock's trading gaps, flagging those that are still open."""
    return find_trading_gaps(
        Market.read(spark, data_dir), read_table(spark, data_dir, "securities")
    )
