"""Derive positions and their holding periods from raw signal records.

The data can be heavily skewed toward one strategy or even one portfolio. Positions are therefore
only aggregated and joined, and windows run over a strategy's dates, never over its positions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, lead, least, row_number

from factorloom.functions.calendar import Calendar, date_literal
from factorloom.operators.bounded import collect_distinct_days
from factorloom.operators.dedup import keep_last
from factorloom.operators.reuse import materialize
from factorloom.plans.market.resample import forward_fill_bars
from factorloom.sources.tables import read_table

PORTFOLIO_KEY = ["strategy_id", "exec_date"]
POSITION_KEY = [*PORTFOLIO_KEY, "trade_code"]


def rebalance_window() -> WindowSpec:
    """Return a window partitioned by strategy and ordered by execution date."""
    return Window.partitionBy("strategy_id").orderBy("exec_date")


def has_valid_weight() -> Column:
    return (col("weight") > 0) & (col("weight") <= 1)


def resolve_positions(signals: DataFrame) -> DataFrame:
    """Deduplicate signals, keeping the latest record per portfolio and stock.

    If the latest record has no valid weight, the stock is removed from the portfolio.
    """
    latest_signals = keep_last(
        signals.dropna(subset=POSITION_KEY), POSITION_KEY, "line_id"
    )
    return latest_signals.where(has_valid_weight()).drop("line_id")


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read positions from the signal archive, materialized because every job reuses them."""
    return materialize(resolve_positions(read_table(spark, data_dir, "signal_archive")))


def filter_executed(positions: DataFrame, as_of_date: date | None) -> DataFrame:
    return positions.where(col("exec_date") <= date_literal(as_of_date))


def get_latest_portfolios(positions: DataFrame) -> DataFrame:
    """Return the positions on each strategy's latest execution date."""
    latest_dates = positions.groupBy("strategy_id").agg(
        F.max("exec_date").alias("exec_date")
    )
    return positions.join(latest_dates, PORTFOLIO_KEY, "left_semi")


def build_rebalance_sequence(positions: DataFrame) -> DataFrame:
    """Return one row per portfolio, with its ``next_exec_date`` and an ``is_first`` flag."""
    return (
        positions.select(*PORTFOLIO_KEY)
        .distinct()
        .withColumn("next_exec_date", lead("exec_date").over(rebalance_window()))
        .withColumn("is_first", row_number().over(rebalance_window()) == 1)
    )


def with_holding_period(positions: DataFrame, as_of_date: date | None) -> DataFrame:
    """Return executed positions with ``end_date``: the next rebalance, capped at ``as_of_date``."""
    periods = build_rebalance_sequence(positions).withColumn(
        "end_date", least("next_exec_date", date_literal(as_of_date))
    )
    return filter_executed(positions, as_of_date).join(
        periods.drop("next_exec_date"), PORTFOLIO_KEY
    )


def filter_to_held_stocks(bars: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter bars to the stocks in ``positions`` to reduce downstream data volume."""
    return bars.join(
        positions.select("trade_code").distinct(), "trade_code", "left_semi"
    )


def with_prior_bar(df: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join each stock's latest bar strictly before ``exec_date``, or nulls if it has none."""
    prior_days = Calendar(collect_distinct_days(df, date_sub("exec_date", 1)))
    prior_bars = forward_fill_bars(filter_to_held_stocks(bars, df), prior_days)
    prior_bars = prior_bars.withColumn("exec_date", date_add("dt", 1)).drop(
        "dt", "price_dt"
    )
    return df.join(prior_bars.hint("merge"), ["exec_date", "trade_code"], "left")
