"""The investable universe: main-board stocks that are not under special treatment (ST)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lead, least

from factorloom.functions.calendar import date_literal
from factorloom.functions.exchange import is_main_board
from factorloom.plans.market.bars import Market


def with_special_treatment(
    df: DataFrame, st_periods: DataFrame, date_col: str = "dt"
) -> DataFrame:
    """Add ``under_st``: whether ``date_col`` falls within one of the stock's ST periods."""
    join_condition = (col("trade_code") == col("spell_code")) & col(date_col).between(
        col("spell_start"), col("spell_end")
    )
    joined = df.join(_build_disjoint_intervals(st_periods), join_condition, "left")
    return joined.select(*df.columns, col("spell_code").isNotNull().alias("under_st"))


def is_eligible() -> Column:
    """Match non-ST main-board stocks. Requires ``under_st`` from ``with_special_treatment``."""
    return is_main_board() & ~col("under_st")


def filter_eligible(
    df: DataFrame, st_periods: DataFrame, date_col: str = "dt"
) -> DataFrame:
    """Filter to the universe. Apply after window functions, which need all of a stock's bars."""
    return (
        with_special_treatment(df, st_periods, date_col)
        .where(is_eligible())
        .drop("under_st")
    )


def _build_disjoint_intervals(st_periods: DataFrame) -> DataFrame:
    """Convert ST periods to equivalent disjoint intervals so that a join cannot duplicate rows."""
    window = Window.partitionBy("trade_code").orderBy("start_dt")
    running_max_end = F.max("end_dt").over(window)
    day_before_next_start = date_sub(lead("start_dt").over(window), 1)
    return (
        st_periods.groupBy("trade_code", "start_dt")
        .agg(F.max(coalesce("end_dt", date_literal(date.max))).alias("end_dt"))
        .select(
            col("trade_code").alias("spell_code"),
            col("start_dt").alias("spell_start"),
            least(running_max_end, day_before_next_start).alias("spell_end"),
        )
    )


def main_board_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's investable stocks with their closing prices."""
    market = Market.read(spark, data_dir)
    return filter_eligible(market.closes, market.st_periods)
