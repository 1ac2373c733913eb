"""The weekly strategy scored by simple momentum, which requires no trained model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, product

from factorloom.functions.calendar import Rebalance
from factorloom.functions.numeric import RANKING_DECIMALS, simple_return
from factorloom.operators.bounded import create_local_dataframe
from factorloom.operators.reuse import materialize
from factorloom.plans.market.bars import Market, stock_window
from factorloom.plans.selection import rules
from factorloom.sources.signal_files import read_signal_file, write_signal_file
from factorloom.sources.workspace import resolve_output_folder

MOMENTUM_BARS = 20
CANDIDATE_PICKS = 20
SWEEP_SIZES = (10, 15, 20, 100, 150, 200)


def with_base_close(bars: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add ``base_close``, the close from which momentum is measured."""
    base_close = lag("close_price", MOMENTUM_BARS).over(window or stock_window())
    return bars.withColumn("base_close", base_close)


def momentum() -> Column:
    return F.round(simple_return("close_price", "base_close"), RANKING_DECIMALS)


def compute_momentum_scores(
    closes: DataFrame, rebalances: Sequence[Rebalance]
) -> DataFrame:
    """Return signal-day bars with momentum as ``pred``, which is null if history is too short."""
    signal_bars = rules.signal_day_bars(with_base_close(closes), rebalances)
    return signal_bars.withColumn("pred", momentum())


def signal_candidates(
    spark: SparkSession, data_dir: str, top_n: int = CANDIDATE_PICKS
) -> DataFrame:
    """Return each week's picks and reserve candidates with their execution date."""
    market = Market.read(spark, data_dir)
    scored = compute_momentum_scores(market.closes, market.calendar.weekly_rebalances())
    return (
        rules.ranked_candidates(scored, market.st_periods, top_n)
        .select("signal_date", "trade_code", "exec_date", "pred", "pick_rank")
        .withColumn("is_reserve", col("pick_rank") > top_n)
    )


def weekly_holdings(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = rules.PROFILE_SIZES
) -> DataFrame:
    """Return each week's aggressive and defensive equal-weight momentum portfolios."""
    market = Market.read(spark, data_dir)
    scored = compute_momentum_scores(market.closes, market.calendar.weekly_rebalances())
    return rules.equal_weight_holdings(scored, market.st_periods, sizes)


def latest_signal_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = rules.AGGRESSIVE_SIZE,
) -> DataFrame:
    """Publish the newest momentum portfolio as ``latest_signal.csv`` and return its lines."""
    market = Market.read(spark, data_dir)
    latest = rules.latest_rebalance(market)
    closes = (
        market.closes_since(latest.signal_date, MOMENTUM_BARS)
        if latest
        else market.closes
    )
    scored = compute_momentum_scores(closes, [latest] if latest else [])
    holdings = rules.equal_weight_holdings(
        scored, market.st_periods, [top_n], market.newest_day
    )
    folder = resolve_output_folder(spark, "latest_signal", output_dir)
    write_signal_file(holdings, folder)
    return read_signal_file(folder)


def top_n_sweep(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = SWEEP_SIZES,
    year: int = 2025,
) -> DataFrame:
    """Compute the momentum strategy's weekly returns and net value for each portfolio size."""
    market = Market.read(spark, data_dir)
    rebalances = rules.rebalances_in(market, year)
    scored = compute_momentum_scores(market.closes, rebalances)
    holdings = rules.equal_weight_holdings(scored, market.st_periods, sizes)
    all_periods = create_local_dataframe(
        spark,
        ((size, rebalance.exec_date) for size in sizes for rebalance in rebalances),
        "top_n int, exec_date date",
    )
    portfolio_return = F.sum(col("weight") * col("stock_return"))
    cumulative_window = Window.partitionBy("top_n").orderBy("exec_date")
    return (
        rules.with_holding_return(materialize(holdings), market)
        .unionByName(all_periods, allowMissingColumns=True)
        .groupBy("top_n", "exec_date")
        .agg(
            count("trade_code").alias("held_count"),
            coalesce(portfolio_return, lit(0.0)).alias("period_return"),
        )
        .withColumn(
            "net_value", product(1 + col("period_return")).over(cumulative_window)
        )
    )
