"""Equal-weighted indexes and per-stock market betas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, expr, lag, product, row_number

from factorloom.functions.exchange import is_main_board
from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.rolling import Rolling
from factorloom.plans.market.bars import stock_window, read_bars, with_stock_return
from factorloom.sources.tables import read_table

_BETA_WINDOW_SIZES = (4, 12, 60)
BETA_BARS = _BETA_WINDOW_SIZES[-1]


def compute_stock_returns(bars: DataFrame) -> DataFrame:
    return with_stock_return(bars).select("dt", "trade_code", "stock_return").dropna()


def compute_market_returns(bars: DataFrame) -> DataFrame:
    """Compute the mean return of main-board stocks for each day."""
    returns = compute_stock_returns(bars.where(is_main_board()))
    return returns.groupBy("dt").agg(avg("stock_return").alias("market_return"))


def compute_style_indexes(bars: DataFrame, pool: DataFrame) -> DataFrame:
    """Compute a daily index per pool style. A stock listed under two styles counts once in each."""
    constituents = pool.select("trade_code", "pool_style").dropna().distinct()
    cumulative_window = Window.partitionBy("pool_style").orderBy("dt")
    return (
        compute_stock_returns(bars.join(constituents, "trade_code", "left_semi"))
        .join(constituents, "trade_code")
        .groupBy("pool_style", "dt")
        .agg(count("*").alias("stock_count"), avg("stock_return").alias("mean_return"))
        .withColumn(
            "index_value", product(1 + col("mean_return")).over(cumulative_window)
        )
    )


def compute_rolling_betas(bars: DataFrame) -> DataFrame:
    """Compute main-board betas and residual returns, fitting on each stock's prior 60 returns."""
    market_returns = prepare_join_lookup(compute_market_returns(bars))
    returns = compute_stock_returns(bars.where(is_main_board())).join(
        market_returns, "dt"
    )
    rolling = Rolling("trade_code", "dt", _BETA_WINDOW_SIZES)
    slope = expr(rolling.last(BETA_BARS).slope("stock_return", "market_return"))
    return (
        rolling.attach(returns, keep=["stock_return", "market_return"])
        .select(
            "dt",
            "trade_code",
            "stock_return",
            "market_return",
            lag(slope).over(stock_window()).alias("beta"),
            row_number().over(stock_window()).alias("return_no"),
        )
        .where(col("return_no") > BETA_BARS)
        .drop("return_no")
        .withColumn(
            "own_return", col("stock_return") - col("beta") * col("market_return")
        )
    )


def pool_style_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-weighted daily indexes of the pool's growth and value stocks."""
    return compute_style_indexes(
        read_bars(spark, data_dir), read_table(spark, data_dir, "stock_pool")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each main-board stock's daily return into market and residual components."""
    return compute_rolling_betas(read_bars(spark, data_dir))
