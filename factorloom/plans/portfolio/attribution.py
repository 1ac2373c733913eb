"""Portfolio return attribution and valuation of current holdings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide

from factorloom.functions.calendar import Calendar, date_literal
from factorloom.functions.numeric import simple_return
from factorloom.operators.bounded import collect_distinct_days, prepare_join_lookup
from factorloom.operators.reuse import materialize
from factorloom.plans.market.bars import Market
from factorloom.plans.market.resample import forward_fill_bars, with_price
from factorloom.plans.portfolio.positions import (
    PORTFOLIO_KEY,
    POSITION_KEY,
    filter_executed,
    get_latest_portfolios,
    filter_to_held_stocks,
    read_positions,
    with_holding_period,
)
from factorloom.sources.tables import read_table

UNKNOWN_INDUSTRY = "unknown"


def get_period_boundaries(positions: DataFrame, market: Market) -> Calendar:
    """Return a calendar of all holding period start and end dates."""
    as_of_date = market.newest_day
    exec_dates = collect_distinct_days(
        filter_executed(positions, as_of_date), "exec_date"
    )
    return Calendar([*exec_dates, as_of_date] if exec_dates else [])


def get_boundary_prices(
    positions: DataFrame, market: Market, held_only: bool = True
) -> DataFrame:
    """Return forward-filled closes at period boundaries, for held stocks or all stocks."""
    closes = (
        filter_to_held_stocks(market.closes, positions) if held_only else market.closes
    )
    return materialize(
        forward_fill_bars(closes, get_period_boundaries(positions, market))
    )


def return_since_entry(price_col: str) -> Column:
    """Compute the return from ``entry_price`` to ``price_col``, or 0 if a price is missing."""
    return coalesce(simple_return(price_col, "entry_price"), lit(0.0))


def compute_contributions(
    positions: DataFrame, market: Market, prices: DataFrame | None = None
) -> DataFrame:
    """Compute each executed position's holding period return and weighted contribution."""
    prices = prices or get_boundary_prices(positions, market)
    holdings = with_holding_period(positions, market.newest_day)
    holdings = with_price(holdings, prices, "exec_date", "entry_price")
    holdings = with_price(holdings, prices, "end_date", "exit_price")
    return (
        holdings.select(
            *POSITION_KEY, "end_date", "weight", "entry_price", "exit_price"
        )
        .withColumn("stock_return", return_since_entry("exit_price"))
        .withColumn("contribution", col("weight") * col("stock_return"))
    )


def with_industry(df: DataFrame, securities: DataFrame, how: str = "left") -> DataFrame:
    joined = df.join(securities.select("trade_code", "industry"), "trade_code", how)
    return joined.fillna({"industry": UNKNOWN_INDUSTRY})


def compute_industry_effects(
    positions: DataFrame, market: Market, securities: DataFrame
) -> DataFrame:
    """Decompose each portfolio's return per industry into industry and selection effects."""
    prices = get_boundary_prices(positions, market, held_only=False)
    benchmark_key = ["exec_date", "end_date", "industry"]
    exposures = materialize(
        with_industry(compute_contributions(positions, market, prices), securities)
        .groupBy("strategy_id", *benchmark_key)
        .agg(
            F.sum("weight").alias("weight"), F.sum("contribution").alias("contribution")
        )
    )
    # Strategies share holding periods, so compute each industry's mean return once per period.
    entry_prices = prices.where(col("dt") == col("price_dt")).select(
        "trade_code",
        col("dt").alias("exec_date"),
        col("close_price").alias("entry_price"),
    )
    constituents = with_industry(entry_prices, securities, "inner").join(
        exposures.select(*benchmark_key).distinct(), ["exec_date", "industry"]
    )
    benchmarks = (
        with_price(constituents, prices, "end_date", "exit_price")
        .groupBy(*benchmark_key)
        .agg(avg(return_since_entry("exit_price")).alias("industry_return"))
    )
    return (
        exposures.join(benchmarks, benchmark_key, "left")
        .fillna({"industry_return": 0.0})
        .select(*PORTFOLIO_KEY, "industry", "weight", "contribution", "industry_return")
        .withColumn("industry_effect", col("weight") * col("industry_return"))
        .withColumn("selection_effect", col("contribution") - col("industry_effect"))
    )


def value_latest_holdings(positions: DataFrame, market: Market) -> DataFrame:
    """Mark each strategy's latest executed portfolio to market and compute its drifted weights."""
    holdings = get_latest_portfolios(filter_executed(positions, market.newest_day))
    prices = get_boundary_prices(holdings, market)
    last_prices = prices.where(col("dt") == date_literal(market.newest_day)).select(
        "trade_code", col("close_price").alias("last_price"), "price_dt"
    )
    holdings = holdings.select("strategy_id", "trade_code", "exec_date", "weight")
    valued = materialize(
        with_price(holdings, prices, "exec_date", "entry_price")
        .join(last_prices, "trade_code", "left")
        .select(*holdings.columns, "entry_price", "last_price", "price_dt")
        .withColumn("stock_return", return_since_entry("last_price"))
    )
    gross_return = F.sum(col("weight") * col("stock_return")).alias("gross_return")
    joined = valued.join(
        prepare_join_lookup(valued.groupBy(*PORTFOLIO_KEY).agg(gross_return)),
        PORTFOLIO_KEY,
    )
    return joined.select(*valued.columns, drifted_weight().alias("current_weight"))


def drifted_weight() -> Column:
    """Compute a position's weight after applying the stock and portfolio returns."""
    return try_divide(
        col("weight") * (1 + col("stock_return")), 1 + col("gross_return")
    )


def stock_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each holding period's portfolio return to the stocks held."""
    return compute_contributions(
        read_positions(spark, data_dir), Market.read(spark, data_dir)
    )


def industry_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each holding period's return to industry allocation and stock selection."""
    positions = read_positions(spark, data_dir)
    market = Market.read(spark, data_dir)
    return compute_industry_effects(
        positions, market, read_table(spark, data_dir, "securities")
    )


def final_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each strategy's latest executed portfolio at the last known prices."""
    return value_latest_holdings(
        read_positions(spark, data_dir), Market.read(spark, data_dir)
    )
