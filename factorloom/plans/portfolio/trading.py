"""Rebalance trades, turnover and transaction costs, order sizing and market capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lead,
    lit,
    when,
)

from factorloom.operators.reuse import materialize
from factorloom.plans.market.bars import Market, stock_window, read_bars
from factorloom.plans.portfolio.attribution import compute_contributions, drifted_weight
from factorloom.plans.portfolio.positions import (
    PORTFOLIO_KEY,
    POSITION_KEY,
    rebalance_window,
    get_latest_portfolios,
    read_positions,
    build_rebalance_sequence,
    with_prior_bar,
)
from factorloom.sources.signal_files import (
    SIGNAL_COLUMNS,
    write_signal_file_per_strategy,
)
from factorloom.sources.tables import read_table
from factorloom.sources.workspace import resolve_output_folder

LOT_SIZE = 100
COST_RATE = 0.001
LIQUIDITY_LOOKBACK_BARS = 20


def _align_rebalance_weights(positions: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Return ``old_weight`` and ``new_weight`` per portfolio and stock, using 0 if not held.

    ``outgoing`` holds each position's ``old_weight`` and the ``next_exec_date`` at which it ends.
    """
    old_weights = outgoing.where(col("next_exec_date").isNotNull()).select(
        "strategy_id",
        col("next_exec_date").alias("exec_date"),
        "trade_code",
        "old_weight",
    )
    return (
        positions.select(*POSITION_KEY, col("weight").alias("new_weight"))
        .unionByName(old_weights, allowMissingColumns=True)
        .fillna({"old_weight": 0.0, "new_weight": 0.0})
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum("old_weight").alias("old_weight"),
            F.sum("new_weight").alias("new_weight"),
        )
        .withColumn("weight_change", col("new_weight") - col("old_weight"))
    )


def compute_target_weight_trades(positions: DataFrame) -> DataFrame:
    """Compute buys and sells as target weight changes between consecutive rebalances."""
    outgoing = positions.join(build_rebalance_sequence(positions), PORTFOLIO_KEY)
    weight_change = col("weight_change")
    return (
        _align_rebalance_weights(
            positions, outgoing.withColumn("old_weight", col("weight"))
        )
        .where(weight_change != 0)
        .withColumn("side", when(weight_change > 0, "buy").otherwise("sell"))
    )


def compute_turnover(contributions: DataFrame, cost_rate: float) -> DataFrame:
    """Compute drift-adjusted turnover and the return net of costs for each rebalance.

    ``contributions`` is the output of ``compute_contributions``.
    """
    contributions = materialize(contributions)
    period_returns = (
        contributions.groupBy(*PORTFOLIO_KEY)
        .agg(F.sum("contribution").alias("gross_return"))
        .withColumn("next_exec_date", lead("exec_date").over(rebalance_window()))
    )
    outgoing = contributions.join(period_returns, PORTFOLIO_KEY).withColumn(
        "old_weight", drifted_weight()
    )
    weight_change = col("weight_change")
    zero = lit(0.0)
    costs = cost_rate * (col("bought") + col("sold"))
    return (
        _align_rebalance_weights(contributions, outgoing)
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            F.sum(greatest(zero, weight_change)).alias("bought"),
            F.sum(greatest(zero, -weight_change)).alias("sold"),
        )
        .join(period_returns.drop("next_exec_date"), PORTFOLIO_KEY)
        .withColumn("net_return", col("gross_return") - costs)
    )


def build_whole_lot_orders(
    positions: DataFrame, bars: DataFrame, strategies: DataFrame
) -> DataFrame:
    """Size orders from allocated capital at the last known close, rounding down to whole lots."""
    funded_positions = positions.join(
        strategies.where(col("capital") > 0), "strategy_id"
    )
    closes = bars.select("dt", "trade_code", col("close_price").alias("ref_price"))
    lots = expr(
        f"(capital * cast(weight AS decimal(7,6))) div (ref_price * {LOT_SIZE})"
    )
    order_value = coalesce(col("shares") * col("ref_price"), lit(0)).cast(
        "decimal(18,2)"
    )
    return (
        with_prior_bar(funded_positions, closes)
        .withColumn("shares", coalesce(lots, lit(0)) * LOT_SIZE)
        .select("strategy_id", "trade_code", "exec_date", "ref_price", "shares")
        .withColumn("order_value", order_value)
    )


def compute_crowding(
    positions: DataFrame, bars: DataFrame, strategies: DataFrame
) -> DataFrame:
    """Express each stock's total target value across strategies in days of average traded value."""
    target_value = col("weight") * coalesce(col("capital").cast("double"), lit(0.0))
    demand = materialize(
        positions.join(strategies, "strategy_id", "left")
        .groupBy("exec_date", "trade_code")
        .agg(
            count("*").alias("strategy_count"),
            F.sum(target_value).alias("target_value"),
        )
    )
    lookback_window = stock_window().rowsBetween(1 - LIQUIDITY_LOOKBACK_BARS, 0)
    mean_amount = avg(col("amount").cast("double")).over(lookback_window)
    amounts = bars.select("dt", "trade_code", mean_amount.alias("usual_amount"))
    avg_daily_amount = col("usual_amount")
    return with_prior_bar(demand, amounts).withColumn(
        "days_of_trading",
        when(avg_daily_amount > 0, col("target_value") / avg_daily_amount),
    )


def rebalance_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategy's buys and sells as changes in target weight between rebalances."""
    return compute_target_weight_trades(read_positions(spark, data_dir))


def portfolio_turnover(
    spark: SparkSession, data_dir: str, cost_rate: float = COST_RATE
) -> DataFrame:
    """Report each rebalance's drift-adjusted turnover and its return net of transaction costs."""
    contributions = compute_contributions(
        read_positions(spark, data_dir), Market.read(spark, data_dir)
    )
    return compute_turnover(contributions, cost_rate)


def basket_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each strategy's latest weights to whole-lot share counts."""
    latest_positions = get_latest_portfolios(read_positions(spark, data_dir))
    strategies = read_table(spark, data_dir, "strategies")
    return build_whole_lot_orders(
        latest_positions, read_bars(spark, data_dir), strategies
    )


def position_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's total target value across strategies with its average traded value."""
    strategies = read_table(spark, data_dir, "strategies")
    return compute_crowding(
        read_positions(spark, data_dir), read_bars(spark, data_dir), strategies
    )


def strategy_signal_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each strategy's latest portfolio to its own basket file and return the rows written."""
    latest_positions = get_latest_portfolios(read_positions(spark, data_dir))
    signals = materialize(latest_positions.select("strategy_id", *SIGNAL_COLUMNS))
    write_signal_file_per_strategy(
        signals, resolve_output_folder(spark, "signal_files", output_dir)
    )
    return signals
