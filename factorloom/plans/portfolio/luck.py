"""Monte Carlo significance test of strategy returns against random stock selection.

Each trial keeps every position's weight and holding period, but samples its stock from the buyable
universe. Each period's returns are bucketed into a bounded number of equally likely strata, which
is exact when the number of stocks does not exceed that bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    product,
    sort_array,
    xxhash64,
)

from factorloom.functions.vectors import collect_in_order, from_matrix
from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.ranking import with_group_position
from factorloom.operators.reuse import materialize
from factorloom.operators.skew import repartition_for_fanout
from factorloom.plans.market.bars import Market
from factorloom.plans.market.limits import with_limit_up
from factorloom.plans.market.resample import with_price
from factorloom.plans.market.universe import filter_eligible
from factorloom.plans.portfolio.attribution import (
    get_boundary_prices,
    compute_contributions,
    return_since_entry,
)
from factorloom.plans.portfolio.positions import PORTFOLIO_KEY, read_positions

# The standard error of a p-value is at most 0.5 / sqrt(TRIALS), about 0.016.
TRIALS = 1000

_NUM_STRATA = 2048
_POSITIONS_PER_DRAW = 1000
_DRAWS_PER_TASK = 5000
_MAX_BROADCAST_PERIODS = 8192
_TIE_TOLERANCE = 1e-9
_PERIOD_KEY = ["exec_date", "end_date"]


def compute_buyable_returns(
    periods: DataFrame, market: Market, prices: DataFrame
) -> DataFrame:
    """Summarize buyable stocks per period: count (``stocks``), ``mean_return`` and ``strata``."""
    last_trading_day = market.calendar.numbered(
        market.calendar.count_through("exec_date")
    )
    bars = with_limit_up(market.closes).join(
        periods.withColumn("dt", last_trading_day), "dt"
    )
    universe = filter_eligible(bars.where(~F.col("limit_up")), market.st_periods)
    universe = with_price(universe, prices, "exec_date", "entry_price")
    universe = with_price(universe, prices, "end_date", "exit_price")
    stock_return = return_since_entry("exit_price").alias("r")
    returns = materialize(universe.select(*_PERIOD_KEY, "trade_code", stock_return))
    stratum = expr(f"(position - 1) * least(group_size, {_NUM_STRATA}) div group_size")
    return (
        with_group_position(returns, _PERIOD_KEY, ["r", "trade_code"])
        .groupBy(*_PERIOD_KEY, stratum.alias("stratum"))
        .agg(count("*").alias("stocks"), F.sum("r").alias("summed"))
        .groupBy(*_PERIOD_KEY)
        .agg(
            F.sum("stocks").alias("stocks"),
            (F.sum("summed") / F.sum("stocks")).alias("mean_return"),
            collect_in_order(F.col("summed") / F.col("stocks"), "stratum").alias(
                "strata"
            ),
        )
    )


def run_monte_carlo_test(
    positions: DataFrame, market: Market, trials: int = TRIALS
) -> DataFrame:
    """Compute each strategy's total return, expected return under random selection and p-value.

    The p-value is the fraction of trials that match or exceed the strategy's total return.
    """
    prices = get_boundary_prices(positions, market, held_only=False)
    holdings = materialize(compute_contributions(positions, market, prices))
    portfolios = materialize(
        holdings.groupBy("strategy_id", *_PERIOD_KEY).agg(
            F.sum("contribution").alias("gain"),
            F.sum("weight").alias("invested"),
            ceil(count("*") / _POSITIONS_PER_DRAW).alias("draws"),
        )
    )
    universe_stats = materialize(
        compute_buyable_returns(
            portfolios.select(*_PERIOD_KEY).distinct(), market, prices
        )
    )
    expected_return = F.col("invested") * coalesce("mean_return", lit(0.0))
    strategy_returns = (
        portfolios.join(universe_stats, _PERIOD_KEY, "left")
        .groupBy("strategy_id")
        .agg(
            count("*").alias("period_count"),
            (product(1 + F.col("gain")) - 1).alias("total_return"),
            (product(1 + expected_return) - 1).alias("random_return"),
        )
    )
    draw_id = pmod(xxhash64("trade_code"), "draws").alias("draw")
    draws = materialize(
        holdings.join(
            prepare_join_lookup(portfolios.select(*PORTFOLIO_KEY, "draws")),
            PORTFOLIO_KEY,
        )
        .groupBy("strategy_id", *_PERIOD_KEY, "draws", draw_id)
        .agg(sort_array(collect_list("weight")).alias("weights"))
    )
    trial_returns = (
        _simulate_trial_gains(
            draws, prepare_join_lookup(universe_stats, _MAX_BROADCAST_PERIODS), trials
        )
        .groupBy("strategy_id", "trial")
        .agg((product(1 + F.col("gain")) - 1).alias("outcome"))
    )
    at_least_observed = (
        F.col("outcome") >= F.col("total_return") - _TIE_TOLERANCE
    ).cast("int")
    joined = strategy_returns.join(trial_returns, "strategy_id")
    return joined.groupBy(*strategy_returns.columns).agg(
        avg(at_least_observed).alias("p_value")
    )


def _simulate_trial_gains(
    draws: DataFrame, universe_stats: DataFrame, trials: int
) -> DataFrame:
    """Simulate each portfolio's ``gain`` per ``trial``.

    A draw is a hash bucket of a portfolio's positions. Single-draw portfolios are partitioned by
    strategy, so their gains can be compounded before any shuffle. Only multi-draw portfolios are
    split across tasks and need their partial gains summed.
    """

    def simulate_gains(df: DataFrame, *partition_keys: str) -> DataFrame:
        trial_gains = posexplode(_sample_random_gains(trials)).alias("trial", "gain")
        partitioned = repartition_for_fanout(df, partition_keys, _DRAWS_PER_TASK)
        return partitioned.join(universe_stats, _PERIOD_KEY, "left").select(
            *PORTFOLIO_KEY, trial_gains
        )

    partial_gains = simulate_gains(draws.where("draws > 1"), *PORTFOLIO_KEY, "draw")
    multi_draw_gains = partial_gains.groupBy(*PORTFOLIO_KEY, "trial").agg(
        F.sum("gain").alias("gain")
    )
    return simulate_gains(draws.where("draws = 1"), "strategy_id").unionByName(
        multi_draw_gains
    )


def _sample_random_gains(trials: int) -> Column:
    """Sample one weighted return per trial, seeded by the row's key for reproducibility."""

    @arrow_udf("array<double>")
    def sample_gains(
        seeds: pa.Array, weights: pa.Array, stock_counts: pa.Array, strata: pa.Array
    ) -> pa.Array:
        gains = np.zeros((len(seeds), trials))
        for i, (seed, num_stocks) in enumerate(
            zip(seeds.to_pylist(), stock_counts.to_pylist())
        ):
            if num_stocks:
                row_weights, returns = (
                    np.asarray(col[i].values) for col in (weights, strata)
                )
                rng = np.random.default_rng(seed % 2**64)
                stock_indices = rng.integers(
                    num_stocks, size=(trials, len(row_weights))
                )
                gains[i] = (
                    returns[stock_indices * len(returns) // num_stocks] @ row_weights
                )
        return from_matrix(gains)

    return sample_gains(xxhash64(*PORTFOLIO_KEY, "draw"), "weights", "stocks", "strata")


def strategy_luck_test(
    spark: SparkSession, data_dir: str, trials: int = TRIALS
) -> DataFrame:
    """Test each strategy's return against random portfolios of buyable main-board stocks."""
    market = Market.read(spark, data_dir, reuse_closes=True)
    return run_monte_carlo_test(read_positions(spark, data_dir), market, trials)
