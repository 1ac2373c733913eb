"""Risk parity (equal risk contribution) portfolio weights.

The covariance matrix is shrunk by halving its off-diagonal entries. Let each row of ``Z`` be a
stock's centred returns, normalized to unit length. The shrunk correlation matrix is proportional
to ``I + Z Z^T``, and risk contributions are equal when ``u * (u + Z y) = 1`` with ``y = Z^T u``.
A stock's weight is proportional to its ``u`` divided by its volatility.

Given ``y``, the equation can be solved independently for each stock. Newton's method therefore
iterates on ``y``, which has one entry per day, and never builds a stock-by-stock matrix.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asinh,
    broadcast,
    col,
    exp,
    lit,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from factorloom.functions.calendar import Calendar
from factorloom.functions.numeric import simple_return
from factorloom.functions.vectors import collect_in_order, dot, to_matrix, total
from factorloom.operators.bounded import (
    collect_distinct_days,
    create_local_dataframe,
    prepare_join_lookup,
)
from factorloom.operators.moments import moments_by_group
from factorloom.operators.reuse import materialize
from factorloom.operators.skew import transform_by_group_size
from factorloom.plans.market.bars import Market
from factorloom.plans.market.resample import forward_fill_bars
from factorloom.plans.portfolio.positions import (
    get_latest_portfolios,
    filter_to_held_stocks,
    read_positions,
)

RETURN_DAYS = 60

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 200
_OVERSIZED_PER_BLOCK = 1000
_HOLDING_COLUMNS = ["strategy_id", "trade_code", "exec_date", "daily_volatility"]

# Maps one ``y`` per portfolio to each portfolio's ``Z^T u`` and ``Z^T diag(u^2 / (1 + u^2)) Z``.
_SumsFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def with_recent_returns(positions: DataFrame, market: Market) -> DataFrame:
    """Add ``daily_volatility`` and the ``unit`` vector of centred returns before ``exec_date``.

    Drops positions whose stock has an incomplete price history or zero volatility.
    """
    calendar, required_days = market.calendar, set()
    for exec_date in collect_distinct_days(positions, "exec_date"):
        required_days.update(
            [day for day in calendar.days if day < exec_date][-RETURN_DAYS - 1 :]
        )
    lookback = Calendar(required_days)
    price_series = (
        forward_fill_bars(filter_to_held_stocks(market.closes, positions), lookback)
        .groupBy("trade_code")
        .agg(collect_in_order(col("close_price").cast("double"), "dt").alias("prices"))
    )
    # Each series runs from the stock's first price to the last lookback day, so offset the index
    # by the number of missing leading days.
    start = (
        lookback.count_before("exec_date")
        - RETURN_DAYS
        - (len(lookback.days) - size("prices"))
    )
    prev_prices, prices = (
        F.slice("prices", col("start") + shift, RETURN_DAYS) for shift in (0, 1)
    )
    histories = materialize(
        positions.select("trade_code", "exec_date")
        .distinct()
        .join(price_series, "trade_code")
        .withColumn("start", when(start >= 1, start))
        .withColumn("returns", zip_with(prices, prev_prices, simple_return))
        .withColumn("mean", total("returns") / RETURN_DAYS)
        .withColumn("centred", transform("returns", lambda value: value - col("mean")))
        .withColumn("norm", sqrt(dot("centred", "centred")))
        .select("trade_code", "exec_date", "centred", "norm")
    )
    normalized = (
        histories.where(col("norm") > 0)
        .withColumn("daily_volatility", col("norm") / (RETURN_DAYS - 1) ** 0.5)
        .withColumn("unit", transform("centred", lambda value: value / col("norm")))
    )
    return positions.join(normalized, ["trade_code", "exec_date"]).select(
        *_HOLDING_COLUMNS, "unit"
    )


def compute_risk_parity_weights(holdings: DataFrame) -> DataFrame:
    """Compute each holding's ``parity_weight`` from the output of ``with_recent_returns``."""
    solved = transform_by_group_size(
        materialize(holdings), ["strategy_id"], _solve_per_portfolio, _solve_distributed
    )
    raw_weights = materialize(
        solved.withColumn("stake", col("u") / col("daily_volatility"))
    )
    totals = raw_weights.groupBy("strategy_id").agg(F.sum("stake").alias("total"))
    weight = (col("stake") / col("total")).alias("parity_weight")
    return raw_weights.join(prepare_join_lookup(totals), "strategy_id").select(
        *_HOLDING_COLUMNS, weight
    )


def _solve_newton(compute_sums: _SumsFunction, num_portfolios: int) -> np.ndarray:
    """Solve ``y = Z^T u(y)`` per portfolio, halving each Newton step until the residual shrinks."""
    y = np.zeros((num_portfolios, RETURN_DAYS))
    step = np.zeros_like(y)
    residual = np.full(num_portfolios, np.inf)
    for _ in range(_MAX_ITERATIONS):
        candidate = y + step
        implied_y, curvature = compute_sums(candidate)
        candidate_residual = np.linalg.norm(implied_y - candidate, axis=1)
        improved = (candidate_residual < residual)[:, np.newaxis]
        hessian = np.eye(RETURN_DAYS) + curvature
        newton_step = np.linalg.solve(
            hessian, (implied_y - candidate)[..., np.newaxis]
        )[..., 0]
        y = np.where(improved, candidate, y)
        step = np.where(improved, newton_step, step / 2)
        residual = np.minimum(residual, candidate_residual)
        if (residual <= _TOLERANCE * (1 + np.linalg.norm(y, axis=1)) ** 2).all():
            return y
    raise RuntimeError(f"risk parity did not converge in {_MAX_ITERATIONS} steps")


def _solve_per_portfolio(holdings: DataFrame) -> DataFrame:
    schema = holdings.select(*_HOLDING_COLUMNS, lit(0.0).alias("u")).schema.toNullable()
    return holdings.groupBy("strategy_id").applyInArrow(_solve_portfolio, schema)


def _solve_portfolio(portfolio: pa.Table) -> pa.Table:
    z = to_matrix(portfolio["unit"])

    def compute_u(y: np.ndarray) -> np.ndarray:
        return np.exp(-np.arcsinh(z @ y[0] / 2))

    def compute_sums(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        u = compute_u(y)
        return (u @ z)[np.newaxis], (z.T * (u * u / (1 + u * u)) @ z)[np.newaxis]

    return portfolio.select(_HOLDING_COLUMNS).append_column(
        "u", pa.array(compute_u(_solve_newton(compute_sums, 1)))
    )


def _solve_distributed(holdings: DataFrame) -> DataFrame:
    pending, blocks = materialize(holdings.select("strategy_id").distinct()), []
    while ids := [
        row[0] for row in pending.orderBy("strategy_id").take(_OVERSIZED_PER_BLOCK)
    ]:
        blocks.append(_solve_block(holdings, ids))
        pending = pending.where(col("strategy_id") > ids[-1])
    return reduce(DataFrame.union, blocks)


def _solve_block(holdings: DataFrame, ids: list[int]) -> DataFrame:
    """Solve a block of oversized portfolios with one Spark aggregation per Newton iteration."""
    u = col("u")

    def with_u(y: np.ndarray) -> DataFrame:
        states = create_local_dataframe(
            holdings.sparkSession,
            zip(ids, range(len(ids)), y.tolist()),
            "strategy_id bigint, group int, y array<double>",
        )
        joined = holdings.join(broadcast(states), "strategy_id")
        return joined.withColumn("u", exp(-asinh(dot("unit", "y") / 2)))

    def compute_sums(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Both sums are blocks of this vector's outer product, summed over the holdings.
        scale = sqrt(1 + u * u)
        vector = array_append(transform("unit", lambda value: value * u / scale), scale)
        vectors = with_u(y).select("group", vector.alias("vector"))
        moments = moments_by_group(
            vectors, lambda batch: to_matrix(batch["vector"]), RETURN_DAYS + 1, len(ids)
        )
        products = np.array([moment.products[1:, 1:] for moment in moments])
        return products[:, -1, :-1], products[:, :-1, :-1]

    return with_u(_solve_newton(compute_sums, len(ids))).select(*_HOLDING_COLUMNS, "u")


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each strategy's latest portfolio so that all holdings contribute equal risk."""
    latest_positions = materialize(
        get_latest_portfolios(read_positions(spark, data_dir))
    )
    return compute_risk_parity_weights(
        with_recent_returns(latest_positions, Market.read(spark, data_dir))
    )
