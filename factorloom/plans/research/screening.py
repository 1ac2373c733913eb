"""Factor screening by the strength, stability and decay of the information coefficient (IC)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    least,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from factorloom.functions.numeric import SPREAD_TOLERANCE
from factorloom.functions.vectors import array_literal
from factorloom.operators.bounded import create_local_dataframe
from factorloom.operators.day_statistics import compute_daily_cross_products
from factorloom.plans.factors.panel import (
    build_eligible_panel,
    factor_names,
    slot_to_factor_name,
)
from factorloom.plans.market.bars import Market
from factorloom.plans.models.dataset import with_forward_returns
from factorloom.plans.research.ranks import MIN_STOCKS_FOR_CORRELATION

HORIZONS = (1, 5, 10, 20)


def compute_information_coefficients(
    market: Market, horizons: Sequence[int]
) -> DataFrame:
    """Compute the mean and standard deviation of the daily IC per factor and horizon.

    The panel is computed once and never persisted; only each task's running moments are shuffled.
    """
    return_horizons = {f"return_{days}": days for days in horizons}
    bars = with_forward_returns(market.bars, market.calendar, return_horizons)
    panel = build_eligible_panel(bars, market.st_periods, keep=list(return_horizons))
    observations = panel.withColumns(
        {"vector": col("factors"), "targets": array(*return_horizons)}
    )
    horizon = get(array_literal(return_horizons.values(), "int"), "target").alias(
        "horizon"
    )
    slots = range(len(factor_names(panel)))
    factor_horizon_grid = create_local_dataframe(
        market.spark, product(slots, horizons), "slot int, horizon int"
    )
    return (
        compute_daily_cross_products(observations, len(slots))
        .select("slot", horizon, _correlation().alias("ic"))
        .unionByName(factor_horizon_grid, allowMissingColumns=True)
        .groupBy(slot_to_factor_name(panel), "horizon")
        .agg(
            F.count("ic").alias("day_count"),
            avg("ic").alias("mean_ic"),
            stddev_samp("ic").alias("std_ic"),
        )
        .withColumn("ic_ratio", try_divide("mean_ic", "std_ic"))
    )


def _correlation() -> Column:
    """Return the Pearson correlation over stocks with both a factor value and a forward return.

    The result is null if there are too few stocks or either variable has near-zero variance.
    """
    count = col("count")
    xx = col("xx")
    yy = col("yy")
    has_variance = least(xx, yy) >= (count - 1) * SPREAD_TOLERANCE**2
    correlation = col("xy") / sqrt(xx * yy)
    return when((count >= MIN_STOCKS_FOR_CORRELATION) & has_variance, correlation)


def factor_screening(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Score all factors by their daily correlation with forward returns over several horizons."""
    return compute_information_coefficients(Market.read(spark, data_dir), horizons)
