"""One-day value at risk (VaR) by historical simulation, backtested against the next day's loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lag,
    least,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from factorloom.functions.calendar import date_literal
from factorloom.functions.numeric import simple_return
from factorloom.functions.vectors import collect_in_order, total
from factorloom.operators.weighted_sums import weighted_sums
from factorloom.plans.market.bars import Market, stock_window
from factorloom.plans.market.resample import forward_fill_bars
from factorloom.plans.portfolio.positions import (
    PORTFOLIO_KEY,
    filter_to_held_stocks,
    read_positions,
)

SCENARIO_DAYS = 252
# A tail probability of 1/20 corresponds to a 95% confidence level.
INVERSE_TAIL_PROBABILITY = 20

_BREACH_TOLERANCE = 1e-9


def compute_daily_losses(positions: DataFrame, market: Market) -> DataFrame:
    """Return each portfolio's ``losses`` array for its scenario days and at least the next two."""
    calendar, zero = market.calendar, lit(0.0)
    day_count = len(calendar.days)
    daily_return = simple_return("close_price", lag("close_price").over(stock_window()))
    pre_listing_padding = array_repeat(zero, day_count - size("returns"))
    return_series = (
        forward_fill_bars(filter_to_held_stocks(market.closes, positions), calendar)
        .withColumn("daily_return", coalesce(daily_return, zero))
        .groupBy("trade_code")
        .agg(collect_in_order("daily_return", "dt").alias("returns"))
        .select("trade_code", concat(pre_listing_padding, "returns").alias("values"))
    )
    offset = greatest(calendar.count_before("exec_date") - SCENARIO_DAYS, lit(0))
    sums = weighted_sums(
        positions, PORTFOLIO_KEY, return_series, "trade_code", offset, SCENARIO_DAYS + 2
    )
    losses = transform("sums", lambda gain: zero - gain)
    return sums.select(*PORTFOLIO_KEY, losses.alias("losses"))


def compute_tail_risks(positions: DataFrame, market: Market) -> DataFrame:
    """Compute each portfolio's VaR, expected shortfall, next-day loss and VaR breach flag."""
    calendar = market.calendar
    days_before = calendar.count_before("exec_date")
    scenario_count = least(days_before, lit(SCENARIO_DAYS))
    scenarios = F.slice("losses", 1, scenario_count)
    next_loss = get(
        "losses", scenario_count + calendar.count_through("exec_date") - days_before
    )
    has_next_day = calendar.day_after("exec_date") <= date_literal(market.newest_day)
    tail = F.slice(
        "losses", 1, ceil(size("losses") / INVERSE_TAIL_PROBABILITY).cast("int")
    )
    return (
        compute_daily_losses(positions, market)
        .withColumns(
            {"losses": sort_array(scenarios, asc=False), "next_loss": next_loss}
        )
        .select(
            *PORTFOLIO_KEY,
            size("losses").alias("scenario_count"),
            array_min(tail).alias("value_at_risk"),
            try_divide(total(tail), size(tail)).alias("expected_shortfall"),
            when(has_next_day, col("next_loss")).alias("next_loss"),
        )
        .withColumn(
            "breached", col("next_loss") > col("value_at_risk") + _BREACH_TOLERANCE
        )
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's one-day 95% VaR and expected shortfall, with its next-day loss."""
    return compute_tail_risks(
        read_positions(spark, data_dir), Market.read(spark, data_dir)
    )
