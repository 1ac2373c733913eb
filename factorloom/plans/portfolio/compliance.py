"""Validate submitted portfolios against the compliance rules shared by all strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from factorloom.functions.calendar import Calendar
from factorloom.operators.bounded import collect_distinct_days
from factorloom.plans.market.bars import Market
from factorloom.plans.market.limits import with_limit_up
from factorloom.plans.market.universe import is_eligible, with_special_treatment
from factorloom.plans.portfolio.positions import PORTFOLIO_KEY, read_positions
from factorloom.sources.tables import read_table


def count_rule_violations(
    positions: DataFrame, market: Market, strategies: DataFrame
) -> DataFrame:
    """Return each portfolio's position count, total weight and violation count per rule."""
    check_dates = Calendar(
        collect_distinct_days(positions, explode(array("signal_date", "exec_date")))
    )
    limit_flags = with_limit_up(market.closes).where(check_dates.contains("dt"))
    limit_flags = limit_flags.select("trade_code", "dt", "limit_up")
    flagged = with_special_treatment(positions, market.st_periods, "exec_date")
    for prefix in ("signal", "exec"):
        prefixed_flags = limit_flags.toDF(
            "trade_code", f"{prefix}_date", f"{prefix}_limit_up"
        )
        flagged = flagged.join(prefixed_flags, ["trade_code", f"{prefix}_date"], "left")

    next_trading_day = market.calendar.day_after("signal_date")
    violations = {
        "bad_dates": ~next_trading_day.eqNullSafe(col("exec_date")),
        "ineligible": ~is_eligible(),
        "no_bar": col("exec_limit_up").isNull(),
        "limit_up": col("signal_limit_up") | col("exec_limit_up"),
    }
    return (
        flagged.groupBy(*PORTFOLIO_KEY)
        .agg(
            count("*").alias("held_count"),
            F.sum("weight").alias("weight_sum"),
            *(
                count_if(condition).alias(rule)
                for rule, condition in violations.items()
            ),
        )
        .join(strategies, "strategy_id", "left")
        .withColumn("too_many", col("held_count") > col("top_n"))
        .select(*PORTFOLIO_KEY, "held_count", "weight_sum", "too_many", *violations)
    )


def signal_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each submitted portfolio for size, next-day execution, eligibility and limit-ups."""
    positions = read_positions(spark, data_dir)
    market = Market.read(spark, data_dir)
    return count_rule_violations(
        positions, market, read_table(spark, data_dir, "strategies")
    )
