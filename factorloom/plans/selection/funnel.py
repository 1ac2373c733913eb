"""Selection funnel: the number of stocks that each selection rule filters out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from factorloom.functions.exchange import is_main_board
from factorloom.operators.bounded import create_local_dataframe
from factorloom.plans.market.bars import Market
from factorloom.plans.market.universe import with_special_treatment
from factorloom.plans.selection.momentum import with_base_close
from factorloom.plans.selection.rules import executed_rebalances, signal_day_bars


def count_funnel_stages(market: Market) -> DataFrame:
    """Count each executed rebalance's signal-day bars by the first rule that excludes them."""
    rebalances = executed_rebalances(market)
    stages = {
        "off_board": ~is_main_board(),
        "under_st": col("under_st"),
        "too_new": col("base_close").isNull(),
        "signal_limit_up": col("limit_up"),
        "no_exec_bar": col("exec_limit_up").isNull(),
        "exec_limit_up": col("exec_limit_up"),
        "buyable": lit(True),
    }
    stage = coalesce(*(when(condition, name) for name, condition in stages.items()))
    bars = signal_day_bars(with_base_close(market.closes), rebalances)
    all_rebalances = create_local_dataframe(
        market.spark, rebalances, "signal_date date, exec_date date"
    )
    return (
        with_special_treatment(bars, market.st_periods, "signal_date")
        .select("signal_date", "exec_date", stage.alias("stage"))
        .unionByName(all_rebalances, allowMissingColumns=True)
        .groupBy("exec_date", "signal_date")
        .agg(*(count_if(col("stage") == name).alias(name) for name in stages))
    )


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per rebalance, the stocks that each filter removes and those that remain buyable."""
    return count_funnel_stages(Market.read(spark, data_dir))
