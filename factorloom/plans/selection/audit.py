"""Audit the backtest for look-ahead bias caused by late-arriving bars and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from factorloom.functions.calendar import Calendar
from factorloom.operators.dedup import keep_last
from factorloom.operators.skew import repartition_for_fanout
from factorloom.plans.market.bars import (
    Market,
    stock_window,
    has_bar_key,
    has_valid_close,
)
from factorloom.plans.market.limits import with_limit_up
from factorloom.plans.selection.momentum import (
    CANDIDATE_PICKS,
    MOMENTUM_BARS,
    momentum,
    compute_momentum_scores,
    with_base_close,
)
from factorloom.plans.selection.rules import ranked_candidates

# Each version fans out to about five rows for the task to sort, one per week that uses it.
_VERSIONS_PER_TASK = 250_000


def get_point_in_time_closes(
    deliveries: DataFrame, signal_days: Calendar, lookback: int
) -> DataFrame:
    """Return at least the last ``lookback`` bars per stock as of each signal day number ``week``.

    A version is exploded only into the weeks that need it: from its arrival until a later version
    supersedes it, or until the final versions of ``lookback`` later bars have arrived. This keeps
    the result to a few times the size of the history, rather than a full copy per week.
    """
    available_date = greatest("dt", col("loaded_at").cast("date"))
    arrivals = deliveries.where(has_bar_key()).select(
        "trade_code",
        "dt",
        (signal_days.count_before(available_date) + 1).alias("arrived"),
        "row_id",
        "close_price",
    )
    later_versions_window = (
        Window.partitionBy("trade_code", "dt")
        .orderBy(desc("row_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_final = col("replaced").isNull()
    next_finals_window = (
        Window.partitionBy("trade_code")
        .orderBy("finals_so_far")
        .rangeBetween(1, lookback)
    )
    expiry_week = when(
        count_if(is_final).over(next_finals_window) == lookback,
        F.max(when(is_final, col("arrived"))).over(next_finals_window),
    )
    sentinel_week = lit(len(signal_days.days) + 1)
    versions = keep_last(arrivals, ["trade_code", "dt", "arrived"], "row_id")
    return (
        repartition_for_fanout(
            versions, ["trade_code"], _VERSIONS_PER_TASK, counted=deliveries
        )
        .withColumn("replaced", F.min("arrived").over(later_versions_window))
        .where(has_valid_close())
        .withColumn("finals_so_far", count_if(is_final).over(stock_window()))
        .withColumn("last_week", least("replaced", expiry_week, sentinel_week) - 1)
        .where(col("arrived") <= col("last_week"))
        .withColumn("week", explode(sequence("arrived", "last_week")))
        .select("trade_code", "week", "dt", "close_price")
    )


def compute_point_in_time_momentum(
    deliveries: DataFrame, signal_days: Calendar
) -> DataFrame:
    """Compute scores and limit-up flags from the rows available by the end of each signal day."""
    snapshot_window = Window.partitionBy("trade_code", "week").orderBy("dt")
    closes = get_point_in_time_closes(deliveries, signal_days, MOMENTUM_BARS + 1)
    return (
        with_limit_up(with_base_close(closes, snapshot_window), snapshot_window)
        .where(col("dt") == signal_days.numbered("week"))
        .withColumnRenamed("dt", "signal_date")
        .withColumn("pred", momentum())
    )


def look_ahead_audit(
    spark: SparkSession, data_dir: str, top_n: int = CANDIDATE_PICKS
) -> DataFrame:
    """Compare each week's picks from the latest data with those from point-in-time data."""
    market = Market.read(spark, data_dir)
    rebalances = market.calendar.weekly_rebalances()
    signal_days = Calendar(rebalance.signal_date for rebalance in rebalances)

    def select_top_picks(scores: DataFrame, prefix: str) -> DataFrame:
        return (
            ranked_candidates(scores, market.st_periods, top_n)
            .where(col("pick_rank") <= top_n)
            .select("signal_date", "trade_code", "pick_rank", "pred")
            .withColumnsRenamed(
                {"pick_rank": f"{prefix}_rank", "pred": f"{prefix}_pred"}
            )
        )

    point_in_time_picks = select_top_picks(
        compute_point_in_time_momentum(market.deliveries, signal_days), "known"
    )
    final_picks = select_top_picks(
        compute_momentum_scores(market.closes, rebalances), "final"
    )
    return point_in_time_picks.join(final_picks, ["signal_date", "trade_code"], "full")
