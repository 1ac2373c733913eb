"""Position exit analysis: round-trip trades and blocked sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    last,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from factorloom.functions.calendar import date_literal
from factorloom.functions.exchange import lower_limit_price
from factorloom.functions.numeric import simple_return
from factorloom.functions.vectors import collect_in_order
from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.reuse import materialize
from factorloom.plans.market.bars import Market, stock_window
from factorloom.plans.market.resample import forward_fill_bars
from factorloom.plans.portfolio.attribution import get_period_boundaries
from factorloom.plans.portfolio.positions import (
    PORTFOLIO_KEY,
    POSITION_KEY,
    rebalance_window,
    filter_executed,
    filter_to_held_stocks,
    read_positions,
    build_rebalance_sequence,
)
from factorloom.plans.portfolio.trading import compute_target_weight_trades

_SPAN_KEY = ["trade_code", "entry_date", "exit_date"]


def compute_round_trips(positions: DataFrame, market: Market) -> DataFrame:
    """Compute the final, best and worst return of each round trip.

    A round trip is a run of consecutive rebalances that hold the same stock. Open round trips are
    valued as of the latest bar date.
    """
    holdings = filter_executed(positions, market.newest_day)
    rebalances = build_rebalance_sequence(holdings).withColumn(
        "number", row_number().over(rebalance_window())
    )
    holding_window = Window.partitionBy("strategy_id", "trade_code").orderBy(
        "exec_date"
    )
    sale_date = max_by("next_exec_date", "exec_date")
    round_trips = materialize(
        holdings.join(prepare_join_lookup(rebalances), PORTFOLIO_KEY)
        .withColumn("trip", col("number") - row_number().over(holding_window))
        .groupBy("strategy_id", "trade_code", "trip")
        .agg(
            F.min("exec_date").alias("entry_date"),
            coalesce(sale_date, date_literal(market.newest_day)).alias("exit_date"),
            sale_date.isNull().alias("is_open"),
            count("*").alias("rebalance_count"),
        )
        .drop("trip")
    )
    price_cols = {
        "trip_return": "exit_price",
        "best_return": "highest",
        "worst_return": "lowest",
    }
    prices = _get_span_prices(
        round_trips.select(*_SPAN_KEY).distinct(), holdings, market
    )
    return round_trips.join(prepare_join_lookup(prices), _SPAN_KEY, "left").select(
        *round_trips.columns,
        "entry_price",
        "exit_price",
        *(
            simple_return(price, "entry_price").alias(name)
            for name, price in price_cols.items()
        ),
    )


def _get_span_prices(
    spans: DataFrame, holdings: DataFrame, market: Market
) -> DataFrame:
    """Return each span's entry, exit, highest and lowest close.

    Slices a per-stock array of closes to avoid a range join between spans and daily bars.
    """
    bar_no = row_number().over(stock_window())
    closes = materialize(
        filter_to_held_stocks(market.closes, holdings).withColumn("bar_no", bar_no)
    )
    filled_bars = forward_fill_bars(closes, get_period_boundaries(holdings, market))
    for prefix in ("entry", "exit"):
        renames = {
            "dt": f"{prefix}_date",
            "close_price": f"{prefix}_price",
            "bar_no": f"{prefix}_bar",
        }
        boundary_bars = filled_bars.drop("price_dt").withColumnsRenamed(renames)
        spans = spans.join(
            boundary_bars.hint("merge"), ["trade_code", f"{prefix}_date"], "left"
        )
    price_series = closes.groupBy("trade_code").agg(
        collect_in_order("close_price", "dt").alias("closes")
    )
    price_path = F.slice(
        "closes", col("entry_bar"), col("exit_bar") - col("entry_bar") + 1
    )
    extremes = array_max(price_path).alias("highest"), array_min(price_path).alias(
        "lowest"
    )
    joined = spans.join(price_series, "trade_code", "left")
    return joined.select(*_SPAN_KEY, "entry_price", "exit_price", *extremes)


def find_delayed_sales(positions: DataFrame, market: Market) -> DataFrame:
    """Find sells blocked by a missing bar, no volume or limit-down, and their next sellable bar.

    ``delay_effect`` is the delay's contribution to the portfolio return. Each sell is evaluated
    independently.
    """
    trades = filter_executed(compute_target_weight_trades(positions), market.newest_day)
    sells = trades.where(col("side") == "sell").withColumn(
        "sold_weight", -col("weight_change")
    )
    bar_block_reason = when(coalesce("volume", lit(0)) <= 0, "no_volume").when(
        col("close_price") <= lower_limit_price("prev_close"), "limit_down"
    )
    sellable_bar = when(isnull("obstacle"), struct("dt", "close_price"))
    date_desc_window = Window.partitionBy("trade_code").orderBy(desc("dt"))
    lookahead_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    bars = materialize(
        filter_to_held_stocks(market.bars, positions)
        .withColumn("prev_close", lag("close_price").over(stock_window()))
        .select("trade_code", "dt", "close_price", bar_block_reason.alias("obstacle"))
        .withColumn(
            "next_chance", last(sellable_bar, ignorenulls=True).over(lookahead_window)
        )
    )
    filled_bars = forward_fill_bars(bars, get_period_boundaries(positions, market))
    filled_bars = filled_bars.withColumnRenamed("dt", "exec_date")
    first_sellable_bars = bars.groupBy("trade_code").agg(
        F.min(sellable_bar).alias("first_chance")
    )
    reason = when(col("price_dt") == col("exec_date"), col("obstacle")).otherwise(
        "no_bar"
    )
    sale_bar = when(isnull("price_dt"), col("first_chance")).otherwise(
        col("next_chance")
    )
    delay_effect = col("sold_weight") * simple_return(
        sale_bar["close_price"], "close_price"
    )
    return (
        sells.join(
            prepare_join_lookup(filled_bars), ["exec_date", "trade_code"], "left"
        )
        .where(reason.isNotNull())
        .join(prepare_join_lookup(first_sellable_bars), "trade_code", "left")
        .select(
            *POSITION_KEY,
            "sold_weight",
            reason.alias("reason"),
            col("close_price").alias("planned_price"),
            sale_bar["dt"].alias("sale_date"),
            sale_bar["close_price"].alias("sale_price"),
            delay_effect.alias("delay_effect"),
        )
    )


def trade_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each round trip from entry to final exit, with its best and worst return."""
    return compute_round_trips(
        read_positions(spark, data_dir), Market.read(spark, data_dir)
    )


def blocked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales blocked by a trading halt or limit-down, and the delay's effect on returns."""
    return find_delayed_sales(
        read_positions(spark, data_dir), Market.read(spark, data_dir)
    )
