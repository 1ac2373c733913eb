"""Buffered selection that cuts turnover by retaining holdings that are still picks or reserves."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.plans.market.bars import Market
from factorloom.plans.selection import rules
from factorloom.plans.selection.momentum import CANDIDATE_PICKS, compute_momentum_scores

_SCHEMA = (
    "exec_date date, trade_code string, pick_rank int, weight double, held_since date"
)


def select_buffered_holdings(
    candidates: DataFrame, exec_dates: Sequence[date], top_n: int
) -> DataFrame:
    """At each rebalance, retain held candidates and fill the remaining positions with buyable ones.

    Each week depends on the previous one, so this runs sequentially in a single task. Its input is
    only the ranked candidates, at most ``2 * top_n`` per week regardless of market size.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def simulate_rebalances(table: pa.Table) -> pa.Table:
        ranked = table.sort_by(
            [("exec_date", "ascending"), ("pick_rank", "ascending")]
        ).to_pylist()
        rows_by_date = {
            day: list(rows)
            for day, rows in groupby(ranked, lambda row: row["exec_date"])
        }
        holdings, held_since = [], {}
        for day in exec_dates:
            day_rows = rows_by_date.get(day, [])
            retained = [row for row in day_rows if row["trade_code"] in held_since]
            buy_candidates = [
                row
                for row in day_rows
                if row["buyable"] and row["trade_code"] not in held_since
            ]
            selected = (retained + buy_candidates)[:top_n]
            held_since = {
                row["trade_code"]: held_since.get(row["trade_code"], day)
                for row in selected
            }
            holdings += [
                {
                    **row,
                    "weight": 1 / len(selected),
                    "held_since": held_since[row["trade_code"]],
                }
                for row in selected
            ]
        return pa.Table.from_pylist(holdings, schema)

    return (
        candidates.withColumns({"top_n": lit(top_n), "buyable": rules.is_buyable()})
        .select("top_n", "exec_date", "trade_code", "pick_rank", "buyable")
        .groupBy("top_n")
        .applyInArrow(simulate_rebalances, _SCHEMA)
    )


def buffered_holdings(
    spark: SparkSession, data_dir: str, top_n: int = CANDIDATE_PICKS
) -> DataFrame:
    """Build the weekly momentum portfolio, retaining held stocks while they remain candidates."""
    market = Market.read(spark, data_dir)
    rebalances = rules.executed_rebalances(market)
    scores = compute_momentum_scores(market.closes, rebalances)
    candidates = rules.ranked_candidates(scores, market.st_periods, top_n)
    return select_buffered_holdings(
        candidates, [rebalance.exec_date for rebalance in rebalances], top_n
    )
