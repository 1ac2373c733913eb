"""Streaming job that joins signals with bars to check which positions are buyable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from factorloom.operators.dedup import keep_last
from factorloom.operators.reuse import materialize
from factorloom.plans.market.limits import with_limit_up
from factorloom.plans.portfolio.positions import (
    PORTFOLIO_KEY,
    POSITION_KEY,
    has_valid_weight,
)
from factorloom.sources.files import Folder
from factorloom.sources.period_tables import KeyedTable
from factorloom.sources.workspace import resolve_output_folder
from factorloom.streaming.closes import (
    CLOSE_VERSION_COLUMNS,
    ChangedStocks,
    LatestCloseStore,
)
from factorloom.streaming.feeds import FeedJob, replay

_SIGNAL_LINE_COLUMNS = [*POSITION_KEY, "line_id", "weight"]
_SCHEMA = (
    "strategy_id bigint, exec_date date, trade_code string, weight double, status string, "
    "close_price decimal(12,2), line_id bigint, batch_no bigint"
)


def with_execution_status(positions: DataFrame, closes: DataFrame) -> DataFrame:
    """Add execution-day ``close_price`` and ``status``: ``no_bar``, ``limit_up`` or ``buyable``."""
    limit_flags = with_limit_up(closes).select(
        "trade_code", col("dt").alias("exec_date"), "close_price", "limit_up"
    )
    limit_up = col("limit_up")
    status = (
        when(limit_up.isNull(), "no_bar")
        .when(limit_up, "limit_up")
        .otherwise("buyable")
    )
    joined = positions.join(limit_flags, ["trade_code", "exec_date"], "left")
    return joined.withColumn("status", status).drop("limit_up")


class ExecutionCheck(FeedJob):
    """Recomputes the status of positions affected by a batch's signal lines or bars.

    Both feeds run in a single query, so a match between a signal line and its bar is never missed.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._closes = LatestCloseStore(folder.child("closes"))
        # Withdrawn positions are kept as tombstones to supersede older, late-arriving signal lines.
        version = struct("line_id", "batch_no")
        key_cols = ["trade_code", *PORTFOLIO_KEY]
        self._table = KeyedTable(
            folder.child("statuses"), _SCHEMA, key_cols, version, "exec_date"
        )

    def statuses(self) -> DataFrame:
        return self._table.read().where(has_valid_weight()).drop("line_id", "batch_no")

    def prepare(self, signals: DataFrame, bars: DataFrame) -> DataFrame:
        closes = bars.select(*CLOSE_VERSION_COLUMNS)
        return signals.select(*_SIGNAL_LINE_COLUMNS).unionByName(
            closes, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stale = (
            self._closes.absorb(batch_df)
            .rows_in(self._table, "exec_date")
            .select(*_SIGNAL_LINE_COLUMNS)
        )
        incoming = batch_df.select(*_SIGNAL_LINE_COLUMNS).dropna(subset=POSITION_KEY)
        # Put the stored rows first in the union so the plan runs in the main session. The
        # micro-batch session has no AQE to handle skew from a stock that is in every portfolio.
        affected = materialize(
            keep_last(stale.union(incoming), POSITION_KEY, "line_id")
        )
        stocks = ChangedStocks(affected, "exec_date")
        updates = with_execution_status(
            affected, self._closes.bars_since(stocks, earlier_bars=1)
        )
        self._table.upsert_distinct(
            updates.withColumn("batch_no", lit(batch_id)), counted=affected
        )


def stream_execution_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join incoming signals with incoming bars and report which positions are buyable."""
    job = ExecutionCheck(resolve_output_folder(spark, "execution_check", output_dir))
    replay(job, data_dir, "signal_archive", "marketinfo")
    return job.statuses()
