"""Limit-up alerts that are raised from the feed and withdrawn when later rows invalidate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factorloom.functions.exchange import is_main_board
from factorloom.plans.market.limits import with_limit_up
from factorloom.sources.files import Folder
from factorloom.sources.workspace import resolve_output_folder
from factorloom.streaming.changes import ChangeFeed
from factorloom.streaming.closes import CLOSE_VERSION_COLUMNS, LatestCloseStore
from factorloom.streaming.feeds import FeedJob, replay

_SCHEMA = (
    "dt date, trade_code string, close_price decimal(12,2), limit_price decimal(13,2)"
)


class LimitUpAlerts(FeedJob):
    """Recomputes alerts for each batch's main-board stocks from their earliest changed date."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._closes = LatestCloseStore(folder.child("closes"))
        self.alerts = ChangeFeed(folder.child("alerts"), _SCHEMA, day="dt")

    def prepare(self, bars: DataFrame) -> DataFrame:
        return bars.where(is_main_board()).select(*CLOSE_VERSION_COLUMNS)

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        changed_stocks = self._closes.absorb(batch)
        flagged_bars = with_limit_up(
            self._closes.bars_since(changed_stocks, earlier_bars=1)
        )
        alerts = flagged_bars.where((col("dt") >= col("since")) & col("limit_up"))
        self.alerts.publish(changed_stocks, alerts, batch_no)


def stream_limit_up_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed to raise and withdraw main-board limit-up alerts; return the active ones."""
    job = LimitUpAlerts(resolve_output_folder(spark, "limit_up_alerts", output_dir))
    replay(job, data_dir, "marketinfo")
    return job.alerts.current()
