"""Streaming upserts from the bar feed into a market-wide history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.plans.market.bars import has_bar_key
from factorloom.sources.files import Folder
from factorloom.sources.period_tables import KeyedTable
from factorloom.sources.tables import BAR_KEY, BAR_VERSION_SCHEMA, SCHEMAS
from factorloom.sources.workspace import resolve_output_folder
from factorloom.streaming.feeds import FeedJob, replay

_SCHEMA = f"{BAR_VERSION_SCHEMA}, loaded_at timestamp_ntz"


class HistoryUpsertJob(FeedJob):
    """Upserts each batch into ``history``; rows without a key go to ``quarantine``."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.history = KeyedTable(
            folder.child("history"), _SCHEMA, BAR_KEY, "row_id", day="dt"
        )
        self.quarantine = KeyedTable(
            folder.child("quarantine"),
            SCHEMAS["marketinfo"],
            ["row_id"],
            "loaded_at",
            "loaded_at",
        )

    def prepare(self, bars: DataFrame) -> DataFrame:
        return bars

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.upsert(batch_df.where(has_bar_key()))
        self.quarantine.upsert(batch_df.where(~has_bar_key()))


def stream_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the bar feed into a market-wide history table, including late bars and corrections."""
    job = HistoryUpsertJob(resolve_output_folder(spark, "stream_history", output_dir))
    replay(job, data_dir, "marketinfo")
    return job.history.read()
