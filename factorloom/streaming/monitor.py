"""Hourly metrics for the bar feed: row counts, late bars and invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from factorloom.operators.reuse import materialize
from factorloom.plans.market.bars import has_bar_key, has_valid_close
from factorloom.session import setting
from factorloom.sources.files import Folder
from factorloom.sources.period_tables import KeyedTable
from factorloom.sources.workspace import resolve_output_folder
from factorloom.streaming.feeds import FeedJob, replay

_SCHEMA = (
    "hour_start timestamp_ntz, row_count bigint, late_rows bigint, unusable_rows bigint, "
    "max_delay_days int"
)
# State holds one row per hour regardless of feed size, and each partition adds checkpoint files.
_STATE_PARTITIONS = 4


def aggregate_hourly_metrics(bars: DataFrame) -> DataFrame:
    """Aggregate feed metrics by arrival hour, for a streaming or batch DataFrame."""
    arrival_date = col("loaded_at").cast("date")
    # Build the hour from its parts, because date_trunc would convert via the session time zone.
    hour = arrival_date.cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour("loaded_at")
    )
    delay_days = datediff(arrival_date, "dt")
    return bars.groupBy(hour.alias("hour_start")).agg(
        count("*").alias("row_count"),
        count_if(delay_days > 0).alias("late_rows"),
        (count("*") - count_if(has_bar_key() & has_valid_close())).alias(
            "unusable_rows"
        ),
        F.max(delay_days).alias("max_delay_days"),
    )


class FeedMonitor(FeedJob):
    """Keeps hourly aggregates in Spark's state store and upserts changed hours into ``figures``."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        # An hour's row count increases monotonically, so it serves as the version column.
        self.figures = KeyedTable(
            folder.child("figures"),
            _SCHEMA,
            ["hour_start"],
            "row_count",
            "hour_start",
            "year",
        )

    def prepare(self, bars: DataFrame) -> DataFrame:
        return aggregate_hourly_metrics(bars)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.figures.upsert(materialize(batch_df))

    def start(self, *feeds: DataFrame, **trigger) -> StreamingQuery:
        with setting(
            self.folder.spark, "spark.sql.shuffle.partitions", str(_STATE_PARTITIONS)
        ):
            return super().start(*feeds, **trigger)


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the bar feed's hourly row counts, late bars and invalid rows."""
    monitor = FeedMonitor(resolve_output_folder(spark, "feed_monitor", output_dir))
    replay(monitor, data_dir, "marketinfo")
    return monitor.figures.read()
