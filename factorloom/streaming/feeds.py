"""Streaming feeds backed by Parquet directories, and helpers to replay tables through them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from factorloom.sources.files import Folder
from factorloom.sources.tables import SCHEMAS, read_table

# The sequence column that gives each feed's arrival order.
SEQUENCE_COLUMNS = {"marketinfo": "row_id", "signal_archive": "line_id"}
REPLAY_BATCHES = 3
MAX_BATCH_BYTES = 16 << 30
DEFAULT_TRIGGER = {"processingTime": "1 minute"}


def read_feed(
    folder: Folder, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream, using the schema of ``table``."""
    folder.create()
    reader = folder.spark.readStream.schema(SCHEMAS[table])
    reader = reader.options(
        recursiveFileLookup="true", maxBytesPerTrigger=max_batch_bytes
    )
    return reader.parquet(folder.path)


class FeedJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Build the single streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables. Must be idempotent: the last batch can be replayed on restart."""

    def start(self, *feeds: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        return (
            self.prepare(*feeds)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", self.folder.child("checkpoint").path)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )


def replay(
    job: FeedJob, data_dir: str, *tables: str, batches: int = REPLAY_BATCHES
) -> None:
    """Write the tables to their feeds in consecutive batches and run the job after each.

    Replaying into the same folder is incremental: only rows missing from the feeds are written,
    whether an earlier replay was interrupted or the tables have grown since.
    """
    feed_dirs = {table: job.folder.child(f"feeds/{table}") for table in tables}
    feeds = [read_feed(feed_dir, table) for table, feed_dir in feed_dirs.items()]
    batches_by_feed = [
        _split_into_batches(feed_dir, data_dir, table, batches)
        for table, feed_dir in feed_dirs.items()
    ]
    for batch_index in range(max(1, *map(len, batches_by_feed))):
        for feed_dir, feed_batches in zip(feed_dirs.values(), batches_by_feed):
            if batch_index < len(feed_batches):
                _write_batch(feed_batches[batch_index], feed_dir)
        job.start(*feeds, availableNow=True).awaitTermination()


def _find_undelivered_rows(feed_dir: Folder, data_dir: str, table: str) -> DataFrame:
    """Return the source rows that are not in the feed yet.

    Tables are normally append-only, so this filters on the high-water mark and falls back to an
    anti join only if the row counts disagree.
    """
    df = read_table(feed_dir.spark, data_dir, table)
    seq_col = SEQUENCE_COLUMNS[table]
    if not feed_dir.names("slice-"):
        return df
    delivered = feed_dir.spark.read.schema(df.schema).parquet(
        feed_dir.path, recursiveFileLookup=True
    )
    delivered_count, high_water_mark = delivered.agg(count("*"), F.max(seq_col)).first()
    if (
        delivered_count
        and df.where(col(seq_col) <= high_water_mark).count() == delivered_count
    ):
        return df.where(col(seq_col) > high_water_mark)
    return df.join(delivered, seq_col, "left_anti")


def _split_into_batches(
    feed_dir: Folder, data_dir: str, table: str, num_batches: int
) -> list[DataFrame]:
    df = _find_undelivered_rows(feed_dir, data_dir, table)
    seq_col = col(SEQUENCE_COLUMNS[table])
    low, high = df.agg(F.min(seq_col), F.max(seq_col)).first()
    if low is None:
        return []
    boundaries = sorted(
        {low + (high + 1 - low) * i // num_batches for i in range(num_batches + 1)}
    )
    return [
        df.where(seq_col.between(start, end - 1)) for start, end in pairwise(boundaries)
    ]


def _write_batch(batch_df: DataFrame, feed_dir: Folder) -> None:
    with feed_dir.staging() as staging:
        batch_df.write.parquet(feed_dir.child(staging).path)
        feed_dir.move(staging, f"slice-{len(feed_dir.names('slice-'))}")
