"""Checkpoint and cache DataFrames for reuse, with tolerance for executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from factorloom.session import setting
from factorloom.sources.workspace import shared_folder

# Without this setting, small shuffle partitions in a cached plan are not coalesced.
_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder so that the rows, partitioning and order remain stable."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint like ``materialize`` and delete the upstream shuffle files immediately."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows.select("*"))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after execution for DataFrames and writes created in this context."""
    return setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    with setting(rows.sparkSession, _ADAPTIVE_CACHE_SETTING, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
