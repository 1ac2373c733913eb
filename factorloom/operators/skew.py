"""Data skew handling: route groups by size so that no task receives an oversized group."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.reuse import materialize
from factorloom.session import setting

MAX_GROUP_ROWS_SETTING = "spark.factorloom.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROWS_PER_PARTITION = 500_000

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def repartition_for_fanout(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Repartition by ``keys`` before a step that multiplies the row count.

    Spark sizes tasks by input bytes, regardless of output size. Here the partition count is based
    on the row count of ``df``, or of ``counted``, a cheaper DataFrame with at least as many rows.
    """
    num_tasks = math.ceil((counted or df).count() / rows_per_task)
    return df.repartition(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


@contextmanager
def shuffles_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily set enough shuffle partitions for ``row_count`` narrow rows.

    Spark coalesces small partitions, but never splits those of a sort or an aggregation.
    """
    min_partitions = math.ceil(row_count / _ROWS_PER_PARTITION)
    num_partitions = max(
        min_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    )
    with setting(spark, _SHUFFLE_PARTITIONS_SETTING, str(num_partitions)):
        yield


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    single_task_fn: Transform,
    distributed_fn: Transform,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Apply the cheap ``single_task_fn`` to normal groups and ``distributed_fn`` to oversized ones.

    Keys must not be null. If ``df`` is expensive, group sizes can be taken from ``counted``, a
    cheaper DataFrame whose groups are at least as large; ``df`` is then computed only once.
    """
    keys = list(keys)
    sizes_df = (counted or df).groupBy(*keys).count()
    oversized_df = materialize(
        sizes_df.where(col("count") > max_group_rows(df.sparkSession))
    )
    if oversized_df.isEmpty():
        return single_task_fn(df)
    oversized_df = prepare_join_lookup(oversized_df)
    df = materialize(df) if counted else df
    normal_df = single_task_fn(df.join(oversized_df, keys, "left_anti"))
    return normal_df.unionByName(
        distributed_fn(df.join(oversized_df, keys, "left_semi"))
    )
