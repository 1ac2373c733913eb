"""Compute exact ranks and row numbers without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from factorloom.functions.vectors import array_literal
from factorloom.operators.bounded import collect_bounded, prepare_join_lookup
from factorloom.operators.reuse import materialize

_MAX_PARTITIONS = 1_000_000
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

Ordering = Sequence[Column | str]


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Each task emits only its local top ``k`` per group. Spark applies this optimisation automatically
    for small ``k``; larger values use an explicit per-partition step.
    """

    def limit_per_group(candidates_df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).where(col(rank_col) <= k)

    if k >= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df.withColumn("_task", spark_partition_id()), *keys, "_task"
        )
    return limit_per_group(df.drop("_task"), *keys)


def with_row_position(df: DataFrame, order_by: Ordering, output_col: str) -> DataFrame:
    """Return the sorted DataFrame with consecutive 1-based row numbers in ``output_col``.

    Rows are numbered within each range partition, then offset by the sizes of preceding partitions.
    The sorted rows are checkpointed because recomputing the sort may change the range boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    stats_df = sorted_df.groupBy("_range").agg(F.min("_id"), count("*"))
    offsets, cumulative_count = {}, 0
    for partition_id, first_id, size in sorted(
        collect_bounded(stats_df, _MAX_PARTITIONS, "partitions")
    ):
        offsets[partition_id] = cumulative_count + 1 - first_id
        cumulative_count += size
    lookup = array_literal(
        (offsets.get(i) for i in range(max(offsets, default=0) + 1)), "bigint"
    )
    return sorted_df.withColumn(output_col, col("_id") + get(lookup, "_range")).drop(
        "_range", "_id"
    )


def with_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Add ``position`` (1-based within the group) and ``group_size``, for groups of any size."""
    numbered_df = with_row_position(df, [*keys, *order_by], "position")
    stats_df = numbered_df.groupBy(*keys).agg(
        F.min("position").alias("_first"), count("*").alias("group_size")
    )
    group_position = col("position") - col("_first") + 1
    joined_df = numbered_df.join(prepare_join_lookup(stats_df), list(keys))
    return joined_df.withColumn("position", group_position).drop("_first")
