"""Exact quantiles for groups of any size, using iterative histogram refinement instead of sorting.

Each target rank has a search range, initially the full range of its group. Each pass counts the
values of every range in equal-width buckets and narrows the range to the bucket containing the
target rank. Only the counts are shuffled, and each pass shrinks a range by a factor of about 1,000.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    floor,
    lit,
    posexplode,
    rint,
    when,
)

from factorloom.functions.vectors import collect_in_order
from factorloom.operators.bounded import MAX_BROADCAST_ROWS
from factorloom.operators.reuse import materialize

_NUM_BUCKETS = 1024
# Ranges with at most this many values use one bucket per distinct value, which ends the search.
_MAX_SORT_VALUES = 4096


def select_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    get_ranks: Callable[[Column], list[Column]],
    frequency: Column | int = 1,
) -> DataFrame:
    """Return a ``values`` array per group with the values at 1-based ascending ranks ``get_ranks(n)``.

    ``n`` is the group size. Keys must be non-null, and values must be finite doubles.
    Each row counts as ``frequency`` occurrences of its value.
    """
    keys = list(keys)
    values_df = df.select(
        *keys, col(value_col).alias("value"), lit(frequency).alias("copies")
    )
    searches_df = materialize(
        values_df.groupBy(*keys)
        .agg(*_extent())
        .select(
            "*", posexplode(array(*get_ranks(col("size")))).alias("search_no", "place")
        )
    )
    is_active = col("low") < col("high")
    while num_active := searches_df.where(is_active).count():
        narrowed_df = _narrow_search_ranges(
            values_df, keys, searches_df.where(is_active), num_active
        )
        searches_df = materialize(
            searches_df.where(~is_active).unionByName(narrowed_df)
        )
    return searches_df.groupBy(*keys).agg(
        collect_in_order("low", "search_no").alias("values")
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values for even-sized groups."""
    middle_df = select_values_at_ranks(
        df, keys, value_col, lambda n: [ceil(n / 2), floor(n / 2) + 1]
    )
    return middle_df.select(
        *keys, ((col("values")[0] + col("values")[1]) / 2).alias(output_col)
    )


def _extent(prefix: str = "") -> list[Column]:
    return [
        F.sum("copies").alias(f"{prefix}size"),
        F.min("value").alias(f"{prefix}low"),
        F.max("value").alias(f"{prefix}high"),
    ]


def _narrow_search_ranges(
    values_df: DataFrame, keys: list[str], searches_df: DataFrame, num_searches: int
) -> DataFrame:
    ranges_df = searches_df.select(*keys, "size", "low", "high").distinct()
    if num_searches <= MAX_BROADCAST_ROWS:
        ranges_df = broadcast(ranges_df)
    value = col("value")
    low = col("low")
    high = col("high")
    bucket = when(col("size") <= _MAX_SORT_VALUES, value).otherwise(
        rint((value - low) / (high - low) * _NUM_BUCKETS)
    )
    cumulative_count = F.sum("cell_size").over(
        Window.partitionBy(*keys, "low").orderBy("cell")
    )
    histogram_df = (
        values_df.join(ranges_df, keys)
        .where(value.between(low, high))
        .groupBy(*keys, "low", bucket.alias("cell"))
        .agg(*_extent("cell_"))
        .withColumn("before", cumulative_count - col("cell_size"))
    )
    return (
        searches_df.join(histogram_df, [*keys, "low"])
        .withColumn("place", col("place") - col("before"))
        .where(col("place").between(1, col("cell_size")))
        .select(
            *keys,
            "search_no",
            "place",
            *(col(f"cell_{name}").alias(name) for name in ("size", "low", "high")),
        )
    )
