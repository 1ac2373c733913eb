"""Join and grouping helpers for skewed data, where one key may account for many of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, xxhash64

from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.skew import max_group_rows

MAX_HOT_KEYS = 10_000
_GROUPS_PER_PARTITION = 4
_MIN_GROUP_ROWS = 64


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_group_size(spark: SparkSession, total_rows: int) -> int:
    """Return a group size that fits in one task and gives each partition several groups."""
    rows_per_group = total_rows // (
        _GROUPS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    return min(max(rows_per_group, _MIN_GROUP_ROWS), max_group_rows(spark))


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join with a lookup table that has one row per key and its frequency in ``count_col``.

    A key is hot if it exceeds ``1 / MAX_HOT_KEYS`` of the total count, so there are fewer than
    ``MAX_HOT_KEYS`` hot keys. These use a broadcast join; only the remaining rows are shuffled.
    Both sides are scanned twice and should be cheap to read.
    """
    total = lookup.agg(F.sum(count_col)).first()[0] or 0
    hot_lookup = broadcast(lookup.where(col(count_col) > total // MAX_HOT_KEYS))
    cold_joined = df.join(hot_lookup, key, "left_anti").join(lookup, key)
    return df.join(hot_lookup, key).unionByName(cold_joined)


def salt_groups(
    df: DataFrame, keys: Sequence[str], salt_by: str, target_rows: int
) -> DataFrame:
    """Salt each group into ``parts`` subgroups of roughly ``target_rows`` rows or fewer.

    The salt, ``part``, is a hash of ``salt_by``. Keys must be non-null, and ``df`` is scanned twice.
    """
    salt_counts = df.groupBy(*keys).agg(ceil(count("*") / target_rows).alias("parts"))
    return (
        df.join(
            prepare_join_lookup(salt_counts.where(col("parts") > 1)), list(keys), "left"
        )
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64(salt_by), col("parts")))
    )
