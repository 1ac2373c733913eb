"""Collect and broadcast helpers guarded by row count limits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.operators.reuse import materialize

# The number of dates is independent of market size; this limit covers over two centuries.
MAX_DAYS = 100_000
MAX_BROADCAST_ROWS = 1_000_000


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return rows


def collect_arrow_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Like ``collect_bounded``, but return an Arrow table, for statistics with many values."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return table


def collect_distinct_days(df: DataFrame, date_col: Column | str) -> list[date]:
    """Return the distinct non-null values of a date column in ascending order."""
    days_df = df.select(date_col).dropna().distinct()
    return sorted(
        row[0] for row in collect_bounded(days_df, MAX_DAYS, "distinct dates")
    )


def prepare_join_lookup(
    df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prepare the narrow, smaller side of a join whose other side may be skewed.

    The lookup is materialized and counted, then broadcast if it is within the limit. Otherwise, a
    sort-merge join reshuffles both sides so that adaptive query execution (AQE) can split a hot key
    across tasks. AQE cannot do this if one side is still partitioned from its own aggregation.
    """
    df = materialize(df)
    return broadcast(df) if df.count() <= max_broadcast_rows else df.hint("merge")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few driver-side rows, such as model coefficients."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
