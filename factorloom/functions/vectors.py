"""Vector operations on ``array<double>`` columns, for Spark expressions and Arrow UDFs."""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    zip_with,
)

from factorloom.functions.numeric import as_column


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending all values in one JVM call (``lit`` makes one per value)."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def total(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def products(left: Column | str, right: Column | str) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def dot(left: Column | str, right: Column | str) -> Column:
    return total(products(left, right))


def collect_in_order(value: Column | str, order_col: str) -> Column:
    """Collect values into an array sorted by ``order_col``. Use only on groups of bounded size."""
    entry = struct(order_col, as_column(value).alias("element"))
    return sort_array(collect_list(entry))["element"]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix, with NaN for nulls."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow column of vectors, replacing NaN elements with null."""
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))
