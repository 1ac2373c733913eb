"""Helpers that prepare a table of ``vec_id`` and ``embedding`` for the vector operators."""

from __future__ import annotations

from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    forall,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from factorloom.llm.batches import to_padded_matrix


def is_finite() -> Column:
    """Check that the embedding is non-null and has no null, NaN or infinite elements."""
    all_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < inf)
    return coalesce(all_finite, lit(False))


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the embedding that sorts first."""
    with_id = vectors.where(isnotnull("vec_id"))
    vec_id = col("vec_id").cast("bigint").alias("vec_id")
    return with_id.groupBy(vec_id).agg(F.min("embedding").alias("embedding"))


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    count, dim = vectors.agg(F.count("*"), F.max(array_size("embedding"))).first()
    return count, dim or 1


def sample_matrix(
    vectors: DataFrame, count: int, sample_size: int, dim: int
) -> np.ndarray:
    """Sample up to ``sample_size`` of the ``count`` vectors by id hash into a float64 matrix."""
    sample_key = pmod(xxhash64(lit("sample"), "vec_id"), lit(max(count, 1)))
    sample = (
        vectors.where(sample_key < 2 * sample_size + 32)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
    )
    return to_padded_matrix(
        sample.select("embedding").toArrow()["embedding"], dim
    ).astype(float)
