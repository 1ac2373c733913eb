"""Compute sufficient statistics (sums and cross products) of a vector column in a single pass.

Regressions, correlations and principal components can be derived from one small matrix, regardless
of row count. Matrices of disjoint row sets are additive, so splits and expanding windows need no
additional pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from factorloom.functions.vectors import from_matrix

_MAX_CELLS = 20_000_000
# A variance this small relative to the squared mean is treated as rounding error on a constant.
_CONSTANT_TOLERANCE = 1e-13

# Extracts the vectors of a record batch as a matrix.
Vectors = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class Moments:
    """Sum of outer products ``x x^T`` over rows ``x = (1, vector)``. Assumes roughly centred data."""

    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.products + other.products)

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the vector elements at the given indices."""
        matrix_indices = [0, *(index + 1 for index in indices)]
        return Moments(self.products[np.ix_(matrix_indices, matrix_indices)])

    @property
    def count(self) -> int:
        return int(self.products[0, 0])

    @property
    def mean(self) -> np.ndarray:
        return self.products[0, 1:] / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix; all zeros if there are no rows."""
        return self.products[1:, 1:] / max(self.count, 1) - np.outer(
            self.mean, self.mean
        )

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix; NaN where either element is constant."""
        covariance = self.covariance
        variance = np.diag(covariance)
        has_variance = variance > _CONSTANT_TOLERANCE * self.mean**2
        stddev = np.sqrt(np.where(has_variance, variance, np.nan))
        return np.clip(covariance / np.outer(stddev, stddev), -1, 1)


def moments_by_group(
    df: DataFrame, vectors: Vectors, width: int, num_groups: int
) -> list[Moments]:
    """Compute the moments for each ``group`` value from 0 to ``num_groups - 1``.

    Each task computes partial cross-product matrices, which Spark sums element-wise. The amount of
    data collected to the driver depends only on ``width`` and ``num_groups``.
    """
    upper_rows, upper_columns = np.triu_indices(width + 1)
    if num_groups * len(upper_rows) > _MAX_CELLS:
        raise ValueError(
            f"{num_groups} matrices of width {width} are too large to collect"
        )
    cells = (
        df.where(col("group").between(0, num_groups - 1))
        .mapInArrow(
            partial(_compute_partial_products, vectors),
            "group int, cells array<double>",
        )
        .select("group", posexplode("cells").alias("cell", "value"))
        .groupBy("group", "cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    groups, cell_indices, values = (column.to_numpy() for column in cells.columns)
    matrices = np.zeros((num_groups, width + 1, width + 1))
    matrices[groups, upper_rows[cell_indices], upper_columns[cell_indices]] = values
    matrices[groups, upper_columns[cell_indices], upper_rows[cell_indices]] = values
    return [Moments(matrix) for matrix in matrices]


def _compute_partial_products(
    vectors: Vectors, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        groups = batch["group"].to_numpy()
        matrix = vectors(batch)
        for group in np.unique(groups):
            group_rows = matrix[groups == group]
            sums = group_rows.sum(axis=0, keepdims=True)
            products = np.block(
                [[len(group_rows), sums], [sums.T, group_rows.T @ group_rows]]
            )
            totals[group] = totals.get(group, 0) + products
    for group, products in totals.items():
        cells = products[np.triu_indices(len(products))]
        yield pa.record_batch(
            {
                "group": pa.array([group], pa.int32()),
                "cells": from_matrix(cells[np.newaxis]),
            }
        )
