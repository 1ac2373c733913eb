"""Standardise factors to daily cross-sectional z-scores so they are comparable.

Daily means and standard deviations are aggregated and broadcast to avoid shuffling the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, lit, stddev_samp

from factorloom.functions.numeric import SPREAD_TOLERANCE, z_score
from factorloom.functions.vectors import from_matrix, to_matrix
from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.day_statistics import compute_daily_statistics
from factorloom.operators.moments import Moments, moments_by_group
from factorloom.plans.factors.panel import PanelSource, factor_names


def with_z_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace a small set of columns with their z-scores per ``dt``. Scans the input twice."""
    statistics = df.groupBy("dt").agg(
        *(avg(name).alias(f"{name}_mean") for name in columns),
        *(stddev_samp(name).alias(f"{name}_deviation") for name in columns),
    )
    z_scores = {
        name: z_score(name, f"{name}_mean", f"{name}_deviation") for name in columns
    }
    joined = df.join(prepare_join_lookup(statistics), "dt")
    return joined.withColumns(z_scores).select(*df.columns)


@dataclass(frozen=True)
class ScaledPanel:
    """A view of a panel as daily z-scores, with missing values filled with 0.

    ``rows`` still holds the raw factors. Each operation scales them on the fly as part of its own
    matrix arithmetic, so the scaled panel is never materialized.
    """

    source: PanelSource
    scale: Callable[[pa.Array, pa.Array], np.ndarray]

    @classmethod
    def fit(cls, source: PanelSource, fit_mask: Column | bool = True) -> ScaledPanel:
        """Compute daily scaling statistics from the rows matching ``fit_mask`` (all by default).

        The broadcast size grows with the number of days, not the number of stocks.
        """
        panel = source.rows
        statistics = panel.sparkSession.sparkContext.broadcast(
            _compute_scaling_statistics(panel, fit_mask)
        )

        def scale(dates: pa.Array, factors: pa.Array) -> np.ndarray:
            days, means, stddevs = statistics.value
            day_indices = np.searchsorted(days, dates.to_numpy(zero_copy_only=False))
            z_scores = to_matrix(factors) - means[day_indices]
            z_scores /= stddevs[day_indices]
            z_scores[np.isnan(z_scores)] = 0
            return z_scores

        return cls(source, scale)

    @property
    def rows(self) -> DataFrame:
        return self.source.rows

    @property
    def names(self) -> list[str]:
        return self.source.names

    def where(self, condition: Column) -> ScaledPanel:
        """Filter the rows without refitting the daily scaling statistics."""
        return replace(self, source=self.source.where(condition))

    def vector(self, weights: np.ndarray | None = None) -> Column:
        """Return an array column of scaled factors, or one weighted sum per row of ``weights``."""
        scale = self.scale

        @arrow_udf("array<double>")
        def scaled(dates: pa.Array, factors: pa.Array) -> pa.Array:
            z_scores = scale(dates, factors)
            return from_matrix(z_scores if weights is None else z_scores @ weights.T)

        return scaled("dt", "factors")

    def moments(
        self, group: Column, group_count: int, *extra_columns: str
    ) -> list[Moments]:
        """Compute per-group moments of the scaled factors with ``extra_columns`` appended."""
        scale = self.scale

        def build_matrix(batch: pa.RecordBatch) -> np.ndarray:
            z_scores = scale(batch["dt"], batch["factors"])
            return np.column_stack(
                [z_scores, *(batch[name].to_numpy() for name in extra_columns)]
            )

        filtered = self.where(group.between(0, group_count - 1))
        df = filtered.rows.select(group.alias("group"), "dt", "factors", *extra_columns)
        return moments_by_group(
            df, build_matrix, len(self.names) + len(extra_columns), group_count
        )


def _compute_scaling_statistics(
    panel: DataFrame, fit_mask: Column | bool
) -> tuple[np.ndarray, ...]:
    """Return the sorted days and each factor's daily mean and stddev (NaN if below tolerance)."""
    df = panel.select(
        "dt", col("factors").alias("vector"), lit(fit_mask).alias("measured")
    )
    days, means, stddevs = compute_daily_statistics(df, len(factor_names(panel)))
    return days, means, np.where(stddevs >= SPREAD_TOLERANCE, stddevs, np.nan)
