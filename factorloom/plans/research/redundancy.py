"""Factor redundancy: pairwise correlations, correlation-based pruning and PCA."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factorloom.functions.numeric import SPREAD_TOLERANCE
from factorloom.operators.bounded import create_local_dataframe
from factorloom.plans.factors.catalogue import FACTOR_NAMES, get_factors_by_name
from factorloom.plans.factors.panel import PanelSource
from factorloom.plans.factors.scaling import ScaledPanel
from factorloom.plans.market.bars import Market
from factorloom.plans.models.dataset import SplitPeriods, compute_training_moments
from factorloom.sources.files import Folder
from factorloom.sources.workspace import resolve_output_folder

MAX_SIMILARITY = 0.8
FACTOR_LIST_FILE = "kept_factors.txt"

_SIMILARITY_DECIMALS = 8


def compute_similarities(correlation: np.ndarray) -> np.ndarray:
    """Return absolute correlations (0 where undefined), rounded to remove floating-point noise."""
    return np.abs(np.nan_to_num(correlation)).round(_SIMILARITY_DECIMALS)


def find_redundant_factors(
    order: Sequence[int], similarity: np.ndarray, threshold: float
) -> dict[int, int | None]:
    """Greedily select factors in ``order``, skipping redundant ones.

    Map each factor to the first selected factor whose similarity to it exceeds ``threshold``,
    or to None if the factor is itself selected.
    """
    redundant_with: dict[int, int | None] = {}
    for slot in order:
        selected = (other for other, match in redundant_with.items() if match is None)
        redundant_with[slot] = next(
            (other for other in selected if similarity[slot, other] > threshold), None
        )
    return redundant_with


def nan_to_null(value: float) -> float | None:
    return None if np.isnan(value) else float(value)


def read_factor_list(spark: SparkSession, path: str) -> list[str]:
    """Read a factor list as written by ``factor_pruning``; raise if empty or a name is unknown."""
    folder, _, file_name = path.rpartition("/")
    names = Folder(spark, folder or ".").read_text(file_name).split()
    return [factor.name for factor in get_factors_by_name(names)]


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the scaled factors over all days."""
    market = Market.read(spark, data_dir).spread_by_stock()
    universe = PanelSource.of_eligible(
        market.bars, market.st_periods, tasks=market.tasks
    )
    with universe.reused() as source:
        (moments,) = ScaledPanel.fit(source).moments(lit(0), 1)
    correlation = moments.correlation
    pairs = [
        (FACTOR_NAMES[a], FACTOR_NAMES[b], nan_to_null(correlation[a, b]))
        for a, b in combinations(range(len(FACTOR_NAMES)), 2)
    ]
    return create_local_dataframe(
        spark, pairs, "factor_a string, factor_b string, correlation double"
    )


def factor_pruning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_similarity: float = MAX_SIMILARITY,
    periods: SplitPeriods = SplitPeriods(),
) -> DataFrame:
    """Prune highly correlated factors, keeping the most predictive, and write the selected list."""
    similarity = compute_similarities(
        compute_training_moments(Market.read(spark, data_dir), periods).correlation
    )
    strength = similarity[-1, :-1]
    redundant_with = find_redundant_factors(
        np.argsort(-strength, kind="stable"), similarity, max_similarity
    )
    names = dict(enumerate(FACTOR_NAMES))
    selected = sorted(
        names[slot] for slot, match in redundant_with.items() if match is None
    )
    folder = resolve_output_folder(spark, "factor_pruning", output_dir)
    folder.write_text(FACTOR_LIST_FILE, "".join(f"{name}\n" for name in selected))
    report = [
        (names[slot], rank, strength[slot], match is None, names.get(match))
        for rank, (slot, match) in enumerate(redundant_with.items(), start=1)
    ]
    schema = (
        "factor string, visit_no int, strength double, kept boolean, blocked_by string"
    )
    return create_local_dataframe(spark, report, schema)


def factor_components(
    spark: SparkSession,
    data_dir: str,
    components: int = 10,
    periods: SplitPeriods = SplitPeriods(),
) -> DataFrame:
    """Return the scaled factors' top principal components and their explained variance ratios."""
    covariance = compute_training_moments(
        Market.read(spark, data_dir), periods
    ).covariance[:-1, :-1]
    total_variance = np.trace(covariance)
    loadings = []
    if total_variance > SPREAD_TOLERANCE:
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for component in range(1, components + 1):
            vector, variance_ratio = (
                eigenvectors[:, -component],
                max(eigenvalues[-component], 0) / total_variance,
            )
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            loadings += [
                (component, name, loading, variance_ratio)
                for name, loading in zip(FACTOR_NAMES, vector)
            ]
    schema = "component int, factor string, loading double, variance_share double"
    return create_local_dataframe(spark, loadings, schema)
