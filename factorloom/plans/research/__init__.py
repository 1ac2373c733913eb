"""Factor research: distributions, predictive power, redundancy and the search for new factors."""

from factorloom.plans.research.clusters import stock_clusters
from factorloom.plans.research.cross_section import factor_neutralize, factor_returns
from factorloom.plans.research.distributions import factor_coverage, factor_drift
from factorloom.plans.research.redundancy import (
    factor_components,
    factor_correlations,
    factor_pruning,
)
from factorloom.plans.research.screening import factor_screening
from factorloom.plans.research.search import factor_search

__all__ = [
    "factor_components",
    "factor_correlations",
    "factor_coverage",
    "factor_drift",
    "factor_neutralize",
    "factor_pruning",
    "factor_returns",
    "factor_screening",
    "factor_search",
    "stock_clusters",
]
