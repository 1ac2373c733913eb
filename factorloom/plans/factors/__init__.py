"""Price and volume factors and their standardization."""

from factorloom.plans.factors.outliers import factor_select_standardize
from factorloom.plans.factors.smoothing import smoothed_trend_factors

__all__ = [
    "factor_select_standardize",
    "smoothed_trend_factors",
]
