"""Factor-based stock scoring models, trained only on dates before those they score."""

from factorloom.plans.models.dataset import training_set
from factorloom.plans.models.ridge import (
    factor_importance,
    model_score,
    model_tune,
    prediction_attribution,
    ridge_fit,
)

__all__ = [
    "factor_importance",
    "model_score",
    "model_tune",
    "prediction_attribution",
    "ridge_fit",
    "training_set",
]
