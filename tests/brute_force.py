"""In-memory reference implementations for validating the distributed model fits."""

import numpy as np
import pandas as pd

from factorloom.plans.factors.catalogue import FACTOR_NAMES

ALL_FACTORS = list(FACTOR_NAMES)


def fit_ridge(
    df: pd.DataFrame, penalty: float, factors: list[str] = ALL_FACTORS
) -> pd.Series:
    """Fit ridge regression by least squares on a design matrix augmented with penalty rows."""
    design = np.column_stack([np.ones(len(df)), df[factors]])
    penalty_rows = np.sqrt(penalty * len(df)) * np.eye(len(factors) + 1)[1:]
    targets = np.concatenate([df.label, np.zeros(len(factors))])
    coefficients = np.linalg.lstsq(np.vstack([design, penalty_rows]), targets)[0]
    return pd.Series(coefficients, ["intercept", *factors])


def predict(model: pd.Series, df: pd.DataFrame) -> pd.Series:
    return df[model.index[1:]] @ model.iloc[1:] + model.intercept


def rmse(model: pd.Series, df: pd.DataFrame) -> float:
    return ((predict(model, df) - df.label) ** 2).mean() ** 0.5


def split(examples: pd.DataFrame, split_name: str) -> pd.DataFrame:
    return examples[examples.data_split == split_name]
