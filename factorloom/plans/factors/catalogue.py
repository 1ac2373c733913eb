"""The 120 price and volume factors: 30 measures, each over the last 5, 10, 20 and 60 bars.

Formulas are Spark SQL over the per-bar terms below. Windows are row-based per stock, so non-trading
days are ignored. A null input, a zero divisor or an incomplete window yields null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import product

import numpy as np

from factorloom.operators.rolling import Frame

WINDOW_LENGTHS = (5, 10, 20, 60)
# Drawdown aggregates use nested windows, so the maximum lookback is twice the longest window.
MAX_LOOKBACK_BARS = 2 * max(WINDOW_LENGTHS)

# Prices and amounts are in whole cents, so that sums are exact and equal ratios compare equal.
INPUTS = {
    "open": "double(open_price * 100)",
    "high": "double(high_price * 100)",
    "low": "double(low_price * 100)",
    "close": "double(close_price * 100)",
    "volume": "double(volume)",
    "amount": "double(amount * 100)",
}

# Window functions over the stock's bars.
LOOKBACKS = {
    **{f"close_{lag}_ago": f"lag(close, {lag})" for lag in (1, 2, *WINDOW_LENGTHS)},
    "volume_1_ago": "lag(volume, 1)",
    "bar_count": "row_number()",
}

# Per-bar terms; each may reference the terms defined before it.
TERMS = {
    "bar_no": "double(bar_count)",
    "ret": "close / close_1_ago - 1",
    "previous_ret": "close_1_ago / close_2_ago - 1",
    "abs_ret": "abs(ret)",
    "loss": "if(ret >= 0, 0, -ret)",
    "squared_loss": "loss * loss",
    "log_close": "ln(close)",
    "abs_change": "abs(close - close_1_ago)",
    "log_range": "ln(try_divide(high, low))",
    "squared_range": "log_range * log_range",
    "volume_change": "ln(try_divide(volume, volume_1_ago))",
    "signed_volume": "sign(ret) * volume",
    "price_impact": "try_divide(abs_ret, amount / 100)",
    "overnight": "open / close_1_ago - 1",
    "intraday": "try_divide(close, open) - 1",
    "upper_shadow": "(high - if(close > open, close, open)) / close",
    "lower_shadow": "(if(close < open, close, open) - low) / close",
}

# Current-bar columns that a formula may reference in addition to its window statistics.
CURRENT_VALUES = ("close", "volume", *(f"close_{lag}_ago" for lag in WINDOW_LENGTHS))

Formula = Callable[[Frame], str]

MEASURES: dict[str, dict[str, Formula]] = {
    "momentum": {
        "trailing return": lambda w: f"close / close_{w.length}_ago - 1",
        "gap to the moving average": lambda w: f"close / {w.mean('close')} - 1",
        "risk-adjusted return": lambda w: f"try_divide({w.mean('ret')}, {w.sd('ret')})",
    },
    "reversal": {
        "negated price z-score": lambda w: (
            f"try_divide({w.sum('close')} - {w.length} * close, {w.length} * {w.sd('close')})"
        ),
        "downward share of movement": lambda w: f"try_divide({w.sum('loss')}, {w.sum('abs_ret')})",
    },
    "volatility": {
        "return volatility": lambda w: w.sd("ret"),
        "range volatility": lambda w: f"sqrt({w.mean('squared_range')} / (4 * ln(2)))",
    },
    "volume": {
        "relative volume": lambda w: f"try_divide(volume, {w.mean('volume')})",
        "volume variability": lambda w: f"try_divide({w.sd('volume')}, {w.mean('volume')})",
        "log traded value": lambda w: f"ln({w.mean('amount')} / 100)",
    },
    "price_volume": {
        "price and volume correlation": lambda w: w.corr("close", "volume"),
        "return and volume change correlation": lambda w: w.corr(
            "ret", "volume_change"
        ),
        "illiquidity": lambda w: f"1000000 * {w.mean('price_impact')}",
        "signed volume balance": lambda w: (
            f"try_divide({w.sum('signed_volume')}, {w.sum('volume')})"
        ),
        "gap to the volume-weighted price": lambda w: (
            f"try_divide(close, try_divide({w.sum('amount')}, {w.sum('volume')})) - 1"
        ),
    },
    "candle": {
        "overnight return": lambda w: w.mean("overnight"),
        "intraday return": lambda w: w.mean("intraday"),
        "upper shadow": lambda w: w.mean("upper_shadow"),
        "lower shadow": lambda w: w.mean("lower_shadow"),
        "position in the range": lambda w: (
            f"try_divide(close - {w.min('low')}, {w.max('high')} - {w.min('low')})"
        ),
    },
    "return_shape": {
        "return skewness": lambda w: w.skewness("ret"),
        "best day": lambda w: w.max("ret"),
        "return autocorrelation": lambda w: w.corr("ret", "previous_ret"),
        "trend slope": lambda w: w.slope("log_close", "bar_no"),
        "path efficiency": lambda w: (
            f"try_divide(abs(close - close_{w.length}_ago), {w.sum('abs_change')})"
        ),
    },
    "drawdown": {
        "current drawdown": lambda w: w.drawdown("close"),
        "worst drawdown": lambda w: w.worst_drawdown("close"),
        "root-mean-square drawdown": lambda w: w.rms_drawdown("close"),
        "downside deviation": lambda w: f"sqrt({w.mean('squared_loss')})",
        "worst day": lambda w: w.min("ret"),
    },
}

# Score and risk attribution use six factor families; these three themes form one of them.
_DIFFERENTIATED_THEMES = ("price_volume", "candle", "return_shape")


@dataclass(frozen=True)
class Factor:
    name: str
    theme: str
    formula: Formula
    length: int

    @property
    def family(self) -> str:
        return "differentiated" if self.theme in _DIFFERENTIATED_THEMES else self.theme


def _build_factors() -> list[Factor]:
    formulas = [
        (theme, formula) for theme in MEASURES for formula in MEASURES[theme].values()
    ]
    return [
        Factor(f"alpha_{number:03d}", theme, formula, length)
        for number, ((theme, formula), length) in enumerate(
            product(formulas, WINDOW_LENGTHS), 1
        )
    ]


FACTORS = tuple(_build_factors())
FACTOR_NAMES = tuple(factor.name for factor in FACTORS)
FAMILIES = tuple(dict.fromkeys(factor.family for factor in FACTORS))
# Momentum, volatility and drawdown over 20 bars.
HEADLINE_FACTORS = ("alpha_003", "alpha_023", "alpha_103")


def get_factors_by_name(names: Iterable[str]) -> list[Factor]:
    """Return the named factors, deduplicated. Raise ValueError on empty input or unknown names."""
    by_name, names = dict(zip(FACTOR_NAMES, FACTORS)), list(dict.fromkeys(names))
    if not names:
        raise ValueError("the list of factors is empty")
    if unknown := [name for name in names if name not in by_name]:
        raise ValueError(f"unknown factors: {', '.join(unknown)}")
    return [by_name[name] for name in names]


def get_factors_by_theme(theme: str) -> list[Factor]:
    return [factor for factor in FACTORS if factor.theme == theme]


def family_membership(names: Iterable[str]) -> np.ndarray:
    """Return a one-hot membership matrix with a row per family and a column per named factor."""
    families = [factor.family for factor in get_factors_by_name(names)]
    return np.array(
        [[member == family for member in families] for family in FAMILIES], float
    )
