"""Shared numeric expressions with consistent handling of undefined results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

# Standard deviations below this are treated as floating-point error on constant values.
SPREAD_TOLERANCE = 1e-12
# Compare scores at this precision so that floating-point error does not affect rankings.
RANKING_DECIMALS = 10


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def simple_return(price: Column | str, earlier_price: Column | str) -> Column:
    """Return ``price / earlier_price - 1`` as a double, or null if the divisor is null or 0."""
    end_price, start_price = (
        as_column(value).cast("double") for value in (price, earlier_price)
    )
    return try_divide(end_price, start_price) - 1


def z_score(value: Column | str, mean: Column | str, stddev: Column | str) -> Column:
    """Return the z-score, or 0 if any input is null or ``stddev`` is below the tolerance."""
    value, mean, stddev = map(as_column, (value, mean, stddev))
    standardized = when(stddev >= SPREAD_TOLERANCE, (value - mean) / stddev)
    return coalesce(standardized, lit(0.0))


def without_noise(value: Column | str) -> Column:
    """Round to ``RANKING_DECIMALS`` places, avoiding the decimal conversion in ``round``."""
    scale = 10.0**RANKING_DECIMALS
    return rint(as_column(value) * scale) / scale + 0.0
