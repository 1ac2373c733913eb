"""Registry that maps job names to functions for the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from factorloom import streaming
from factorloom.plans import (
    factors,
    history,
    market,
    models,
    portfolio,
    research,
    selection,
    strategy,
)

PACKAGES = (
    strategy,
    history,
    market,
    factors,
    research,
    models,
    selection,
    portfolio,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
