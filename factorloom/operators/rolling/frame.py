"""Rolling window statistics available to SQL expressions."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

# Aggregates of per-row drawdowns. They cannot be merged from shorter windows, because the
# drawdown itself depends on the window length.
DRAWDOWN_KINDS = ("worst_drawdown", "squared_drawdowns")


class Statistic(NamedTuple):
    """A ``sum``, ``min``, ``max``, central ``moment`` of 2 or 3 series, or drawdown aggregate."""

    kind: str
    series: tuple[str, ...]

    def column(self, length: int) -> str:
        return "_".join((self.kind, *self.series, str(length)))

    def rows_needed(self, length: int) -> int:
        return 2 * length - 1 if self.kind in DRAWDOWN_KINDS else length


@dataclass
class Frame:
    """SQL builder for statistics over the last ``length`` rows, including the current row.

    Requested statistics are recorded in ``used`` so that only those are computed.
    """

    length: int
    used: set[Statistic] = field(default_factory=set)

    def sum(self, x: str) -> str:
        return self._use("sum", x)

    def min(self, x: str) -> str:
        return self._use("min", x)

    def max(self, x: str) -> str:
        return self._use("max", x)

    def mean(self, x: str) -> str:
        return f"({self.sum(x)} / {self.length})"

    def sd(self, x: str) -> str:
        """Sample standard deviation."""
        return f"sqrt({self._moment(x, x)} / {self.length - 1})"

    def corr(self, x: str, y: str) -> str:
        """Pearson correlation, null if either series is constant."""
        denominator = f"sqrt({self._moment(x, x)} * {self._moment(y, y)})"
        return f"try_divide({self._moment(x, y)}, {denominator})"

    def slope(self, y: str, x: str) -> str:
        """Least-squares slope of ``y`` on ``x``, null if ``x`` is constant."""
        return f"try_divide({self._moment(x, y)}, {self._moment(x, x)})"

    def skewness(self, x: str) -> str:
        """Population skewness, null if the series is constant."""
        m2, m3 = self._moment(x, x), self._moment(x, x, x)
        return f"try_divide({m3}, {m2} * sqrt({m2} / {self.length}))"

    def drawdown(self, x: str) -> str:
        """Drawdown of a positive series from the window's peak, as a negative fraction."""
        return f"({x} / {self.max(x)} - 1)"

    def worst_drawdown(self, x: str) -> str:
        """Minimum of the per-row drawdowns, each measured over that row's own trailing window."""
        self.max(x)
        return self._use("worst_drawdown", x)

    def rms_drawdown(self, x: str) -> str:
        """Root mean square of the per-row drawdowns described in ``worst_drawdown``."""
        self.max(x)
        return f"sqrt({self._use('squared_drawdowns', x)} / {self.length})"

    def _moment(self, *series: str) -> str:
        for x in series:
            self.sum(x)
        return self._use("moment", *sorted(series))

    def _use(self, kind: str, *series: str) -> str:
        statistic = Statistic(kind, series)
        self.used.add(statistic)
        return statistic.column(self.length)
