"""Rolling window aggregation with ``lag`` expressions, entirely in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.operators.rolling.frame import DRAWDOWN_KINDS, Frame, Statistic


def attach(
    df: DataFrame, key: str, order: str, frames: Sequence[Frame], keep: Sequence[str]
) -> DataFrame:
    window = f"PARTITION BY {key} ORDER BY {order}"
    block_size = 1
    for level, frame in enumerate(frames):
        remaining_stats = set().union(*(longer.used for longer in frames[level:]))
        if required := [s for s in remaining_stats if s.kind not in DRAWDOWN_KINDS]:
            df = _MergeStep(block_size, frame.length // block_size).pool(
                df, sorted(required), window
            )
        block_size = frame.length
    results = [
        _build_result_sql(s, frame.length, window)
        for frame in frames
        for s in sorted(frame.used)
    ]
    return df.selectExpr(key, order, *keep, *results)


def _build_result_sql(statistic: Statistic, length: int, window: str) -> str:
    column = statistic.column(length)
    if statistic.kind not in DRAWDOWN_KINDS:
        return column
    drawdown = Frame(length).drawdown(*statistic.series)
    is_worst_drawdown = statistic.kind == "worst_drawdown"
    agg_sql = (
        f"min({drawdown})" if is_worst_drawdown else f"sum({drawdown} * {drawdown})"
    )
    is_full = f"row_number() OVER ({window}) >= {statistic.rows_needed(length)}"
    return f"if({is_full}, {agg_sql} OVER ({window} ROWS {length - 1} PRECEDING), NULL) AS {column}"


@dataclass(frozen=True)
class _MergeStep:
    """Merges the statistics of ``count`` adjacent windows of ``block`` rows into one window."""

    block: int
    count: int

    def pool(
        self, df: DataFrame, statistics: list[Statistic], window: str
    ) -> DataFrame:
        inputs = {
            self._parts(s) for s in statistics if self.block > 1 or s.kind != "moment"
        }
        lag_exprs = [
            f"lag({partials[0]}, {lag * self.block}) OVER ({window}) AS {partials[lag]}"
            for partials in sorted(inputs)
            for lag in range(1, self.count)
        ]
        moment_series = sorted(
            {x for s in statistics if s.kind == "moment" for x in s.series}
        )
        offset_exprs = [
            offset for x in moment_series for offset in self._mean_offsets(x)
        ]
        merge_exprs = [
            f"{self._pooled(s)} AS {s.column(self.block * self.count)}"
            for s in statistics
        ]
        for exprs in (lag_exprs, offset_exprs, merge_exprs):
            df = df.selectExpr("*", *exprs)
        return df

    def _parts(self, statistic: Statistic) -> tuple[str, ...]:
        """Return each block's aggregate column, latest first. One-row blocks use the raw value."""
        latest = (
            statistic.series[0] if self.block == 1 else statistic.column(self.block)
        )
        return (latest, *(f"{latest}_block{lag}" for lag in range(1, self.count)))

    def _offset(self, x: str, lag: int) -> str:
        return f"offset_{x}_{self.block}_{lag}"

    def _mean_offsets(self, x: str) -> list[str]:
        """Build SQL for block mean minus pooled mean, using differences so equal blocks give 0."""
        latest, *earlier = self._parts(Statistic("sum", (x,)))
        delta_sum = " + ".join(f"({latest} - {other})" for other in earlier)
        latest_offset = self._offset(x, 0)
        return [
            f"({delta_sum}) * {1 / (self.block * self.count)}D AS {latest_offset}"
        ] + [
            f"{latest_offset} - ({latest} - {other}) * {1 / self.block}D AS {self._offset(x, lag)}"
            for lag, other in enumerate(earlier, start=1)
        ]

    def _pooled(self, statistic: Statistic) -> str:
        partials = self._parts(statistic)
        total = " + ".join(partials)
        if statistic.kind == "sum":
            return total
        if statistic.kind != "moment":
            sql_function = "least" if statistic.kind == "min" else "greatest"
            return f"if(isnull({total}), NULL, {sql_function}({', '.join(partials)}))"

        between_blocks = " + ".join(
            " * ".join(self._offset(x, lag) for x in statistic.series)
            for lag in range(self.count)
        )
        if self.block == 1:
            return between_blocks
        terms = [total, f"{self.block} * ({between_blocks})"]
        if len(statistic.series) == 3:
            x = statistic.series[0]
            second_moments = self._parts(Statistic("moment", (x, x)))
            terms += [
                f"3 * {m2} * {self._offset(x, lag)}"
                for lag, m2 in enumerate(second_moments)
            ]
        return " + ".join(terms)
