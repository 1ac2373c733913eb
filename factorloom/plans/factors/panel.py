"""Compute factors for every bar, as named columns or as a single vector for downstream jobs.

A *panel* is a DataFrame with a ``factors`` array whose column metadata names its elements. Spark
copies, caches and shuffles one array several times faster than 120 separate columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lead,
    lit,
    posexplode,
    row_number,
    when,
)

from factorloom.functions.exchange import is_main_board
from factorloom.functions.vectors import array_literal
from factorloom.operators.buckets import bucketed
from factorloom.operators.reuse import persisted
from factorloom.operators.rolling import Rolling
from factorloom.plans.factors import catalogue
from factorloom.plans.factors.catalogue import FACTORS, MAX_LOOKBACK_BARS, Factor
from factorloom.plans.market.bars import stock_window
from factorloom.plans.market.universe import with_special_treatment
from factorloom.sources.tables import BAR_KEY, BAR_TYPES, BAR_VALUES

MAX_CACHED_VALUES_SETTING = "spark.factorloom.maxCachedValues"
_DEFAULT_MAX_CACHED_VALUES = 64_000_000


def compute_factor_columns(
    bars: DataFrame,
    factors: Sequence[Factor] = FACTORS,
    keep: Sequence[str] = (),
    in_batches: bool = False,
) -> DataFrame:
    """Return the bar key, the ``keep`` columns and one column per factor, shuffling once by stock.

    ``bars`` may omit columns that the selected factors do not use.
    """
    missing_columns = [name for name in BAR_VALUES if name not in bars.columns]
    bars = bars.withColumns(
        {name: lit(None).cast(BAR_TYPES[name]) for name in missing_columns}
    )
    rolling = Rolling("trade_code", "dt", catalogue.WINDOW_LENGTHS)
    formulas = [f"{f.formula(rolling.last(f.length))} AS `{f.name}`" for f in factors]
    over_clause = " OVER (PARTITION BY trade_code ORDER BY dt)"
    terms = (
        bars.selectExpr(*BAR_KEY, *keep, *_alias_expressions(catalogue.INPUTS))
        .selectExpr("*", *_alias_expressions(catalogue.LOOKBACKS, over_clause))
        .selectExpr("*", *_alias_expressions(catalogue.TERMS))
    )
    statistics = rolling.attach(terms, [*keep, *catalogue.CURRENT_VALUES], in_batches)
    return statistics.selectExpr(*BAR_KEY, *keep, *formulas)


def compute_factor_vectors(
    bars: DataFrame,
    factors: Sequence[Factor] = FACTORS,
    keep: Sequence[str] = (),
    in_batches: bool = False,
) -> DataFrame:
    """Compute the factors and return them as a panel, in a single ``factors`` array column."""
    names = [factor.name for factor in factors]
    vector = expr(f"array({', '.join(f'`{name}`' for name in names)})")
    labelled = vector.alias("factors", metadata={"names": names})
    return compute_factor_columns(bars, factors, keep, in_batches).select(
        *BAR_KEY, *keep, labelled
    )


@dataclass(frozen=True)
class PanelSource:
    """The input bars of a panel. Each bar flagged ``in_panel`` produces one panel row.

    The full factor vector is about twenty times the size of its bar, so a job that reads a large
    panel several times caches the bars and recomputes the rows it needs on each pass.
    """

    bars: DataFrame
    factors: Sequence[Factor] = FACTORS
    keep: Sequence[str] = ()
    in_batches: bool = False
    stored: DataFrame | None = None
    # The number of tasks to use when partitioning the bars by stock.
    tasks: int = 1
    # Whether the panel is still read after the ``cached`` context exits.
    read_later: bool = False

    @classmethod
    def of_all(cls, bars: DataFrame, keep: Sequence[str] = ()) -> PanelSource:
        return cls(bars.withColumn("in_panel", lit(True)), keep=keep)

    @classmethod
    def of_eligible(
        cls,
        bars: DataFrame,
        st_periods: DataFrame,
        factors: Sequence[Factor] = FACTORS,
        keep: Sequence[str] = (),
        tasks: int = 1,
    ) -> PanelSource:
        """Create a source whose panel covers main-board bars not under special treatment (ST).

        ST periods are joined before computing factors to avoid shuffling the wide rows.
        """
        st_flagged = with_special_treatment(bars.where(is_main_board()), st_periods)
        source_bars = st_flagged.withColumn("in_panel", ~col("under_st")).drop(
            "under_st"
        )
        return cls(source_bars, factors, keep, tasks=tasks)

    @property
    def names(self) -> list[str]:
        return [factor.name for factor in self.factors]

    @property
    def is_bucketed(self) -> bool:
        """Whether caching uses bucketed files because ``tasks`` exceeds the default parallelism."""
        return self.tasks > self.bars.sparkSession.sparkContext.defaultParallelism

    @property
    def keys(self) -> DataFrame:
        """The panel's key and ``keep`` columns, selected without computing any factors."""
        return self.bars.where("in_panel").select(*BAR_KEY, *self.keep)

    @cached_property
    def rows(self) -> DataFrame:
        """The panel. Skips bars after a stock's last row or before its first row's lookback."""
        if self.stored is not None:
            return self.stored
        all_days = stock_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        panel_day = when(col("in_panel"), col("dt"))
        start = F.min(panel_day).over(all_days)
        end = F.max(panel_day).over(all_days)
        needed_until = coalesce(lead("dt", MAX_LOOKBACK_BARS).over(stock_window()), end)
        flagged = self.bars.withColumn(
            "is_seen", (needed_until >= start) & (col("dt") <= end)
        )
        keep = [*self.keep, "in_panel"]
        panel = compute_factor_vectors(
            flagged.where("is_seen"), self.factors, keep, self.in_batches
        )
        return panel.where("in_panel").drop("in_panel")

    def where(self, condition: Column) -> PanelSource:
        """Filter the panel by a condition on ``keys``. Rolling windows still cover all bars."""
        bars = self.bars.withColumn("in_panel", col("in_panel") & condition)
        return replace(
            self, bars=bars, stored=self.stored and self.stored.where(condition)
        )

    @contextmanager
    def cached(self) -> Iterator[PanelSource]:
        """Cache the bars within the context, partitioned by stock to avoid further shuffles."""
        if self.is_bucketed:
            cache = bucketed(self.bars, "trade_code", "dt", self.tasks, self.read_later)
        else:
            # A window makes Spark partition and sort by stock only if it has not already done so.
            cache = persisted(
                self.bars.withColumn("place", row_number().over(stock_window()))
            )
        with cache as bars:
            yield replace(self, bars=bars)

    @contextmanager
    def reused(self) -> Iterator[PanelSource]:
        """Cache the bars for repeated passes, and also the panel if it is below the size limit."""
        conf = self.bars.sparkSession.conf
        max_values = int(
            conf.get(MAX_CACHED_VALUES_SETTING, str(_DEFAULT_MAX_CACHED_VALUES))
        )
        with self.cached() as source:
            if source.keys.count() * len(self.factors) >= max_values:
                yield source
            else:
                with persisted(source.rows) as panel:
                    yield replace(source, stored=panel)


def build_eligible_panel(
    bars: DataFrame,
    st_periods: DataFrame,
    factors: Sequence[Factor] = FACTORS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the investable universe's panel. Windows still cover bars under special treatment."""
    return PanelSource.of_eligible(bars, st_periods, factors, keep).rows


def factor_names(panel: DataFrame) -> list[str]:
    return panel.schema["factors"].metadata["names"]


def factor_values(panel: DataFrame, *keep: Column | str) -> DataFrame:
    """Explode each vector into one row per factor, with its index (``slot``) and ``value``."""
    elements = posexplode("factors").alias("slot", "value")
    return panel.select(*keep, "factors").select("*", elements).drop("factors")


def slot_to_factor_name(panel: DataFrame) -> Column:
    """Map ``slot`` to its ``factor`` name. Aggregate by slot first, as integer keys are cheaper."""
    return get(array_literal(factor_names(panel), "string"), "slot").alias("factor")


def _alias_expressions(expressions: Mapping[str, str], suffix: str = "") -> list[str]:
    return [
        f"{expression}{suffix} AS {name}" for name, expression in expressions.items()
    ]
