"""Training data: scaled factors, one-week forward return labels and a date-based split."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, when

from factorloom.functions.calendar import Calendar, date_literal
from factorloom.functions.numeric import simple_return
from factorloom.functions.vectors import array_literal
from factorloom.operators.moments import Moments
from factorloom.plans.factors.catalogue import FACTORS, Factor
from factorloom.plans.factors.panel import PanelSource
from factorloom.plans.factors.scaling import ScaledPanel
from factorloom.plans.market.bars import Market

# A position is opened at the next trading day's close and held for this many trading days.
HOLDING_DAYS = 5


@dataclass(frozen=True)
class SplitPeriods:
    """Split boundaries: train through ``train_end``, validate through ``valid_end``, then test."""

    train_end: date = date(2024, 9, 30)
    valid_end: date = date(2024, 12, 31)

    def split(self) -> Column:
        """Assign each row to ``train``, ``valid`` or ``test``.

        The result is null for a training or validation row whose label is missing, or extends
        into the next period and would cause data leakage.
        """
        day, label_end = col("dt"), col("label_end")
        train_end = date_literal(self.train_end)
        valid_end = date_literal(self.valid_end)
        return (
            when(self.is_test(), "test")
            .when(col("label").isNull(), None)
            .when(label_end <= train_end, "train")
            .when((day > train_end) & (label_end <= valid_end), "valid")
        )

    def is_test(self) -> Column:
        return col("dt") > date_literal(self.valid_end)


def with_forward_returns(
    bars: DataFrame, calendar: Calendar, horizons: Mapping[str, int]
) -> DataFrame:
    """Add a forward return column per named horizon, measured from the next trading day's close.

    Horizons count exchange trading days, not the stock's bars. A return is null unless both the
    entry and exit bars exist.
    """

    def get_forward_close(offset: int) -> Column:
        offset_window = (
            Window.partitionBy("trade_code")
            .orderBy("day_no")
            .rangeBetween(offset, offset)
        )
        return F.max("open_day_close").over(offset_window)

    numbered = bars.withColumns(
        {
            "day_no": calendar.count_through("dt"),
            "open_day_close": when(
                calendar.contains("dt"), col("close_price").cast("double")
            ),
        }
    )
    returns = [
        simple_return(get_forward_close(horizon + 1), get_forward_close(1)).alias(name)
        for name, horizon in horizons.items()
    ]
    return numbered.select(*bars.columns, *returns)


def build_labelled_source(
    market: Market, factors: Sequence[Factor] = FACTORS
) -> PanelSource:
    """Build the universe panel source with a one-week return ``label`` and its ``label_end``."""
    bars = with_forward_returns(market.bars, market.calendar, {"label": HOLDING_DAYS})
    bars = with_label_end(bars, market.calendar)
    label_cols = ["label", "label_end"]
    return PanelSource.of_eligible(
        bars, market.st_periods, factors, label_cols, market.tasks
    )


def with_label_end(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``label_end``, the date at whose close the row's label becomes available."""
    return df.withColumn("label_end", calendar.day_after("dt", HOLDING_DAYS + 1))


@contextmanager
def model_panel(
    market: Market, factors: Sequence[Factor] = FACTORS, read_later: bool = False
) -> Iterator[ScaledPanel]:
    """Yield the labelled panel, scaled per date, with its bars persisted within the context.

    Set ``read_later`` if panel rows are evaluated after the context exits.
    """
    labelled = build_labelled_source(market.spread_by_stock(), factors)
    with replace(labelled, read_later=read_later).reused() as source:
        yield ScaledPanel.fit(source)


def compute_labelled_moments(
    panel: ScaledPanel, group_index: Column, group_count: int
) -> list[Moments]:
    """Compute factor and label moments for each group of labelled rows, with the label last."""
    return panel.where(col("label").isNotNull()).moments(
        group_index, group_count, "label"
    )


def compute_split_moments(
    panel: ScaledPanel, periods: SplitPeriods, *splits: str
) -> list[Moments]:
    """Run ``compute_labelled_moments`` for the named splits in a single pass."""
    split_index = array_position(array_literal(splits, "string"), periods.split()) - 1
    return compute_labelled_moments(panel, split_index, len(splits))


def compute_training_moments(market: Market, periods: SplitPeriods) -> Moments:
    """Compute the moments of the training split without reading later bars."""
    with model_panel(market.until(periods.train_end)) as panel:
        return compute_split_moments(panel, periods, "train")[0]


def compute_tuning_moments(market: Market, periods: SplitPeriods) -> list[Moments]:
    """Compute the moments of the training and validation splits."""
    with model_panel(market.until(periods.valid_end)) as panel:
        return compute_split_moments(panel, periods, "train", "valid")


def training_set(
    spark: SparkSession, data_dir: str, periods: SplitPeriods = SplitPeriods()
) -> DataFrame:
    """Build the dataset for training and scoring, with one column per scaled factor."""
    with model_panel(Market.read(spark, data_dir), read_later=True) as panel:
        split = periods.split().alias("data_split")
        scaled = panel.vector().alias("scaled")
        df = panel.where(periods.split().isNotNull()).rows
    df = df.select("dt", "trade_code", split, "label", "label_end", scaled)
    factor_exprs = [
        f"scaled[{index}] AS {name}" for index, name in enumerate(panel.names)
    ]
    return df.selectExpr("*", *factor_exprs).drop("scaled")
