"""Streaming job that maintains each stock's latest factors so scoring can start at market close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from factorloom.operators.ranking import top_k
from factorloom.plans.factors.catalogue import HEADLINE_FACTORS, get_factors_by_name
from factorloom.plans.factors.panel import compute_factor_columns
from factorloom.sources.files import Folder
from factorloom.sources.workspace import resolve_output_folder
from factorloom.streaming.changes import ChangeFeed
from factorloom.streaming.closes import CLOSE_VERSION_COLUMNS, LatestCloseStore
from factorloom.streaming.feeds import FeedJob, replay

_SCHEMA = "trade_code string, dt date, close_price decimal(12,2), " + ", ".join(
    f"{name} double" for name in HEADLINE_FACTORS
)
_FACTORS = get_factors_by_name(HEADLINE_FACTORS)
_REQUIRED_BARS = max(factor.length for factor in _FACTORS) + 1


def compute_latest_factors(closes: DataFrame) -> DataFrame:
    """Compute the headline factors, which need only close prices, at each stock's latest bar."""
    recent = top_k(closes, ["trade_code"], [desc("dt")], _REQUIRED_BARS, "age")
    factor_values = compute_factor_columns(
        recent, _FACTORS, keep=["close_price", "age"]
    )
    return factor_values.where(col("age") == 1).drop("age")


class RollingFactors(FeedJob):
    """Recomputes factors for the stocks in each batch and publishes those that changed."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._closes = LatestCloseStore(folder.child("closes"))
        self.factors = ChangeFeed(folder.child("factors"), _SCHEMA)

    def prepare(self, bars: DataFrame) -> DataFrame:
        return bars.select(*CLOSE_VERSION_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changed = self._closes.absorb(batch_df)
        recomputed = compute_latest_factors(
            self._closes.bars_since(changed, _REQUIRED_BARS)
        )
        self.factors.publish(changed, recomputed, batch_id)


def stream_rolling_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each stock's latest momentum, volatility and drawdown from the bar feed."""
    job = RollingFactors(resolve_output_folder(spark, "rolling_factors", output_dir))
    replay(job, data_dir, "marketinfo")
    return job.factors.current()
