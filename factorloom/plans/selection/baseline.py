"""An untrained three-factor blend, used as the baseline for evaluating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from factorloom.operators.ranking import top_k
from factorloom.operators.reuse import materialize
from factorloom.plans.factors.catalogue import get_factors_by_name
from factorloom.plans.factors.panel import compute_factor_columns
from factorloom.plans.factors.scaling import with_z_scores
from factorloom.plans.market.bars import Market
from factorloom.plans.market.universe import filter_eligible

# Long-term momentum raises the score; last week's return and abnormal volume lower it.
BLEND_WEIGHTS = {"alpha_004": 1.0, "alpha_001": -1.0, "alpha_031": -1.0}


def compute_blended_scores(market: Market) -> DataFrame:
    """Compute the weighted sum of daily z-scores for eligible bars that have all three factors."""
    factors = compute_factor_columns(market.bars, get_factors_by_name(BLEND_WEIGHTS))
    complete_rows = materialize(filter_eligible(factors.dropna(), market.st_periods))
    score = sum(weight * col(name) for name, weight in BLEND_WEIGHTS.items())
    return with_z_scores(complete_rows, list(BLEND_WEIGHTS)).select(
        "dt", "trade_code", score.alias("score")
    )


def daily_top_n(spark: SparkSession, data_dir: str, top_n: int = 200) -> DataFrame:
    """Return each day's top stocks by an equal-weight blend of momentum, reversal and volume."""
    scores = compute_blended_scores(Market.read(spark, data_dir))
    return top_k(scores, ["dt"], [desc("score"), "trade_code"], top_n, "pick_rank")
