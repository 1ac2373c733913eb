"""Daily cross-sectional regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from factorloom.operators.regression import fit_per_key, with_residual
from factorloom.operators.reuse import materialize
from factorloom.plans.factors.catalogue import Factor, get_factors_by_name
from factorloom.plans.factors.panel import compute_factor_columns
from factorloom.plans.factors.scaling import with_z_scores
from factorloom.plans.market.bars import Market
from factorloom.plans.market.universe import filter_eligible
from factorloom.plans.models.dataset import (
    SplitPeriods,
    build_labelled_source,
    with_label_end,
)
from factorloom.sources.tables import read_table

# Proxy factor for each style.
STYLES = {
    "momentum": "alpha_003",
    "reversal": "alpha_013",
    "volatility": "alpha_023",
    "activity": "alpha_031",
}
# Small regularization penalty that keeps the regression solvable on days with few stocks.
STYLE_PENALTY = 0.001


def neutralize_factor(
    market: Market, securities: DataFrame, factor: Factor
) -> DataFrame:
    """Return a factor's ``residual`` from a daily regression on industry and log traded value."""
    values = compute_factor_columns(
        market.bars.withColumn("size", log("amount")), [factor], ["size"]
    )
    values = values.withColumnRenamed(factor.name, "raw_value").dropna()
    industries = securities.select("trade_code", "industry")
    observations = materialize(
        filter_eligible(values, market.st_periods).join(
            industries, "trade_code", "left"
        )
    )
    fits = fit_per_key(observations, ["dt"], "raw_value", ["size"], level="industry")
    residuals = with_residual(observations, fits, "raw_value", ["size"])
    return residuals.select("dt", "trade_code", "industry", "raw_value", "residual")


def factor_neutralize(
    spark: SparkSession, data_dir: str, factor: str = "alpha_003"
) -> DataFrame:
    """Neutralize a factor (momentum by default) against industry and traded value."""
    securities = read_table(spark, data_dir, "securities")
    return neutralize_factor(
        Market.read(spark, data_dir), securities, *get_factors_by_name([factor])
    )


def factor_returns(
    spark: SparkSession, data_dir: str, periods: SplitPeriods = SplitPeriods()
) -> DataFrame:
    """Estimate each style's one-week forward return per day, controlling for the other styles."""
    market = Market.read(spark, data_dir)
    style_columns = [
        col("factors")[slot].alias(style) for slot, style in enumerate(STYLES)
    ]
    panel = build_labelled_source(market, get_factors_by_name(STYLES.values())).rows
    raw_exposures = panel.select("dt", "label", *style_columns)
    exposures = with_label_end(
        with_z_scores(materialize(raw_exposures), list(STYLES)), market.calendar
    )
    labelled = exposures.where(periods.split().isNotNull() & col("label").isNotNull())
    fits = fit_per_key(labelled, ["dt"], "label", list(STYLES), STYLE_PENALTY)
    slopes = [col("slopes")[i].alias(style) for i, style in enumerate(STYLES)]
    return fits.select(
        "dt", col("row_count").alias("stock_count"), "intercept", *slopes
    )
