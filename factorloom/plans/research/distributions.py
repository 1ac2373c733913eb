"""Factor value distributions: coverage and drift over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    expr,
    last_day,
    log,
    stddev_samp,
    transform,
    when,
    zip_with,
)

from factorloom.functions.calendar import date_literal
from factorloom.functions.vectors import total
from factorloom.operators.reuse import materialize
from factorloom.operators.vector_histograms import (
    compute_bin_counts,
    select_elements_at_ranks,
)
from factorloom.plans.factors.panel import (
    PanelSource,
    build_eligible_panel,
    factor_values,
    slot_to_factor_name,
)
from factorloom.plans.market.bars import Market
from factorloom.plans.models.dataset import SplitPeriods
from factorloom.sources.dated import month_of

DRIFT_BINS = 10

_BIN_SMOOTHING = 0.5


def profile_factors_by_month(panel: DataFrame) -> DataFrame:
    """Compute row and non-null counts, mean, stddev, min and max per month and factor."""
    return (
        factor_values(panel, month_of("dt").alias("month_start"))
        .groupBy("month_start", "slot")
        .agg(
            slot_to_factor_name(panel),
            F.count("*").alias("row_count"),
            F.count("value").alias("filled_count"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .drop("slot")
    )


def compute_population_stability(source: PanelSource, baseline_end: date) -> DataFrame:
    """Compute the population stability index (PSI) per factor and month after ``baseline_end``.

    The baseline is all values through ``baseline_end``, and its exact deciles define the bins.
    The bars are read three times, so cache them first.
    """
    panel = source.rows
    last_baseline_day = date_literal(baseline_end)
    in_baseline = col("dt") <= last_baseline_day
    vector = col("factors").alias("vector")
    bin_edges = select_elements_at_ranks(
        source.where(in_baseline).rows.select(vector),
        len(source.factors),
        lambda n: [ceil(k * n / DRIFT_BINS) for k in range(1, DRIFT_BINS)],
    )
    period = (
        when(in_baseline, last_baseline_day).otherwise(last_day("dt")).alias("period")
    )
    month = when(col("period") > last_baseline_day, month_of("period")).alias(
        "month_start"
    )
    is_baseline = col("month_start").isNull()
    bin_counts = [expr(f"sum(if(bin = {k}, count, 0))") for k in range(DRIFT_BINS)]
    histograms = materialize(
        compute_bin_counts(panel.select(period, vector), bin_edges)
        .groupBy("slot", month)
        .agg(F.sum("count").alias("value_count"), array(*bin_counts).alias("counts"))
    )
    baseline = histograms.where(is_baseline).select(
        "slot", _smoothed_bin_shares().alias("base_shares")
    )
    psi = total(
        zip_with(
            _smoothed_bin_shares(), "base_shares", lambda p, q: (p - q) * log(p / q)
        )
    )
    return (
        histograms.where(~is_baseline)
        .join(baseline, "slot")
        .select(
            slot_to_factor_name(panel), "month_start", "value_count", psi.alias("psi")
        )
    )


def _smoothed_bin_shares() -> Column:
    """Return each bin's proportion, with additive smoothing to avoid log(0) for empty bins."""
    smoothed_total = col("value_count") + _BIN_SMOOTHING * DRIFT_BINS
    return transform("counts", lambda count: (count + _BIN_SMOOTHING) / smoothed_total)


def factor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all factors by month to spot warm-up gaps, empty or constant factors and outliers."""
    market = Market.read(spark, data_dir)
    return profile_factors_by_month(
        build_eligible_panel(market.bars, market.st_periods)
    )


def factor_drift(
    spark: SparkSession, data_dir: str, periods: SplitPeriods = SplitPeriods()
) -> DataFrame:
    """Measure each factor's monthly distribution drift from the training and validation data."""
    market = Market.read(spark, data_dir)
    with PanelSource.of_eligible(market.bars, market.st_periods).reused() as source:
        return compute_population_stability(source, periods.valid_end)
