"""Outlier clipping around each day's exact median, followed by z-score standardization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, median, stddev_samp

from factorloom.functions.numeric import z_score
from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.order_statistics import compute_medians
from factorloom.operators.reuse import materialize
from factorloom.operators.skew import transform_by_group_size
from factorloom.plans.factors.catalogue import HEADLINE_FACTORS, get_factors_by_name
from factorloom.plans.factors.panel import (
    build_eligible_panel,
    factor_values,
    slot_to_factor_name,
)
from factorloom.plans.market.bars import Market

# Values further than this many median absolute deviations from the median are clipped.
CLIP_DEVIATIONS = 5

_CROSS_SECTION_KEYS = ["dt", "slot"]


def clipped_z_scores(panel: DataFrame) -> DataFrame:
    """Return each non-null factor value: raw, clipped around the daily median, and z-scored."""
    scored_df = transform_by_group_size(
        materialize(panel), ["dt"], _clip_in_windows, _clip_by_aggregation
    )
    raw_value = col("value").alias("raw_value")
    return scored_df.select(
        "dt", "trade_code", slot_to_factor_name(panel), raw_value, "clipped", "z_score"
    )


def _non_null_factor_values(panel: DataFrame) -> DataFrame:
    return factor_values(panel, "dt", "trade_code").dropna()


def _absolute_deviation() -> Column:
    return F.abs(col("value") - col("median"))


def _clipped_value() -> Column:
    max_deviation = CLIP_DEVIATIONS * col("median_distance")
    return least(
        greatest("value", col("median") - max_deviation), col("median") + max_deviation
    )


def _select_z_scores(df: DataFrame, mean: Column, stddev: Column) -> DataFrame:
    score = z_score("clipped", mean, stddev).alias("z_score")
    return df.select(*_CROSS_SECTION_KEYS, "trade_code", "value", "clipped", score)


def _clip_in_windows(panel: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_CROSS_SECTION_KEYS)
    clipped_df = (
        _non_null_factor_values(panel)
        .withColumn("median", median("value").over(window))
        .withColumn("median_distance", median(_absolute_deviation()).over(window))
        .withColumn("clipped", _clipped_value())
    )
    return _select_z_scores(
        clipped_df, avg("clipped").over(window), stddev_samp("clipped").over(window)
    )


def _clip_by_aggregation(panel: DataFrame) -> DataFrame:
    def join_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
        return df.join(prepare_join_lookup(stats_df), _CROSS_SECTION_KEYS)

    values_df = _non_null_factor_values(panel)
    deviations_df = join_stats(
        values_df, compute_medians(values_df, _CROSS_SECTION_KEYS, "value", "median")
    )
    deviations_df = deviations_df.withColumn("distance", _absolute_deviation())
    clipped_df = join_stats(
        deviations_df,
        compute_medians(
            deviations_df, _CROSS_SECTION_KEYS, "distance", "median_distance"
        ),
    )
    clipped_df = clipped_df.withColumn("clipped", _clipped_value())
    clipped_stats_df = clipped_df.groupBy(*_CROSS_SECTION_KEYS).agg(
        avg("clipped").alias("mean"), stddev_samp("clipped").alias("deviation")
    )
    return _select_z_scores(
        join_stats(clipped_df, clipped_stats_df), col("mean"), col("deviation")
    )


def factor_select_standardize(
    spark: SparkSession, data_dir: str, factors: Sequence[str] = HEADLINE_FACTORS
) -> DataFrame:
    """Clip outliers and standardize the selected factors per day across the eligible universe."""
    market = Market.read(spark, data_dir)
    return clipped_z_scores(
        build_eligible_panel(
            market.bars, market.st_periods, get_factors_by_name(factors)
        )
    )
