"""Data quality checks and volume profiling for the market data feed."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    size,
    when,
    xxhash64,
)

from factorloom.functions.calendar import Calendar, date_literal
from factorloom.operators.bounded import collect_distinct_days
from factorloom.operators.reuse import materialize
from factorloom.plans.market.bars import Market, has_bar_key
from factorloom.session import setting
from factorloom.sources.dated import month_of
from factorloom.sources.files import Folder
from factorloom.sources.tables import BAR_KEY, BAR_VALUES, PRICES, read_table
from factorloom.sources.versions import VersionStore
from factorloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# HyperLogLog (HLL) sketches with 2^14 registers have a standard error below 1%.
_SKETCH_BITS = 14


def _build_violation_conditions(calendar: Calendar) -> dict[str, Column]:
    """Map rules to violation conditions. ``least`` and ``greatest`` skip nulls, as intended."""
    lowest = least(*PRICES)
    highest = greatest(*PRICES)
    return {
        "no_key": ~has_bar_key(),
        "unknown_code": col("trade_code").isNotNull() & col("is_listed").isNull(),
        "closed_day": ~calendar.contains("dt"),
        "missing_value": greatest(*map(isnull, BAR_VALUES)),
        "bad_price": lowest <= 0,
        "bad_range": (col("high_price") < highest) | (col("low_price") > lowest),
        "negative_size": (col("volume") < 0) | (col("amount") < 0),
    }


def with_rule_violations(
    raw_bars: DataFrame, securities: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add a ``rules`` column listing the validation rules that each row violates."""
    listed = securities.select("trade_code", lit(True).alias("is_listed"))
    violations = [
        when(cond, name) for name, cond in _build_violation_conditions(calendar).items()
    ]
    return raw_bars.join(listed, "trade_code", "left").select(
        *raw_bars.columns, array_compact(array(*violations)).alias("rules")
    )


def quarantine(validated: DataFrame, folder: Folder) -> DataFrame:
    """Publish the rows under ``verdict=clean`` or ``verdict=quarantined``; return the violations.

    Both partitions are written in one pass, so every row lands in exactly one. Concurrent output
    writers prevent Spark from first sorting the whole feed by ``verdict``.
    """
    verdict = when(size("rules") == 0, "clean").otherwise("quarantined")
    classified = validated.withColumn("verdict", verdict)
    concurrent_writers = setting(
        folder.spark, "spark.sql.maxConcurrentOutputFileWriters", "3"
    )
    with VersionStore(folder).publishing() as staging, concurrent_writers:
        classified.write.partitionBy("verdict").parquet(staging.path)
    violations = (
        folder.spark.read.schema(classified.schema)
        .parquet(staging.path)
        .where(col("verdict") == "quarantined")
        .select("row_id", explode("rules").alias("rule_name"), *BAR_KEY)
    )
    log.info(
        "rows per broken rule: %s",
        dict(violations.groupBy("rule_name").count().collect()),
    )
    return violations


def profile_feed(raw_bars: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct stock and bar counts per load month.

    Cumulative distinct counts come from merging the monthly HLL sketches, so the feed is read once.
    """
    hashes = {"stocks": xxhash64("trade_code"), "bars": xxhash64(*BAR_KEY)}
    monthly = materialize(
        raw_bars.where(has_bar_key())
        .groupBy(month_of(col("loaded_at").cast("date")).alias("month"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
                for name, expr in hashes.items()
            ),
        )
    )
    months_onward = Calendar(collect_distinct_days(monthly, "month")).between(
        "month", date_literal(None)
    )
    same_month = col("month") == col("month_start")
    return (
        monthly.withColumn("month_start", explode(months_onward))
        .groupBy("month_start")
        .agg(
            F.max(when(same_month, col("row_count"))).alias("row_count"),
            *(
                F.max(when(same_month, hll_sketch_estimate(name))).alias(name)
                for name in hashes
            ),
            *(
                hll_sketch_estimate(hll_union_agg(n)).alias(f"{n}_so_far")
                for n in hashes
            ),
        )
    )


def bar_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every feed row and quarantine those that would corrupt factors."""
    market = Market.read(spark, data_dir)
    securities = read_table(spark, data_dir, "securities")
    validated = with_rule_violations(market.deliveries, securities, market.calendar)
    return quarantine(
        validated, resolve_output_folder(spark, "bar_validation", output_dir)
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct stocks and bars in the feed."""
    return profile_feed(read_table(spark, data_dir, "marketinfo"))
