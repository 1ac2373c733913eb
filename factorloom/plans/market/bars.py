"""Deduplicate raw market data to one valid bar per stock and day, the input to all other jobs.

Raw bars can be arbitrarily skewed by stock or date, so they are only ever aggregated. Cleaned
bars have at most one row per stock and day, so windows partitioned by stock are safe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import col, count_if, desc, lag

from factorloom.functions.calendar import Calendar, date_literal
from factorloom.functions.numeric import simple_return
from factorloom.operators.bounded import MAX_DAYS, collect_bounded, prepare_join_lookup
from factorloom.operators.dedup import keep_last
from factorloom.operators.reuse import materialize
from factorloom.operators.skew import transform_by_group_size
from factorloom.sources.tables import BAR_KEY, BAR_VALUES, read_table

# Enough calendar days to cover a month of bars, unless the stock was halted.
DEFAULT_LOOKBACK_DAYS = 45

_DELIVERIES_PER_TASK = 500_000


def stock_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by date."""
    return Window.partitionBy("trade_code").orderBy("dt")


def has_bar_key() -> Column:
    return col("dt").isNotNull() & col("trade_code").isNotNull()


def has_valid_close() -> Column:
    return col("close_price") > 0


def _versions(raw_bars: DataFrame) -> DataFrame:
    value_cols = [name for name in BAR_VALUES if name in raw_bars.columns]
    return raw_bars.where(has_bar_key()).select(*BAR_KEY, *value_cols, "row_id")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return keep_last(versions, BAR_KEY, "row_id")


def clean_daily_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep the latest version per stock and day, then drop bars without a positive close."""
    return (
        _get_latest_versions(_versions(raw_bars))
        .where(has_valid_close())
        .drop("row_id")
    )


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_daily_bars(read_table(spark, data_dir, "marketinfo"))


def read_partitioned_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned bars partitioned by stock, scaling the partition count with the input size."""
    raw_bars = read_table(spark, data_dir, "marketinfo")
    num_partitions = _estimate_partition_count(raw_bars)
    return clean_daily_bars(
        _repartition_by_stock(raw_bars, num_partitions)
        if num_partitions > 1
        else raw_bars
    )


def _estimate_partition_count(raw_bars: DataFrame) -> int:
    """Estimate the partition count, rounding counts above 1 up to a multiple of the core count."""
    num_partitions = math.ceil(raw_bars.count() / _DELIVERIES_PER_TASK)
    num_cores = raw_bars.sparkSession.sparkContext.defaultParallelism
    return (
        math.ceil(num_partitions / num_cores) * num_cores if num_partitions > 1 else 1
    )


def _repartition_by_stock(raw_bars: DataFrame, num_partitions: int) -> DataFrame:
    versions = _versions(raw_bars)
    versions = transform_by_group_size(
        versions, ["trade_code"], lambda df: df, _get_latest_versions
    )
    return versions.repartition(num_partitions, "trade_code")


def with_stock_return(bars: DataFrame) -> DataFrame:
    """Add ``stock_return`` relative to the stock's previous bar, regardless of any date gap."""
    previous_close = lag("close_price").over(stock_window())
    return bars.withColumn("stock_return", simple_return("close_price", previous_close))


@dataclass(frozen=True)
class Market:
    """Raw bars with the exchange's special treatment (ST) periods and trading calendar.

    Set ``reuse_closes`` to materialize ``closes`` for jobs that read it repeatedly.
    """

    deliveries: DataFrame
    st_periods: DataFrame
    trade_calendar: DataFrame
    reuse_closes: bool = False
    # The parent market, which provides the calendar and the latest bar date.
    whole: Market | None = None
    # The partition count set by ``spread_by_stock``.
    tasks: int = 1

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, reuse_closes: bool = False
    ) -> Market:
        table_names = ("marketinfo", "st_periods", "trade_calendar")
        return cls(
            *(read_table(spark, data_dir, name) for name in table_names), reuse_closes
        )

    @property
    def spark(self) -> SparkSession:
        return self.deliveries.sparkSession

    @cached_property
    def bars(self) -> DataFrame:
        return clean_daily_bars(self.deliveries)

    @cached_property
    def closes(self) -> DataFrame:
        closes = clean_daily_bars(
            self.deliveries.select(*BAR_KEY, "close_price", "row_id")
        )
        return materialize(closes) if self.reuse_closes else closes

    @cached_property
    def calendar(self) -> Calendar:
        if self.whole:
            return self.whole.calendar
        return Calendar(
            row.dt for row in collect_bounded(self.trade_calendar, MAX_DAYS, "days")
        )

    @cached_property
    def newest_day(self) -> date | None:
        """The date of the latest valid bar across all stocks.

        This is the latest raw date unless later versions invalidated all of its bars, so usually
        only that date needs to be deduplicated.
        """
        if self.whole:
            return self.whole.newest_day
        max_raw_date = get_max_date(
            self.deliveries.where(has_bar_key() & has_valid_close())
        )
        latest_closes = self.closes.where(col("dt") == date_literal(max_raw_date))
        return get_max_date(latest_closes) or get_max_date(self.closes)

    def closes_since(self, start_date: date, min_prior_bars: int) -> DataFrame:
        """Return closes from ``start_date`` onward, plus lookback history for the same stocks.

        Each stock gets at least ``min_prior_bars`` earlier closes where available. Older raw bars
        are deduplicated only for the few stocks with too little history in the default lookback.
        """
        is_recent = col("dt") >= date_literal(
            start_date - timedelta(days=DEFAULT_LOOKBACK_DAYS)
        )
        recent_closes = self.closes.where(is_recent)
        prior_count = count_if(col("dt") < date_literal(start_date)).alias("earlier")
        sparse_stocks = (
            recent_closes.groupBy("trade_code")
            .agg(prior_count)
            .where(col("earlier") < min_prior_bars)
        )
        older_closes = self.closes.where(~is_recent).join(
            prepare_join_lookup(sparse_stocks), "trade_code", "left_semi"
        )
        return recent_closes.unionByName(older_closes)

    def narrowed_to(self, df: DataFrame) -> Market:
        """Filter the market to the stocks in ``df`` and enable ``reuse_closes``."""
        codes = prepare_join_lookup(df.select("trade_code").distinct())
        raw_bars = self.deliveries.join(codes, "trade_code", "left_semi")
        return replace(self, deliveries=raw_bars, reuse_closes=True, whole=self)

    def spread_by_stock(self) -> Market:
        """Repartition the market by stock, scaling the partition count with the input size.

        Deduplication, windows and the ST period join then share one shuffle. Only skewed stocks
        are deduplicated before it. A market that fits in one partition is returned unchanged.
        """
        num_partitions = _estimate_partition_count(self.deliveries)
        if num_partitions == 1:
            return self
        raw_bars = _repartition_by_stock(self.deliveries, num_partitions)
        st_periods = self.st_periods.distinct().repartition(
            num_partitions, "trade_code"
        )
        return replace(
            self,
            deliveries=raw_bars,
            st_periods=st_periods,
            whole=self,
            tasks=num_partitions,
        )

    def until(self, end_date: date) -> Market:
        """Filter the market to bars on or before ``end_date``."""
        return replace(
            self, deliveries=self.deliveries.where(col("dt") <= date_literal(end_date))
        )


def get_max_date(df: DataFrame, date_col: Column | str = "dt") -> date | None:
    latest_row = df.select(date_col).toDF("day").dropna().orderBy(desc("day")).first()
    return latest_row.day if latest_row else None
