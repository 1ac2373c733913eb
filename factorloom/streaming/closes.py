"""Close price state shared by the streaming jobs that need a stock's historical bars."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, date_sub, datediff, lit

from factorloom.operators.bounded import MAX_BROADCAST_ROWS
from factorloom.operators.reuse import materialize
from factorloom.plans.market.bars import (
    DEFAULT_LOOKBACK_DAYS,
    has_bar_key,
    has_valid_close,
)
from factorloom.sources.files import Folder
from factorloom.sources.period_tables import KeyedTable
from factorloom.sources.tables import BAR_KEY

CLOSE_VERSION_COLUMNS = [*BAR_KEY, "row_id", "close_price"]

_SCHEMA = "dt date, trade_code string, row_id bigint, close_price decimal(12,2)"
# Up to this many stocks are pushed down as an IN filter, so the scan skips other stocks' pages.
_MAX_LISTED_STOCKS = 50


class ChangedStocks:
    """The distinct stocks in a DataFrame, each with its earliest date as ``since``."""

    def __init__(self, df: DataFrame, day: str):
        self.stocks = materialize(
            df.groupBy("trade_code").agg(F.min(day).alias("since"))
        )
        self.count, first_day = self.stocks.agg(count("*"), F.min("since")).first()
        self._first_day = first_day or date.max
        self._listed = lit(True)
        if self.count <= _MAX_LISTED_STOCKS:
            self._listed = col("trade_code").isin(
                [row[0] for row in self.stocks.collect()]
            )

    def rows_in(
        self, table: KeyedTable, day: str | None, lookback_days: int = 0
    ) -> DataFrame:
        """Return each changed stock's rows from ``lookback_days`` before its ``since`` onward."""
        if day is None:
            return self.rows_where(table, lit(True))
        is_recent = col(day) >= date_sub("since", lookback_days)
        return self.rows_where(table, is_recent, self._months(table, lookback_days))

    def rows_before(self, table: KeyedTable, day: str, lookback_days: int) -> DataFrame:
        """Return each changed stock's rows in the ``lookback_days`` days before its ``since``."""
        in_lookback = datediff("since", day).between(1, lookback_days)
        return self.rows_where(table, in_lookback, self._months(table, lookback_days))

    def rows_where(
        self, table: KeyedTable, condition: Column, months: set[date] | None = None
    ) -> DataFrame:
        """Return the changed stocks' rows that match a ``condition`` on their key and ``since``."""
        stocks = self.stocks.toDF("changed_code", "since")
        if self.count <= MAX_BROADCAST_ROWS:
            stocks = broadcast(stocks)
        join_condition = (col("trade_code") == col("changed_code")) & condition
        return table.read(
            months,
            lambda df: df.where(self._listed).join(stocks, join_condition, "left_semi"),
        )

    def _months(self, table: KeyedTable, lookback_days: int) -> set[date]:
        first_month = (self._first_day - timedelta(days=lookback_days)).replace(day=1)
        return {month for month in table.periods() if month >= first_month}


class LatestCloseStore:
    """Stores the latest version of each close. Invalid ones are kept to supersede older versions."""

    def __init__(self, folder: Folder):
        self._table = KeyedTable(
            folder, _SCHEMA, ["trade_code", "dt"], order="row_id", day="dt"
        )

    def absorb(self, batch_df: DataFrame) -> ChangedStocks:
        """Upsert the batch's rows that have a bar key and return the affected stocks."""
        keyed_df = batch_df.where(has_bar_key())
        self._table.upsert(keyed_df)
        return ChangedStocks(keyed_df, "dt")

    def bars_since(self, changed: ChangedStocks, earlier_bars: int) -> DataFrame:
        """Return each stock's valid closes from ``since``, plus at least ``earlier_bars`` prior ones.

        Older history is read only for the few stocks without enough bars in the lookback window.
        """
        recent = changed.rows_in(self._table, "dt", DEFAULT_LOOKBACK_DAYS).where(
            has_valid_close()
        )
        lookback = changed.rows_before(self._table, "dt", DEFAULT_LOOKBACK_DAYS)
        bar_counts = lookback.where(has_valid_close()).groupBy("trade_code").count()
        covered = bar_counts.where(col("count") >= earlier_bars)
        uncovered = ChangedStocks(
            changed.stocks.join(covered, "trade_code", "left_anti"), "since"
        )
        older = uncovered.rows_where(
            self._table, col("dt") < date_sub("since", DEFAULT_LOOKBACK_DAYS)
        )
        closes = recent.unionByName(older.where(has_valid_close())).drop("row_id")
        return closes.join(changed.stocks, "trade_code")
