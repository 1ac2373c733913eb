"""Trading-day arithmetic using constant-time lookups to avoid joins and shuffles."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    date_sub,
    datediff,
    get,
    greatest,
    lit,
    when,
)

from factorloom.functions.numeric import as_column
from factorloom.functions.vectors import array_literal

# Dates per bitmap block: one per bit of a 64-bit integer, excluding the sign bit.
_BLOCK_DAYS = 63


class Rebalance(NamedTuple):
    """Stocks are selected at the ``signal_date`` close and traded at the ``exec_date`` close."""

    signal_date: date
    exec_date: date


def date_literal(day: date | None) -> Column:
    return lit(day and day.isoformat()).cast("date")


class Calendar:
    """A sorted set of trading days, indexed from 1."""

    def __init__(self, days: Iterable[date]):
        self.days = sorted(set(days))

    def weekly_rebalances(self) -> list[Rebalance]:
        """Pair the first trading day of each Monday-based week with the previous trading day."""
        return [
            Rebalance(previous_day, day)
            for previous_day, day in pairwise(self.days)
            if previous_day < day - timedelta(days=day.weekday())
        ]

    def count_through(self, day: Column | str) -> Column:
        """Count trading days on or before ``day``. For a trading day, this is its 1-based index."""
        first, last = (
            (self.days[0], self.days[-1]) if self.days else (date.max, date.max)
        )
        offset = datediff(day, date_literal(first))
        block_index = (offset / _BLOCK_DAYS).cast("int")
        prefix_count, bitmap = (get(lookup, block_index) for lookup in self._blocks)
        bits_through_day = call_function(
            "shiftleft", bitmap, _BLOCK_DAYS - offset % _BLOCK_DAYS
        )
        return (
            when(offset < 0, 0)
            .when(offset >= (last - first).days, len(self.days))
            .otherwise(prefix_count + bit_count(bits_through_day))
        )

    def count_before(self, day: Column | str) -> Column:
        return self.count_through(date_sub(day, 1))

    def numbered(self, day_index: Column | str) -> Column:
        """Return the trading day at a 1-based index, or null if the index is out of range."""
        return get(self._days, as_column(day_index) - 1)

    def day_after(self, day: Column | str, offset: int = 1) -> Column:
        """Return the date ``offset`` trading days after ``day``, or null if out of range."""
        return self.numbered(self.count_through(day) + offset)

    def contains(self, day: Column | str) -> Column:
        """Return whether ``day`` is in the calendar, or null if ``day`` is null."""
        return self.count_through(day) > self.count_before(day)

    def between(self, start_date: Column | str, end_date: Column | str) -> Column:
        """Return an array of trading days in an inclusive range, open-ended if the end is null."""
        start_index = self.count_before(start_date)
        end_index = coalesce(self.count_through(end_date), lit(len(self.days)))
        return F.slice(
            self._days, start_index + 1, greatest(end_index - start_index, lit(0))
        )

    @cached_property
    def _days(self) -> Column:
        return array_literal(self.days, "date")

    @cached_property
    def _blocks(self) -> tuple[Column, Column]:
        """Lookup arrays of each block's preceding trading-day count and trading-day bitmap."""
        offsets = [(day - self.days[0]).days for day in self.days]
        bitmaps = [0] * (max(offsets, default=0) // _BLOCK_DAYS + 1)
        for offset in offsets:
            bitmaps[offset // _BLOCK_DAYS] |= 1 << offset % _BLOCK_DAYS
        prefix_counts = accumulate(
            (bitmap.bit_count() for bitmap in bitmaps), initial=0
        )
        return array_literal(prefix_counts, "int"), array_literal(bitmaps, "bigint")
