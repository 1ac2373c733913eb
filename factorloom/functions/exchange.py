"""Exchange rules for listing boards and daily price limits."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

# Stock code LIKE patterns and daily price limits for each board.
MAIN_BOARD_CODES = ("60%.SH", "00%.SZ")
GROWTH_BOARD_CODES = ("30%.SZ", "68%.SH")
STANDARD_LIMIT = Decimal("0.1")
GROWTH_BOARD_LIMIT = Decimal("0.2")


def is_main_board(code_col: str = "trade_code") -> Column:
    return _like_any(code_col, MAIN_BOARD_CODES)


def upper_limit_price(prev_close_col: str, code_col: str = "trade_code") -> Column:
    """Return the limit-up price, the highest price allowed for the day."""
    return _limit_price(prev_close_col, code_col, direction=1)


def lower_limit_price(prev_close_col: str, code_col: str = "trade_code") -> Column:
    return _limit_price(prev_close_col, code_col, direction=-1)


def _limit_price(prev_close_col: str, code_col: str, direction: int) -> Column:
    """Compute the limit price with decimals, because doubles can round half cents incorrectly."""
    growth, standard = (
        lit(1 + direction * pct) for pct in (GROWTH_BOARD_LIMIT, STANDARD_LIMIT)
    )
    multiplier = when(_like_any(code_col, GROWTH_BOARD_CODES), growth).otherwise(
        standard
    )
    return F.round(col(prev_close_col) * multiplier, 2).cast("decimal(13,2)")


def _like_any(code_col: str, patterns: Sequence[str]) -> Column:
    return reduce(or_, (col(code_col).like(pattern) for pattern in patterns))
