"""Tests for limit-up detection and weekly stock selection on small, hand-verifiable cases."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from factorloom.functions.calendar import Calendar
from factorloom.operators.bounded import create_local_dataframe
from factorloom.plans import selection
from factorloom.plans.market.limits import with_limit_up
from tests.compare import SQL_STATEMENTS, run_sql, collect_sorted_tuples
from tests.markets import bar, calendar, cents, numbered, weekdays, write_tables

FRIDAY = date(2025, 2, 7)
MONDAY = date(2025, 2, 10)


def test_limit_prices_are_exact_to_the_cent(spark):
    cases = {
        "600001.SH": ("10.00", "11.00", True),
        "600002.SH": ("10.05", "11.05", False),
        "600003.SH": ("1.04", "1.14", True),
        "600004.SH": ("100.00", "109.95", False),
        "300001.SZ": ("10.00", "11.99", False),
        "688001.SH": ("10.00", "12.00", True),
    }
    rows = [
        (code, day, cents(close))
        for code, case in cases.items()
        for day, close in zip((FRIDAY, MONDAY), case)
    ]
    bars_df = create_local_dataframe(
        spark, rows, "trade_code string, dt date, close_price decimal(12,2)"
    )
    limit_up_rows = collect_sorted_tuples(
        with_limit_up(bars_df).where("limit_up"), "trade_code", "dt"
    )
    assert limit_up_rows == sorted(
        (code, MONDAY) for code, case in cases.items() if case[2]
    )


def test_monday_holiday_moves_rebalance_to_tuesday():
    tuesday = MONDAY + timedelta(days=1)
    days = [FRIDAY - timedelta(days=1), FRIDAY, tuesday, tuesday + timedelta(days=1)]
    assert Calendar(days).weekly_rebalances() == [(FRIDAY, tuesday)]


def test_signal_file_is_exported_before_execution_and_overwritten_on_rerun(
    spark, tmp_path, folder
):
    days = weekdays(date(2025, 1, 6), FRIDAY)
    rows = [
        bar(code, day, last_close if day == FRIDAY else 10)
        for code, last_close in {
            "000001.SZ": 10.5,
            "000002.SZ": 10.25,
            "000003.SZ": 11,
        }.items()
        for day in days
    ]
    data_dir = write_tables(
        tmp_path, marketinfo=numbered(rows), trade_calendar=calendar([*days, MONDAY])
    )
    header = "TRADE_CODE,weight,pred,signal_date,exec_date"
    csv_path = Path(folder.path, "latest_signal.csv")
    selection.latest_signal_export(spark, data_dir, folder.path)
    assert csv_path.read_text().splitlines() == [
        header,
        "000001.SZ,0.5,0.05,2025-02-07,2025-02-10",
        "000002.SZ,0.5,0.025,2025-02-07,2025-02-10",
    ]
    assert (
        selection.latest_signal_export(spark, data_dir, folder.path, top_n=1).count()
        == 1
    )
    assert csv_path.read_text().splitlines() == [
        header,
        "000001.SZ,1.0,0.05,2025-02-07,2025-02-10",
    ]
    assert folder.names() == [csv_path.name]


def test_latest_signal_lookback_spans_long_trading_halt(spark, tmp_path):
    pre_halt_days = weekdays(date(2024, 1, 1), date(2024, 1, 26))
    rows = [
        *(bar("000001.SZ", day, 10) for day in pre_halt_days),
        bar("000001.SZ", FRIDAY, 10.5),
    ]
    data_dir = write_tables(
        tmp_path, marketinfo=numbered(rows), trade_calendar=calendar([FRIDAY, MONDAY])
    )
    assert collect_sorted_tuples(
        selection.latest_signal_export(spark, data_dir), "pred"
    ) == [(0.05,)]


def test_buffered_holdings_match_reference_implementation(spark, either_dir):
    candidates = run_sql(SQL_STATEMENTS["signal_candidates"], either_dir).to_pandas()
    flags = run_sql(SQL_STATEMENTS["limit_up_flags"], either_dir).to_pandas()
    buyable_keys = set(flags[~flags.limit_up].set_index(["dt", "trade_code"]).index)
    expected, held_since = [], {}
    for day, group in candidates[candidates.exec_date <= flags.dt.max()].groupby(
        "exec_date"
    ):
        ranks = group.set_index("trade_code").pick_rank.sort_values()
        held_since = {
            code: entry_date for code, entry_date in held_since.items() if code in ranks
        }
        for code in ranks.index:
            if len(held_since) < 20 and (day, code) in buyable_keys:
                held_since.setdefault(code, day)
        expected += [
            (day, code, ranks[code], 1 / len(held_since), held_since[code])
            for code in held_since
        ]
    assert sorted(
        collect_sorted_tuples(selection.buffered_holdings(spark, either_dir))
    ) == sorted(expected)


def test_week_without_candidates_resets_buffered_holdings(spark, tmp_path):
    days = weekdays(date(2025, 1, 6), date(2025, 3, 3))
    rows = [bar("000001.SZ", day, 10) for day in days if day != date(2025, 2, 14)]
    data_dir = write_tables(
        tmp_path, marketinfo=numbered(rows), trade_calendar=calendar(days)
    )
    held_since = dict(
        collect_sorted_tuples(
            selection.buffered_holdings(spark, data_dir), "exec_date", "held_since"
        )
    )
    reentry_date = date(2025, 2, 24)
    assert held_since == {
        MONDAY: MONDAY,
        reentry_date: reentry_date,
        date(2025, 3, 3): reentry_date,
    }
