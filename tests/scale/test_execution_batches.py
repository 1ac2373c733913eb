"""Tests for materialization and shuffles in a micro-batch of the execution check."""

from datetime import date

from factorloom.sources.tables import read_table
from factorloom.streaming.execution import ExecutionCheck
from tests.compare import collect_sorted_tuples
from tests.markets import bar, numbered, write_tables


def test_statuses_are_written_and_shuffled_once(
    spark, tmp_path, folder, stored, shuffled
):
    code, day = "600001.SH", date(2025, 1, 7)
    signal = {"trade_code": code, "exec_date": day, "weight": 0.1}
    tables = {
        "signal_archive": numbered(
            [{**signal, "strategy_id": n} for n in range(100)], "line_id"
        ),
        "marketinfo": numbered([bar(code, date(2025, 1, 6), 10), bar(code, day, 11)]),
    }
    job = ExecutionCheck(folder)
    data_dir = write_tables(tmp_path, **tables)
    job.apply(job.prepare(*(read_table(spark, data_dir, name) for name in tables)), 0)
    assert collect_sorted_tuples(job.statuses(), "status") == [("limit_up",)] * 100
    assert not any("status" in df.columns for df in stored)
    # One shuffle joins positions to bars; the other repartitions the statuses for writing.
    assert shuffled.count(100) == 2
