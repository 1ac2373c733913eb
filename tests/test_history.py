"""Tests for history loads and refreshes: edge cases and state after an interrupted or failed run."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from factorloom.plans import history
from factorloom.sources.history_store import read_history_file
from factorloom.sources.tables import read_table
from factorloom.sources.versions import VersionStore
from tests.compare import (
    SQL_STATEMENTS,
    assert_same_table,
    run_sql,
    collect_sorted_tuples,
)
from tests.markets import numbered, write_tables

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


def tables(tmp_path, history_rows, source_rows, stock_codes=("A", "B")) -> str:
    return write_tables(
        tmp_path / "tables",
        price_history=numbered(history_rows, "line_no"),
        marketinfo=numbered(source_rows),
        stock_pool=[{"trade_code": code} for code in stock_codes],
    )


def closes(df) -> list[tuple]:
    return collect_sorted_tuples(df, "trade_code", "dt", "close_price")


def fail_on_fetch(start):
    raise AssertionError("nothing should be fetched")


@pytest.mark.parametrize(("note", "is_split"), [('"a, b"', True), ('"a\nb"', False)])
def test_large_history_file_preserves_row_order_across_splits(
    spark, settings, tmp_path, note, is_split
):
    settings("spark.sql.files.maxPartitionBytes", 1000)
    file = tmp_path / "history.csv"
    lines = [
        "TRADE_CODE,DT,VOLUME,NOTE",
        *(f"A,2025-01-06,{n},{note}" for n in range(200)),
    ]
    file.write_text("\n".join(lines))
    bars = read_history_file(spark, str(file))
    rows = bars.selectExpr("*", "spark_partition_id() AS task").collect()
    assert [row.volume for row in sorted(rows)] == list(range(200))
    assert (len({row.task for row in rows}) > 1) == is_split


def test_upsert_is_idempotent(spark, awkward_dir, folder):
    history.history_upsert(spark, awkward_dir, folder.path)
    rerun_df = history.history_upsert(spark, awkward_dir, folder.path)
    assert collect_sorted_tuples(rerun_df.select("merge_action").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]


def test_clean_and_quarantined_rows_reconcile_with_input(
    spark, awkward_dir, market, folder
):
    invalid_ids_df = (
        history.bar_validation(spark, awkward_dir, folder.path)
        .select("row_id")
        .distinct()
    )
    written_df = spark.read.parquet(VersionStore(folder).latest().folder.path)
    assert collect_sorted_tuples(written_df, "row_id") == collect_sorted_tuples(
        market.deliveries, "row_id"
    )
    assert collect_sorted_tuples(
        written_df.where("verdict = 'quarantined'"), "row_id"
    ) == collect_sorted_tuples(invalid_ids_df)


def test_feed_profile_approximates_exact_counts(spark, either_dir):
    estimated = (
        history.approx_feed_profile(spark, either_dir).toArrow().sort_by("month_start")
    )
    exact = run_sql(SQL_STATEMENTS["exact_feed_profile"], either_dir).sort_by(
        "month_start"
    )
    assert_same_table(estimated.select([0, 1]), exact.select([0, 1]))
    for name in exact.column_names[2:]:
        assert estimated[name].to_pylist() == pytest.approx(
            exact[name].to_pylist(), rel=0.03
        )
