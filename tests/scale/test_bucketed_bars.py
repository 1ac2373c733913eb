"""Tests that a large market is stored once as bucketed files, with no full shuffle on disk."""

from pathlib import Path

import pytest

from factorloom.operators.buckets import bucketed
from factorloom.plans import models, research
from factorloom.plans.models.dataset import model_panel
from factorloom.plans.models.sql import TRAINING_SET_SQL
from tests.compare import assert_same_table, run_sql


@pytest.fixture
def shared(monkeypatch, tmp_path) -> Path:
    """Redirect bucket files to an empty directory. Checkpoints stay in the session's directory."""
    monkeypatch.setattr(
        "factorloom.operators.buckets.shared_folder", lambda spark: str(tmp_path)
    )
    return tmp_path


def test_factor_search_returns_same_report_with_bucketed_bars(
    spark, awkward_dir, request
):
    def run_search():
        return research.factor_search(
            spark, awkward_dir, terms=["ret", "volume"], lengths=[20]
        )

    expected = run_search().toArrow()
    request.getfixturevalue("small_tasks")
    stored = request.getfixturevalue("stored")
    assert_same_table(run_search().toArrow(), expected)
    assert not any("close_price" in df.columns for df in stored)


def test_panel_over_bucketed_bars_requires_no_shuffle(
    spark, market, small_tasks, stored, shared
):
    with model_panel(market) as panel:
        assert list(shared.glob("*/*.parquet"))
        assert (
            "Exchange" not in panel.rows._jdf.queryExecution().executedPlan().toString()
        )
    assert not list(shared.iterdir())
    assert not spark.catalog.listTables(pattern="buckets_*")


def test_training_set_is_readable_after_job_returns(
    spark, awkward_dir, small_tasks, stored
):
    training_df = models.training_set(spark, awkward_dir)
    assert_same_table(training_df.toArrow(), run_sql(TRAINING_SET_SQL, awkward_dir))


def test_batched_writes_preserve_null_keys_and_duplicates(spark, shared):
    df = spark.range(2000).selectExpr("nullif(id % 400, 0) AS key", "id % 3 AS step")
    with bucketed(df.repartition(24, "key"), "key", "step", 24) as bucketed_df:
        assert bucketed_df.count() == 2000 and df.exceptAll(bucketed_df).isEmpty()
        files = [path.name for path in shared.glob("*/*.parquet")]
    # Each file name contains its task id, write job id and bucket id.
    write_ids = {name.split("-")[2] for name in files}
    assert (len(files), len(write_ids)) == (24, 4)


def test_buckets_are_cleaned_up_on_failure(spark, shared):
    df = spark.range(10).selectExpr("id AS key", "id AS step")
    with pytest.raises(ZeroDivisionError), bucketed(df, "key", "step", 3):
        raise ZeroDivisionError
    assert not list(shared.iterdir())
    assert not spark.catalog.listTables(pattern="buckets_*")
