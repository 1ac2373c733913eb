"""Compare each job's output with its reference SQL query, where one exists."""

import pytest

from factorloom.jobs import JOBS
from tests.compare import SQL_STATEMENTS, assert_same_table, run_sql
from tests.markets import write_tables

JOBS_WITH_SQL_REFERENCE = [name for name in JOBS if name in SQL_STATEMENTS]
# Reports built from the factor list have a fixed row count, regardless of the input data.
EMPTY_INPUT_ROW_COUNTS = {
    "factor_correlations": 7140,
    "factor_pruning": 120,
    "factor_search": 240,
}


def assert_job_matches_sql(spark, name: str, data_dir: str) -> int:
    result = JOBS[name](spark, data_dir).toArrow()
    assert_same_table(result, run_sql(SQL_STATEMENTS[name], data_dir))
    return result.num_rows


@pytest.mark.parametrize("name", JOBS_WITH_SQL_REFERENCE)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert assert_job_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", ["weekly_holdings"])
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_job_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", ["smoothed_trend_factors"])
def test_matches_sql_when_stocks_span_arrow_batches(spark, settings, awkward_dir, name):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path)
    if name in SQL_STATEMENTS:
        assert_job_matches_sql(spark, name, data_dir)
    else:
        assert len(JOBS[name](spark, data_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )
