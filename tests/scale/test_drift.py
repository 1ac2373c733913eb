"""Tests for factor drift on a panel that is too large to cache."""

import numpy as np
from pyspark.sql.functions import ceil

from factorloom.operators.vector_histograms import select_elements_at_ranks
from factorloom.plans import research
from tests.compare import SQL_STATEMENTS, assert_same_table, run_sql
from tests.scale.plans import holds_factors


def test_factor_drift_does_not_materialize_factors(spark, awkward_dir, stored):
    result = research.factor_drift(spark, awkward_dir).toArrow()
    assert_same_table(result, run_sql(SQL_STATEMENTS["factor_drift"], awkward_dir))
    assert not any(map(holds_factors, stored))


def test_order_statistics_are_exact_with_ties_and_extreme_values(spark):
    vector_expr = (
        "array(double(id % 3 - 1), 1e12 - id, 1 + id / 1e9, -sqrt(id), NULL) AS vector"
    )
    df = spark.range(9000, numPartitions=3).selectExpr(vector_expr)
    actual = select_elements_at_ranks(df, 5, lambda n: [ceil(n / 2), n])
    sorted_values = np.sort(
        np.array([row.vector[:4] for row in df.collect()]).round(10), axis=0
    )
    assert actual == dict(enumerate(sorted_values[[4499, 8999]].T.tolist()))
