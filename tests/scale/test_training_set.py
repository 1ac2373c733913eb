"""Tests for building the training set from a panel that is too large to cache."""

from factorloom.plans import models
from tests.compare import SQL_STATEMENTS, assert_same_table, run_sql
from tests.scale.plans import holds_factors


def test_training_set_does_not_persist_factors(spark, awkward_dir, stored):
    result = models.training_set(spark, awkward_dir).toArrow()
    assert_same_table(result, run_sql(SQL_STATEMENTS["training_set"], awkward_dir))
    assert not any(map(holds_factors, stored))
