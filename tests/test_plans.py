"""Tests for the physical plan properties that determine whether a job scales."""

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from factorloom.jobs import JOBS
from factorloom.plans.history.quality import with_rule_violations
from factorloom.plans.market.resample import with_price_path


@pytest.fixture
def plan_of(capsys, settings):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's plan."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def checkpoints(spark, monkeypatch) -> list:
    """Record checkpointed DataFrames, since their lineage is truncated in the final plan."""
    checkpointed_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_and_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_and_checkpoint)
    return checkpointed_dfs


@pytest.mark.parametrize("name", ["calendar_filled_prices"])
def test_shuffles_once_to_deduplicate_and_once_to_group_by_stock(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert plan.count("Exchange") == 2
    assert "partial_max_by" in plan


def test_ranking_applies_per_day_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert "row_number(), 200, Partial" in plan_of(
        JOBS["weekly_holdings"](spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "name", ["look_ahead_audit", "signal_validation", "trading_gaps"]
)
def test_plan_has_no_broadcast_cartesian_product_or_single_partition(
    spark, awkward_dir, plan_of, checkpoints, name
):
    result_df = JOBS[name](spark, awkward_dir)
    plan = "".join(map(plan_of, [*checkpoints, result_df]))
    assert not any(
        keyword in plan for keyword in ("Broadcast", "Cartesian", "SinglePartition")
    )


def test_validation_splits_skewed_stock_across_partitions(
    spark, settings, market, plan_of
):
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    columns = {name: lit(None).cast(dtype) for name, dtype in market.deliveries.dtypes}
    columns |= {"row_id": xxhash64("id"), "trade_code": expr("string(least(id, 999))")}
    skewed_df = spark.range(30_000, numPartitions=6).withColumns(columns)
    securities_df = spark.range(1000).selectExpr("string(id) AS trade_code")
    validated_df = with_rule_violations(skewed_df, securities_df, market.calendar)
    partition_ids = (
        validated_df.select("row_id", "rules", spark_partition_id().alias("task"))
        .toPandas()
        .task
    )
    assert len(partition_ids) == 30_000 and partition_ids.value_counts().max() < 10_000


def test_pricing_splits_widely_held_stock_across_partitions(spark, settings, market):
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    hot_key = market.closes.first().trade_code
    trade_code = when(col("id") >= 1000, hot_key).otherwise(col("id").cast("string"))
    holdings_df = spark.range(30_000, numPartitions=6).select(
        xxhash64("id"), trade_code.alias("trade_code")
    )
    priced_df = with_price_path(holdings_df, market.closes, market.calendar)
    diagnostic_columns = {
        "price_path": isnotnull("price_path"),
        "task": spark_partition_id(),
    }
    result = priced_df.withColumns(diagnostic_columns).toPandas()
    assert len(result) == 30_000 and result.price_path.sum() == 29_000
    assert result.task.value_counts().max() < 10_000
