"""Large market data is shuffled once, into partitions of bounded size."""

from dataclasses import replace

from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from factorloom.operators.skew import MAX_GROUP_ROWS_SETTING
from factorloom.plans.models.dataset import build_labelled_source
from tests.compare import assert_same_table
from tests.scale.plans import get_shuffle_row_counts


def test_single_shuffle_produces_same_labelled_bars(market, settings, small_tasks):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 11)
    bars = build_labelled_source(market.spread_by_stock()).bars
    assert sum(get_shuffle_row_counts(bars)) < market.deliveries.count()
    assert_same_table(bars.toArrow(), build_labelled_source(market).bars.toArrow())


def test_skewed_stock_is_deduplicated_before_repartitioning(
    market, settings, small_tasks
):
    settings(MAX_GROUP_ROWS_SETTING, 5000)
    is_hot_key = col("trade_code") == "600001.SH"
    copy_index = explode(sequence(lit(1), when(is_hot_key, 50).otherwise(1)))
    duplicated_df = market.deliveries.withColumn("copy", copy_index)
    skewed = replace(
        market,
        deliveries=duplicated_df.withColumn("row_id", expr("row_id * 50 + copy")),
    )
    repartitioned = skewed.spread_by_stock()
    assert (
        repartitioned.deliveries.where(is_hot_key).count()
        < 5000
        < skewed.deliveries.where(is_hot_key).count()
    )
    assert_same_table(repartitioned.bars.toArrow(), market.bars.toArrow())
