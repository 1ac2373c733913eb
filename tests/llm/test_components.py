"""Tests for the hot key and connected components helpers."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least, lit, spark_partition_id

from factorloom.llm.components import LINK_SCHEMA, connected_components
from factorloom.llm.hot_keys import skew_aware_join, salt_groups
from factorloom.operators.bounded import create_local_dataframe
from factorloom.operators.reuse import materialize
from factorloom.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.llm.corpora import find_connected_components


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_connected_components_of_shuffled_chain_star_and_self_loops(
    spark, settings, links_per_task
):
    settings(MAX_GROUP_ROWS_SETTING, links_per_task)
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (70, 70),
        (5, 5),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges + edges[:9], LINK_SCHEMA)
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual.collect()) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(60_000, numPartitions=6).withColumn(
        "key", expr("if(id % 2 = 0, -1, id)")
    )
    joined = skew_aware_join(df, materialize(df.groupBy("key").count()), "key", "count")
    partition_stats = (
        joined.groupBy(spark_partition_id()).agg(count("*"), F.sum("count")).collect()
    )
    _, sizes, counts = zip(*partition_stats)
    assert sum(sizes) == 60_000 and max(sizes) < 12_000
    assert sum(counts) == 30_000**2 + 30_000


def test_only_large_groups_are_salted(spark):
    df = spark.range(3000).withColumn("key", least("id", lit(1000)))
    sizes = salt_groups(df, ["key"], "id", 200).groupBy("key", "part").count()
    assert sizes.agg(count("*"), F.max("count") < 260).first() == (1010, True)
