from collections import Counter

import pytest

from factorloom.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import documents, with_clashing_columns


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    names = make_shard_names(37)
    table = build_lookup_table(names, 5003)
    assert set(Counter(table).values()) == {135, 136}
    assert build_lookup_table(names[::-1] + names[:3], 5003) == table


def test_removing_shard_remaps_few_other_slots():
    names = make_shard_names(20)
    before = build_lookup_table(names)
    after = build_lookup_table(names[:7] + names[8:])
    remapped = sum(old != new for old, new in zip(before, after) if old != names[7])
    assert remapped < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [(3, 1001), (0, 7), (8, 7), (3, 1_000_003)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(make_shard_names(shards), size)


def test_assigns_shards_from_lookup_table_without_shuffle(spark, capsys):
    names = make_shard_names(5)
    sharded_df = assign_shards(spark.range(5000).toDF("doc_id"), names, table_size=503)
    rows = sharded_df.collect()
    table = build_lookup_table(names, 503)
    assert all(row.shard == table[row.slot] for row in rows)
    assert all(
        900 < size < 1100 for size in Counter(row.shard for row in rows).values()
    )
    sharded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_edge_case_rows_are_all_sharded_and_written(spark, folder):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "b"),
        (None, None),
        (2, ""),
        (3, "long " * 100_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    sharded_df = assign_shards(docs, make_shard_names(50), table_size=503)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert len(set(collect_sorted_tuples(sharded_df, "doc_id", "shard"))) == 4
    write_shards(sharded_df, folder.path)
    columns = ("doc_id", "text", "shard")
    assert collect_sorted_tuples(
        spark.read.parquet(folder.path), *columns
    ) == collect_sorted_tuples(sharded_df, *columns)
    assert sharded_df.count() == len(rows)
    assert assign_shards(docs.limit(0), ["only"], table_size=2).isEmpty()
