import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from factorloom.llm import simhash
from factorloom.llm.bk_tree import BKTree
from factorloom.operators.bounded import create_local_dataframe
from factorloom.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    generate_text,
    find_connected_components,
    with_clashing_columns,
)


def fingerprint(text: str | None, shingle_length: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_length + 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_length]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def random_walk_fingerprints(count: int) -> np.ndarray:
    """Generate random walks that flip up to five bits per step, producing chains and near misses."""
    rng, values = random.Random(1), []
    while len(values) < count:
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 5, 60])):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            values.append(value)
    return np.array(rng.sample(values, count), np.uint64)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randint(200, 400), rng.choice(["ka", "br"]))
        for _ in range(25)
    ]
    texts += [text + " more" * n for text in texts[:8] for n in range(3)]
    texts += [
        None,
        "",
        " \r\n",
        "One",
        "oNE\x0b",
        "a b",
        "a\tb c",
        "a b c d",
        "É x",
        "é X",
    ]
    return list(enumerate([*texts, "a b c", "w " * 5, generate_text(rng, 20_000)]))


def test_bk_tree_finds_all_matches_and_prunes_most_nodes():
    values = np.unique(random_walk_fingerprints(4000)).view(np.int64)
    tree = BKTree.build(np.arange(len(values)), values)
    query, node, distance = map(np.concatenate, zip(*tree.visit(values[::7], 3)))
    hamming_distances = np.bitwise_count((values[::7, None] ^ values).view(np.uint64))
    matches = zip(query[distance <= 3], tree.ids[node[distance <= 3]])
    assert sorted(matches) == sorted(zip(*np.nonzero(hamming_distances <= 3)))
    assert len(query) < hamming_distances.size / 5


def test_near_duplicate_groups_match_brute_force(spark, rows):
    docs = with_clashing_columns(documents(spark, [*rows, rows[0], (None, "no id")]))
    actual = simhash.find_near_duplicate_groups(docs).collect()
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    assert len(actual) == len(rows)
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == brute_force_components(
        fingerprints
    )
    assert len(set(brute_force_components(fingerprints).values())) < len(
        set(fingerprints.values())
    )


@pytest.mark.parametrize("length", [1, 5])
def test_fingerprints_with_custom_shingle_length(spark, rows, length):
    actual = simhash.fingerprints(documents(spark, rows[45:-1]), length).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == {
        doc_id: fingerprint(text, length) for doc_id, text in rows[45:-1]
    }


@pytest.mark.parametrize(
    ("distance", "broadcast_bytes"), [(3, 0), (4, 1 << 20), (0, 1 << 20)]
)
def test_oversized_shards_preserve_connected_components(
    spark, settings, monkeypatch, distance, broadcast_bytes
):
    settings(MAX_GROUP_ROWS_SETTING, 10_000)
    monkeypatch.setattr(simhash, "_MAX_TREE_NODES", 60)
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", broadcast_bytes)
    values = random_walk_fingerprints(700)
    signed_rows = enumerate(values.view(np.int64).tolist())
    fingerprints_df = create_local_dataframe(
        spark, signed_rows, "doc_id bigint, fingerprint bigint"
    )
    components_df = simhash.with_components(fingerprints_df, distance).select(
        "doc_id", "component_id"
    )
    assert dict(components_df.collect()) == brute_force_components(
        dict(enumerate(values.tolist())), distance
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    edge_cases = [(None, "no id"), (None, "no id"), (1, "another text under a used id")]
    docs = with_clashing_columns(documents(spark, [*rows, rows[0], *edge_cases]))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    representative_ids = set(
        brute_force_components(
            {doc_id: fingerprint(text) for doc_id, text in rows}
        ).values()
    )
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sorted(
        [*(rows[n] for n in representative_ids), *edge_cases], key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
