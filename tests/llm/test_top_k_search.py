import math
from itertools import combinations

import numpy as np
import pytest

from factorloom.llm import cover_tree, queries, top_k_search
from factorloom.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from factorloom.llm.sql import BEST_MATCHES_SQL
from factorloom.llm.top_k_search import quantize, find_top_inner_products
from tests.compare import assert_same_table
from tests.llm.corpora import run_corpus_sql, vectors, with_clashing_columns


def clustered(count: int, width: int = 16) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.integers(-300, 300, (12, width))
    return centres[rng.integers(0, 12, count)] + rng.integers(-6, 7, (count, width))


def brute_force_top_k(points: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    result = []
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(points[query_id], p))
            for n, p in points.items()
        }
        top_ids = sorted(set(points) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        result += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return sorted(result)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(1500), np.random.default_rng(0).integers(0, 999, (1500, 2))
    )
    points = tree.points * 1.0
    for node, (start, stop) in enumerate(zip(tree.starts, tree.stops)):
        assert (
            np.linalg.norm(points[start:stop] - points[start], axis=1).max()
            == tree.radii[node]
        )
        children = np.arange(tree.first_child[node], tree.first_child[node + 1])
        if len(children):
            assert [start, *tree.stops[children]] == [*tree.starts[children], stop]
            sibling_distances = (
                math.dist(*pair)
                for pair in combinations(points[tree.starts[children]], 2)
            )
            assert min(sibling_distances) > tree.radii[children].max()


@pytest.mark.parametrize(
    ("points", "most_products"),
    [
        (clustered(4000), 0.2),
        (np.random.default_rng(1).integers(-999, 999, (4000, 3)), 0.3),
        (np.random.default_rng(2).integers(-1, 2, (2000, 4)), 1),
        (np.random.default_rng(3).integers(-99, 99, (1000, 64)), 1),
    ],
    ids=["clustered", "three dimensions", "ties and copies", "spread out"],
)
def test_dual_tree_search_is_exact_and_prunes_when_possible(points, most_products):
    reference_tree = CoverTree.build(np.arange(len(points)), points)
    query_tree = CoverTree.build(np.arange(600), points[:600], of_queries=True)
    search = DualTreeSearch(query_tree, reference_tree, 5, np.full(600, NO_SCORE))
    scores = points[query_tree.ids] @ points.T
    assert np.array_equal(search.ids, np.argsort(-scores, kind="stable")[:, :5])
    assert search.products <= most_products * scores.size


def test_prunes_block_pairs_and_splits_skewed_block(spark, monkeypatch):
    pairs_by_call = []
    original_search = top_k_search._search

    def spy_search(pairs, k):
        pairs_by_call.append(
            pairs.select("query_pivot", "query_part", "pivot", "part").collect()
        )
        return original_search(pairs, k)

    monkeypatch.setattr(top_k_search, "_search", spy_search)
    points = clustered(900)
    points[::3] = points[0]
    vectors_df = vectors(spark, enumerate(points.tolist()), "bigint")
    actual = find_top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 4, block_rows=60
    ).collect()
    assert sorted(actual) == brute_force_top_k(
        dict(enumerate(points.tolist())), range(0, 900, 10), 4
    )
    pairs = [pair for call_pairs in pairs_by_call for pair in call_pairs]
    assert max(pair.part for pair in pairs) >= 4
    assert (
        len(pairs)
        < len({pair[:2] for pair in pairs}) * len({pair[2:] for pair in pairs}) / 2
    )


def test_handles_edge_case_and_invalid_vectors(spark):
    valid = {
        1: [0.5, -0.001],
        2: [0.0, 0.0],
        3: [],
        4: [1.0],
        5: [0.5, -0.001],
        6: [-1.0, 2, 3],
    }
    valid |= {7: [2.0**22 + 0.5, 1 / 256], 8: [2.0**22 + 1.5, 1 / 256]}
    invalid = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan]),
        (13, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [*valid.items(), *invalid, (4, [1.0]), (4, [9.0])]
    vectors_df = with_clashing_columns(
        quantize(with_clashing_columns(vectors(spark, rows)), 256)
    )
    points = {n: [math.floor(256 * x) for x in vector] for n, vector in valid.items()}
    assert sorted(
        find_top_inner_products(vectors_df, vectors_df, 9).collect()
    ) == brute_force_top_k(points, points, 9)


def test_empty_input_on_either_side_returns_no_matches(spark):
    non_empty_df = vectors(spark, [(1, [1])], "int")
    empty_df = vectors(spark, [], "int")
    assert find_top_inner_products(non_empty_df, empty_df, 5).collect() == []
    assert find_top_inner_products(empty_df, non_empty_df, 5).collect() == []


def test_best_matches_agrees_with_reference_sql(spark, sample_dir):
    actual = queries.best_matches(spark, sample_dir).toArrow()
    assert_same_table(actual, run_corpus_sql(BEST_MATCHES_SQL, sample_dir))


@pytest.mark.parametrize("products_per_walk", [0, math.inf], ids=["alone", "together"])
@pytest.mark.parametrize(
    "max_products", [50, 1 << 20], ids=["small steps", "large steps"]
)
def test_matches_are_independent_of_query_node_batching(
    monkeypatch, products_per_walk, max_products
):
    monkeypatch.setattr(cover_tree, "_PRODUCTS_PER_WALK", products_per_walk)
    monkeypatch.setattr(cover_tree, "_MAX_PRODUCTS", max_products)
    points = clustered(900, width=4)
    points[::7], points[1] = points[0], 0
    reference_tree = CoverTree.build(np.arange(900), points)
    query_tree = CoverTree.build(np.arange(120), points[:120], of_queries=True)
    scores = points[query_tree.ids] @ points.T
    for lower_bounds in (np.full(120, NO_SCORE), np.sort(scores)[:, -5]):
        search = DualTreeSearch(query_tree, reference_tree, 5, lower_bounds)
        assert np.array_equal(search.ids, np.argsort(-scores, kind="stable")[:, :5])
