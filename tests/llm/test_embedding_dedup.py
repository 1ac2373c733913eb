import math

import numpy as np
import pytest

from factorloom.llm import embedding_dedup
from factorloom.llm.collisions import NUM_PROJECTIONS, CollisionRule, compute_sketches
from factorloom.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpora import find_connected_components, vectors, with_clashing_columns


def random_unit_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    points = rng.normal(size=(count, 32))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, points: np.ndarray, cosine: float
) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = random_unit_vectors(rng, len(points))
    orthogonal -= (orthogonal * points).sum(axis=1, keepdims=True) * points
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def collect_near_duplicates(spark, points: np.ndarray, **kwargs) -> list[tuple]:
    df = vectors(spark, enumerate(points.tolist()), "double")
    return sorted(find_near_duplicate_vectors(df, **kwargs).collect())


def test_candidates_are_pairs_meeting_collision_threshold():
    rng = np.random.default_rng(0)
    rule = CollisionRule.calibrated(0.95, 0.02)
    points = random_unit_vectors(rng, 1000)
    projections = rng.normal(size=(32, NUM_PROJECTIONS))
    left = compute_sketches(points, projections)
    right = compute_sketches(rotate_to_cosine(rng, points, 0.95), projections)
    left_idx, right_idx = map(np.concatenate, zip(*rule.candidates(left, right)))
    collisions = (abs(left[:, None].astype(np.int16) - right) <= rule.half_window).sum(
        axis=2
    )
    assert np.array_equal(
        [left_idx, right_idx], np.nonzero(collisions >= rule.min_count)
    )
    assert (left_idx == right_idx).sum() >= 980 and (left_idx != right_idx).sum() < 1000


@pytest.mark.parametrize("rows", [1, 63, 64, 65, 130])
def test_collision_windows_are_clamped_to_projection_range(rows):
    rng = np.random.default_rng(rows)
    rule = CollisionRule(half_window=11, min_count=20)
    boundary_values = np.array([-128, -117, -116, 115, 116, 127], np.int8)
    left, right = (
        rng.choice(boundary_values, (count, NUM_PROJECTIONS)) for count in (40, rows)
    )
    actual = [*map(np.concatenate, zip(*rule.candidates(left, right)))]
    collisions = (abs(left[:, None].astype(np.int16) - right) <= 11).sum(axis=2)
    assert 0 < len(actual[0]) < collisions.size
    assert np.array_equal(actual, np.nonzero(collisions >= 20))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    above = random_unit_vectors(rng, 500)
    below = random_unit_vectors(rng, 300)
    points = np.vstack(
        [
            above,
            rotate_to_cosine(rng, above, 0.950001),
            below,
            rotate_to_cosine(rng, below, 0.949999),
        ]
    )
    link_counts = [
        row.n_links
        for row in collect_near_duplicates(spark, points, recall=0.98, cell_rows=64)
    ]
    assert (
        sum(link_counts[:1000]) >= 970
        and max(link_counts) == 1
        and not any(link_counts[1000:])
    )


def test_dense_clusters_chains_and_exact_duplicates_match_brute_force(
    spark, monkeypatch
):
    tiles, original_tiles = [], embedding_dedup._tiles

    def record_tile_sizes(assignments, tile_side):
        tiled_df = original_tiles(assignments, tile_side)
        tiles.extend(tiled_df.groupBy("deal", "cell", "low", "high").count().collect())
        return tiled_df

    monkeypatch.setattr(embedding_dedup, "_tiles", record_tile_sizes)
    rng = np.random.default_rng(2)
    dense_center, sparse_center, duplicate, *chain = random_unit_vectors(rng, 4)[
        :, None
    ]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.96))
    clusters = [
        rotate_to_cosine(rng, dense_center.repeat(300, 0), 0.999),
        rotate_to_cosine(rng, dense_center.repeat(20, 0), 0.955),
    ]
    clusters += [
        rotate_to_cosine(rng, sparse_center.repeat(150, 0), 0.974),
        duplicate.repeat(100, 0),
        duplicate * 1e200,
    ]
    points = rng.permutation(
        np.vstack([*clusters, *chain, random_unit_vectors(rng, 200)])
    )

    normalized = points / abs(points).max(axis=1, keepdims=True)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.95
    roots = find_connected_components(range(len(points)), zip(*np.nonzero(adjacency)))
    expected = [
        (n, row.sum() - 1, roots[n], roots[n] == n) for n, row in enumerate(adjacency)
    ]
    assert (
        collect_near_duplicates(spark, points, recall=1 - 1e-6, cell_rows=25)
        == expected
    )
    assert any(tile.low != tile.high for tile in tiles) and any(
        tile.high >= 0 for tile in tiles
    )
    assert max(tile["count"] for tile in tiles) < 250
    assert not any(
        tile.low >= 0 and tile.low >> 32 == tile.high >> 32 for tile in tiles
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1],
        [math.inf, 1],
    ]
    valid = [
        (20, [1.0, 0]),
        (21, [3.0]),
        (22, [-1.0, 0]),
        (20, [1.0, 0]),
        (None, [1.0, 0]),
    ]
    df = with_clashing_columns(vectors(spark, [*enumerate(invalid), *valid]))
    assert sorted(find_near_duplicate_vectors(df).collect()) == [
        *((n, 0, n, True) for n in range(len(invalid))),
        *((20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)),
    ]


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    assert find_near_duplicate_vectors(vectors(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(vectors(spark, []), recall=1)
