"""Exact top-k search by integer inner product, with cover trees over both queries and data.

Both sides are partitioned by nearest pivot, and each partition is split into blocks that fit in one
task. Each block is indexed as a cover tree. A query block first searches one data block with the
same pivot, which gives each query a score lower bound (``floors``). Spark then prunes block pairs
whose bounding balls cannot reach the smallest lower bound, and tasks prune node pairs within the
remaining blocks in the same way.

Pruning is most effective on clustered vectors. For uniformly distributed, high-dimensional vectors
nothing can be pruned, and the cost is that of blocked matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lit,
    sequence,
    transform,
)

from factorloom.functions.vectors import dot
from factorloom.llm import embeddings
from factorloom.llm.batches import pack_arrays, to_padded_matrix, unpack_arrays
from factorloom.llm.corpus import stored
from factorloom.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    directions,
    score_upper_bound,
)
from factorloom.llm.hot_keys import get_shuffle_partitions, salt_groups
from factorloom.operators.ranking import top_k

BLOCK_ROWS = 4096
# Maximum number of vectors sampled as pivots. Pivots affect performance, not results.
MAX_PIVOTS = 4096
_BLOCK_KEYS = ["pivot", "part"]
_QUERY_BLOCK_KEYS = ["query_pivot", "query_part"]
_TREE_SCHEMA = "pivot bigint, part bigint, centre array<double>, norm double, radius double, tree binary"
_RESULT_SCHEMA = (
    "query_pivot bigint, query_part bigint, floors array<bigint>, worst_floor double, "
    "found array<struct<query_id bigint, vec_id bigint, score bigint>>"
)


def quantize(vectors_df: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` with each component quantized to ``floor(scale * x)``.

    Drops vectors that are null or contain a null or non-finite component.
    """
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors_df.where(embeddings.is_finite()).select(
        "vec_id", quantized.alias("embedding")
    )


def find_top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``. Self-matches are excluded, ties are
    broken by ascending id, and a query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, embedding or component are dropped. Ids are deduplicated, keeping the
    embedding that sorts first. Shorter vectors are zero-padded, and scores are clamped to the
    bigint range. Other columns are never read. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries_df, candidates_df = (
        df.where(embeddings.is_finite()) for df in (queries_df, candidates_df)
    )
    num_candidates, width = embeddings.get_count_and_dimension(candidates_df)
    width = max(width, embeddings.get_count_and_dimension(queries_df)[1])
    num_pivots = min(MAX_PIVOTS, ceil(2 * num_candidates / block_rows))
    pivots = np.unique(
        embeddings.sample_matrix(candidates_df, num_candidates, num_pivots, width),
        axis=0,
    )
    pivot_col = (
        _nearest_pivot(candidates_df, pivots, width)
        if len(pivots) > 1
        else lit(0).cast("bigint")
    )
    data_trees_df = _build_cover_trees(candidates_df, pivot_col, width, block_rows)
    query_trees_df = _build_cover_trees(
        queries_df, pivot_col, width, block_rows, of_queries=True
    )
    query_trees_df = query_trees_df.toDF(
        *(f"query_{name}" for name in query_trees_df.columns)
    )

    # Search for k + 1 matches, since one of them may be the query itself.
    is_initial_block = (col("pivot") == col("query_pivot")) & (col("part") == 0)
    null_bounds = lit(None).cast("array<bigint>")
    initial_df = _search(
        query_trees_df.join(data_trees_df, is_initial_block).withColumn(
            "floors", null_bounds
        ),
        k + 1,
    )
    initial_df = stored(initial_df, "first-matches")
    query_trees_df = query_trees_df.join(
        initial_df.drop("found"), _QUERY_BLOCK_KEYS, "left"
    )
    block_pairs_df = _find_candidate_block_pairs(
        query_trees_df, data_trees_df, max(len(pivots), 1)
    ).where(~is_initial_block)
    tree_pairs_df = block_pairs_df.join(query_trees_df, _QUERY_BLOCK_KEYS)
    tree_pairs_df = tree_pairs_df.repartition(
        get_shuffle_partitions(data_trees_df.sparkSession), *_BLOCK_KEYS
    ).join(data_trees_df, _BLOCK_KEYS)

    matches_df = initial_df.unionByName(_search(tree_pairs_df, k + 1)).select(
        inline("found")
    )
    non_self_matches_df = matches_df.where(col("query_id") != col("vec_id"))
    ranked_df = top_k(
        non_self_matches_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _nearest_pivot(vectors_df: DataFrame, pivots: np.ndarray, width: int) -> Column:
    pivots_bc = vectors_df.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("bigint")
    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        half_sq_norms = (pivots_bc.value**2).sum(axis=1) / 2
        chunks = np.array_split(
            to_padded_matrix(batch, width) * 1.0, len(batch) // 512 + 1
        )
        return pa.array(
            np.concatenate(
                [(c @ pivots_bc.value.T - half_sq_norms).argmax(1) for c in chunks]
            )
        )

    return find_nearest_pivot("embedding")


def _build_cover_trees(
    vectors_df: DataFrame,
    pivot_col: Column,
    width: int,
    block_rows: int,
    of_queries: bool = False,
) -> DataFrame:
    def build_tree(block: pa.Table) -> pa.Table:
        points = to_padded_matrix(block["embedding"], width)
        tree = CoverTree.build(block["vec_id"].to_numpy(), points, of_queries)
        centre = directions(tree.points[0]) if of_queries else tree.points[0] * 1.0
        root = {
            "centre": centre,
            "norm": np.linalg.norm(centre),
            "radius": tree.radii[0],
        }
        block_key = block.select(_BLOCK_KEYS)[:1].to_pylist()[0]
        return pa.Table.from_pylist([{**block_key, **root, "tree": pack_arrays(tree)}])

    assigned_df = stored(
        embeddings.deduplicate_by_id(vectors_df).withColumn("pivot", pivot_col),
        "placed-vectors",
    )
    salted_df = salt_groups(assigned_df, ["pivot"], "vec_id", block_rows)
    partitioned_df = salted_df.repartition(
        get_shuffle_partitions(vectors_df.sparkSession), *_BLOCK_KEYS
    )
    return stored(
        partitioned_df.groupBy(*_BLOCK_KEYS).applyInArrow(build_tree, _TREE_SCHEMA),
        "cover-trees",
    )


def _find_candidate_block_pairs(
    query_trees_df: DataFrame, data_trees_df: DataFrame, num_pivots: int
) -> DataFrame:
    """Return the block pairs that cannot be pruned by their root bounds, without reading the trees."""
    ball_cols = (col(name) for name in ("query_norm", "query_radius", "norm", "radius"))
    upper_bound = score_upper_bound(dot("query_centre", "centre"), *ball_cols)
    pivot_ids = explode(sequence(lit(0).cast("bigint"), lit(num_pivots - 1)))
    return (
        query_trees_df.withColumn("pivot", pivot_ids)
        .join(data_trees_df, "pivot")
        .where(isnull("worst_floor") | (upper_bound >= col("worst_floor")))
        .select(*_QUERY_BLOCK_KEYS, *_BLOCK_KEYS)
    )


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """Search each tree pair, returning matches at or above each query's lower bound and new bounds."""

    def search_tree_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair in (
            batch[i : i + 1] for batch in batches for i in range(batch.num_rows)
        ):
            query_tree, data_tree = (
                CoverTree(*unpack_arrays(pair[name][0].as_py()))
                for name in ("query_tree", "tree")
            )
            lower_bounds = np.array(
                pair["floors"][0].as_py() or [NO_SCORE] * len(query_tree.ids)
            )
            result = DualTreeSearch(query_tree, data_tree, k, lower_bounds)
            query_idx, rank_idx = np.nonzero(
                (result.scores > NO_SCORE) & (result.scores >= lower_bounds[:, None])
            )
            matches = pa.StructArray.from_arrays(
                [
                    query_tree.ids[query_idx],
                    result.ids[query_idx, rank_idx],
                    result.scores[query_idx, rank_idx],
                ],
                ["query_id", "vec_id", "score"],
            )
            yield (
                pair.select(_QUERY_BLOCK_KEYS)
                .append_column(
                    "floors", pa.array([np.maximum(result.scores[:, -1], lower_bounds)])
                )
                .append_column("worst_floor", pa.array([result.worst_kth()]))
                .append_column(
                    "found", pa.ListArray.from_arrays([0, len(matches)], matches)
                )
            )

    input_df = pairs.select(*_QUERY_BLOCK_KEYS, "query_tree", "floors", "tree")
    return input_df.mapInArrow(search_tree_pairs, _RESULT_SCHEMA)
