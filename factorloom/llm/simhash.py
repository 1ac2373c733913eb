"""Detect near-duplicate documents using SimHash and exact search in sharded BK-trees.

Two fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` bit fields. Each
distinct fingerprint is therefore assigned to one shard per field and queried only against the trees
in those shards. Oversized shards are split into several trees. Tasks emit a spanning forest of the
matches rather than all pairs.

Null and blank texts have fingerprint zero and are matched normally. Rows with the same ``doc_id``
and text count as one document; different texts with the same id are handled separately. Rows with a
null id are excluded from matching. Other columns are never read. Empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from factorloom.llm import corpus
from factorloom.llm.batches import pack_arrays, unpack_arrays
from factorloom.llm.bk_tree import BITS, BKTree
from factorloom.llm.components import (
    LINK_SCHEMA,
    connected_components,
    build_star_links,
    union_sets,
)
from factorloom.llm.hot_keys import skew_aware_join, salt_groups
from factorloom.operators.ranking import top_k
from factorloom.operators.reuse import materialize
from factorloom.operators.skew import max_group_rows

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# If the trees exceed this total size, they are joined with a shuffle instead of a broadcast.
MAX_BROADCAST_BYTES = 32 << 20
_TARGET_TREE_NODES = 512
_MAX_TREE_NODES = 16_384
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_TREE_SCHEMA = "field int, shard bigint, part bigint, parts bigint, tree binary"


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a bigint ``fingerprint`` of each document's full text.

    ASCII letters are lowercased, and a text shorter than ``shingle_words`` forms a single shingle.
    A bit is set if it is set in more than half of the shingles' XXH64 hashes; ties give 0.
    """
    words = regexp_extract_all(corpus.ascii_lower(corpus.text()), lit(corpus.WORD), 0)
    num_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    word_cols = [f"word_{offset}" for offset in range(shingle_words)]
    shifted = [
        F.slice("words", 1 + offset, num_shingles).alias(name)
        for offset, name in enumerate(word_cols)
    ]
    shingle_hash = when(isnull(word_cols[0]), 0).otherwise(
        xxhash64(concat_ws(" ", *word_cols))
    )
    # Each sum packs the counters for two bit positions, one in each half of a bigint.
    half = BITS // 2
    bit_counts = [
        expr(f"sum((hash >> {n}) & {1 << half | 1}) AS sum_{n}") for n in range(half)
    ]
    majority_bits = (
        f"if((sum_{bit % half} >> {bit - bit % half} & {2**half - 1}) * 2 > n, 1L << {bit}, 0L)"
        for bit in range(BITS)
    )
    return (
        docs.where(isnotnull("doc_id"))
        .select(corpus.doc_id(), corpus.text_hash(), words.alias("words"))
        .select(*_DOCUMENT_KEYS, inline_outer(arrays_zip(*shifted)))
        .select(*_DOCUMENT_KEYS, shingle_hash.alias("hash"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.count("*").alias("n"), *bit_counts)
        .select(*_DOCUMENT_KEYS, expr(" | ".join(majority_bits)).alias("fingerprint"))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the output of ``fingerprints`` with each document's ``component_id``."""
    return with_components(fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, plus all rows with a null id."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_docs = groups.where(col("doc_id") == col("component_id"))
    keyed_docs = docs.select(
        corpus.doc_id(), corpus.text_hash(), struct("*").alias("row")
    )
    deduplicated = top_k(keyed_docs, _DOCUMENT_KEYS, ["doc_id"], 1, "copy").join(
        canonical_docs, _DOCUMENT_KEYS, "left_semi"
    )
    return deduplicated.select("row.*").union(docs.where(isnull("doc_id")))


def with_components(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in each connected component.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    df = materialize(df)
    unique_fingerprints = materialize(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        _find_near_duplicate_links(
            _build_shard_trees(unique_fingerprints, max_distance), max_distance
        )
    )
    component_lookup = materialize(
        unique_fingerprints.join(components, "node", "left").select(
            "fingerprint",
            "copies",
            coalesce("component_id", "node").alias("component_id"),
        )
    )
    return skew_aware_join(df, component_lookup, "fingerprint", "copies").select(
        *df.columns, "component_id"
    )


def _split_fingerprint(count: int) -> list[Column]:
    bit_offsets = [BITS * index // count for index in range(count + 1)]
    return [
        shiftrightunsigned(shiftleft("fingerprint", start), BITS - (stop - start))
        for start, stop in pairwise(bit_offsets)
    ]


def _build_shard_trees(unique_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    def build_tree(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        tree = BKTree.build(rows["node"].to_numpy(), rows["fingerprint"].to_numpy())
        tree_metadata = rows.select(["field", "shard", "part", "parts"])[:1]
        return tree_metadata.append_column("tree", pa.array([pack_arrays(tree)]))

    num_shards = lit(max(1, ceil(unique_fingerprints.count() / _TARGET_TREE_NODES)))
    shard_ids = [
        pmod(xxhash64(field), num_shards)
        for field in _split_fingerprint(max_distance + 1)
    ]
    sharded = unique_fingerprints.select(
        "node", "fingerprint", posexplode(array(*shard_ids)).alias("field", "shard")
    )
    max_tree_nodes = min(
        _MAX_TREE_NODES, max_group_rows(unique_fingerprints.sparkSession)
    )
    salted = salt_groups(sharded, ["field", "shard"], "fingerprint", max_tree_nodes)
    return materialize(
        salted.groupBy("field", "shard", "part").applyInArrow(build_tree, _TREE_SCHEMA)
    )


def _find_near_duplicate_links(trees: DataFrame, max_distance: int) -> DataFrame:
    """Query each tree's fingerprints against that tree and all later trees in the same shard."""

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["queries"], batch["tree"]):
                queries, tree = (
                    BKTree(*unpack_arrays(packed.as_py())) for packed in pair
                )
                ids, inverse = np.unique(
                    np.append(queries.ids, tree.ids), return_inverse=True
                )
                roots = np.arange(len(ids))
                for query, node, distance in tree.visit(
                    queries.fingerprints, max_distance
                ):
                    is_match = distance <= max_distance
                    roots = union_sets(
                        roots,
                        inverse[query[is_match]],
                        inverse[len(queries.ids) + node[is_match]],
                    )
                yield build_star_links(ids, roots)

    target_parts = explode(sequence("part", col("parts") - 1)).alias("part")
    query_trees = trees.select(
        "field", "shard", col("tree").alias("queries"), target_parts
    )
    tree_bytes = trees.agg(F.sum(length("tree"))).first()[0] or 0
    target_trees = (
        broadcast(trees) if tree_bytes <= MAX_BROADCAST_BYTES else trees.hint("merge")
    )
    pairs = query_trees.join(target_trees, ["field", "shard", "part"]).select(
        "queries", "tree"
    )
    return pairs.mapInArrow(search_trees, LINK_SCHEMA)
