"""Near-duplicate embedding detection using LSH collision counting and exact cosine verification.

A window on one projection contains a fixed fraction of the vectors, so counting collisions over
the whole table would be quadratic. Vectors are therefore hashed into small buckets (``cell``) with
random hyperplanes, in several independent hash tables (``deal``), and collisions are counted
within each bucket. Only the projections are shuffled to the buckets; embeddings are joined back
for the few rows that have a candidate. A pair is counted in the first hash table where it shares a
bucket. Tasks emit counts and a spanning forest, never pairs.

The cost of a large duplicate group is linear in its size. Identical vectors are searched once.
Vectors within half the threshold angle of the same hub (the centroid of a dense cluster) are all
linked by the triangle inequality, so they are only compared with vectors outside that hub. Any
other oversized bucket is split into tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, cos, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    exists,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from factorloom.functions.vectors import from_matrix, to_matrix
from factorloom.llm import embeddings
from factorloom.llm.batches import to_padded_matrix, get_bytes_and_offsets
from factorloom.llm.collisions import NUM_PROJECTIONS, CollisionRule, compute_sketches
from factorloom.llm.components import connected_components, union_sets
from factorloom.llm.corpus import stored
from factorloom.llm.hot_keys import skew_aware_join, get_shuffle_partitions
from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.reuse import materialize

CELL_ROWS = 256
# Maximum number of vectors sampled to find hubs. Hubs affect performance, not the resulting links.
HUB_SAMPLE_SIZE = 2048
_MIN_HUB_HITS = 4
_NO_HUB = -1
_CELLS_PER_TILE_SIDE = 4
_MAX_GATHERED_VALUES = 1 << 21
_TILE_KEYS = ["deal", "cell", "low", "high"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    cell_rows: int = CELL_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Pairs below ``min_cosine`` are never linked. A pair exactly at the threshold is found with
    probability at least ``recall``, and more similar pairs with higher probability.
    ``component_id`` is the smallest id in the connected component, and that vector is ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Shorter vectors are zero-padded. Rows with a null id are dropped, and duplicate ids keep the
    embedding that sorts first. Other columns are never read, and empty input returns an empty
    result.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("the cosine and the recall must lie between 0 and 1")
    is_valid = embeddings.is_finite() & exists("embedding", lambda x: x != 0)
    digest = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    hashed = embeddings.deduplicate_by_id(vectors).withColumn(
        "digest", when(is_valid, digest)
    )
    hashed = stored(hashed, "vectors")
    valid = hashed.where(isnotnull("digest"))
    distinct = valid.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    search = _SimilaritySearch.plan(valid, min_cosine, 1 - recall, cell_rows, seed)
    located = distinct.withColumn("place", search.locate()).select(
        *distinct.columns, "place.*"
    )
    located = stored(located, "cells")
    links = materialize(
        _find_verified_links(located, search).unionByName(_build_hub_links(located))
    )

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    digest_components = materialize(
        located.select("digest", "copies", col("vec_id").alias("node"))
        .join(degrees, "node", "left")
        .join(connected_components(links), "node", "left")
        .select(
            "digest",
            "copies",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "node").alias("component_id"),
        )
    )
    linked = skew_aware_join(
        valid.select("vec_id", "digest"), digest_components, "digest", "copies"
    )
    invalid = hashed.where(isnull("digest")).select("vec_id", lit(0), "vec_id")
    result = linked.select("vec_id", "n_links", "component_id").union(invalid)
    return result.withColumn("kept", col("vec_id") == col("component_id"))


@dataclass(frozen=True)
class _SimilaritySearch:
    """Parameters of a similarity search and the executor-side steps that use them."""

    min_cosine: float
    rule: CollisionRule
    directions: np.ndarray
    planes: np.ndarray
    hubs: np.ndarray
    tile_side: int

    @classmethod
    def plan(
        cls,
        vectors: DataFrame,
        min_cosine: float,
        miss_rate: float,
        cell_rows: int,
        seed: int,
    ):
        """Plan a search, splitting ``miss_rate`` evenly between bucketing and collision counting."""
        count, dim = embeddings.get_count_and_dimension(vectors)
        n_bits = ceil(log2(max(count / cell_rows, 1)))
        same_bucket_prob = (1 - acos(min_cosine) / pi) ** n_bits
        n_tables = ceil(log(miss_rate / 2) / log(1 - same_bucket_prob)) if n_bits else 1
        sample = embeddings.sample_matrix(vectors, count, HUB_SAMPLE_SIZE, dim)
        min_hits = max(_MIN_HUB_HITS, cell_rows * len(sample) / max(count, 1))
        rng = np.random.default_rng(seed)
        return cls(
            min_cosine,
            CollisionRule.calibrated(min_cosine, miss_rate / 2),
            rng.standard_normal((dim, NUM_PROJECTIONS)),
            rng.standard_normal((n_tables, dim, n_bits)),
            _find_hubs(
                _l2_normalize(np.unique(sample, axis=0)),
                _hub_cosine_threshold(min_cosine),
                min_hits,
            ),
            _CELLS_PER_TILE_SIDE * cell_rows,
        )

    def locate(self) -> Column:
        """Compute each embedding's projection ``sketch``, ``cells`` (one per table) and ``hub``."""

        @arrow_udf("sketch binary, cells array<bigint>, hub bigint")
        def assign_buckets(batch: pa.Array) -> pa.Array:
            normalized = _l2_normalize(to_padded_matrix(batch, len(self.directions)))
            bit_values = 1 << np.arange(self.planes.shape[2])
            buckets = np.column_stack(
                [(normalized @ planes > 0) @ bit_values for planes in self.planes]
            )
            hub = np.full(len(normalized), _NO_HUB)
            for hub_id, centroid in enumerate(self.hubs):
                hub[
                    (hub == _NO_HUB)
                    & (normalized @ centroid >= _hub_cosine_threshold(self.min_cosine))
                ] = hub_id
            sketch = pa.array(
                map(bytes, compute_sketches(normalized, self.directions)), pa.binary()
            )
            columns = [sketch, from_matrix(buckets), pa.array(hub)]
            return pa.StructArray.from_arrays(columns, ["sketch", "cells", "hub"])

        return assign_buckets("embedding")

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Return the rows that belong to at least one candidate pair in the tile."""
        has_candidate = np.zeros(tile.num_rows, bool)
        for left, right in self._candidates(tile):
            has_candidate[left] = has_candidate[right] = True
        return tile.filter(has_candidate)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify candidates by exact cosine and return each linked row's degree and local root."""
        tile = tile.sort_by("vec_id")
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _rescale_vectors(
            to_padded_matrix(tile["embedding"], len(self.directions))
        )
        norms = np.linalg.norm(vectors, axis=1)
        earlier_buckets = to_matrix(tile["cells"])[:, : tile["deal"][0].as_py()]
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left, right in self._candidates(tile):
            for bucket in earlier_buckets.T:
                is_new = bucket[left] != bucket[right]
                left, right = left[is_new], right[is_new]
            is_match = (
                _pair_dot_products(vectors, left, right) / (norms[left] * norms[right])
                >= self.min_cosine
            )
            left, right = left[is_match], right[is_match]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = union_sets(roots, left, right)
        return pa.table({"node": ids, "parent": ids[roots], "n_links": n_links}).filter(
            n_links > 0
        )

    def _candidates(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sketch = get_bytes_and_offsets(tile["sketch"].combine_chunks())[0].view(np.int8)
        sketch = sketch.reshape(-1, NUM_PROJECTIONS)
        hub = tile["hub"].to_numpy()
        block = tile["block"].to_numpy()
        low, high = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
        )
        for query, row in self.rule.candidates(sketch[low], sketch[high]):
            left, right = low[query], high[row]
            is_canonical = (block[left] != block[right]) | (left < right)
            mask = is_canonical & ((hub[left] == _NO_HUB) | (hub[left] != hub[right]))
            yield left[mask], right[mask]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two so squaring cannot overflow. Cosines are unchanged."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pair_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    n_chunks = len(left) * vectors.shape[1] // _MAX_GATHERED_VALUES + 1
    pairs = zip(np.array_split(left, n_chunks), np.array_split(right, n_chunks))
    return np.concatenate(
        [np.einsum("ij,ij->i", vectors[a], vectors[b]) for a, b in pairs]
    )


def _hub_cosine_threshold(min_cosine: float) -> float:
    return cos(acos(min_cosine) / 2) + 1e-9


def _find_hubs(sample: np.ndarray, hub_cosine: float, min_hits: float) -> np.ndarray:
    """Return the centroids of dense clusters with at least ``min_hits`` vectors in the sample."""
    adjacency = sample @ sample.T >= hub_cosine
    hubs = []
    while len(sample) and (hits := adjacency.sum(axis=1)).max() >= min_hits:
        members = adjacency[hits.argmax()].copy()
        hubs.append(sample[members].mean(axis=0))
        adjacency[members] = adjacency[:, members] = False
    return _l2_normalize(np.reshape(hubs, (-1, sample.shape[1])))


def _build_hub_links(located: DataFrame) -> DataFrame:
    """Link each hub's members to its smallest id. The hub sample size bounds the broadcast."""
    members = located.where(col("hub") != _NO_HUB)
    hubs = members.groupBy("hub").agg(
        F.min("vec_id").alias("parent"), F.sum("copies").alias("all")
    )
    return members.join(broadcast(hubs), "hub").select(
        col("vec_id").alias("node"),
        "parent",
        (col("all") - col("copies")).alias("n_links"),
    )


def _tiles(located: DataFrame, tile_side: int) -> DataFrame:
    """Replicate each sketch to every tile it belongs to.

    A normal bucket is a single block. An oversized bucket is split into separate blocks for each
    hub. A tile is a pair of blocks, ``low`` and ``high``, excluding pairs from the same hub.
    """
    bucketed = located.select(
        "vec_id", "sketch", "hub", posexplode("cells").alias("deal", "cell")
    )
    blocks_per_hub = collect_list(struct("hub", F.ceil(col("count") / tile_side)))
    oversized_buckets = (
        bucketed.groupBy("deal", "cell", "hub")
        .count()
        .groupBy("deal", "cell")
        .agg(
            F.sum("count").alias("size"),
            map_from_entries(blocks_per_hub).alias("blocks"),
        )
        .where(col("size") > tile_side)
    )
    no_hub = lit(_NO_HUB).cast("bigint")
    row_hub = when(isnull("size"), no_hub).otherwise(col("hub"))
    block_counts = coalesce("blocks", create_map(no_hub, lit(1)))
    row_block = shiftleft(row_hub, 32) + pmod(xxhash64("vec_id"), block_counts[row_hub])
    other_block = shiftleft("other_hub", 32) + col("other_part")
    return (
        bucketed.join(prepare_join_lookup(oversized_buckets), ["deal", "cell"], "left")
        .select(
            "*",
            row_block.alias("block"),
            explode(block_counts).alias("other_hub", "other_parts"),
        )
        .where((row_hub == no_hub) | (row_hub != col("other_hub")))
        .withColumn("other_part", explode(sequence(lit(0), col("other_parts") - 1)))
        .withColumns(
            {"low": least("block", other_block), "high": greatest("block", other_block)}
        )
        .select(*_TILE_KEYS, "block", "vec_id", "sketch", "hub")
    )


def _find_verified_links(located: DataFrame, search: _SimilaritySearch) -> DataFrame:
    def apply_per_tile(df: DataFrame, func, schema) -> DataFrame:
        # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
        repartitioned = df.repartition(
            get_shuffle_partitions(df.sparkSession), *_TILE_KEYS
        )
        return repartitioned.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: func(tile), schema
        )

    tiles = _tiles(located, search.tile_side)
    candidates = apply_per_tile(tiles, search.suspects, tiles.schema)
    with_embeddings = candidates.join(
        located.select("vec_id", "copies", "cells", "embedding"), "vec_id"
    )
    return apply_per_tile(
        with_embeddings, search.verify, "node bigint, parent bigint, n_links bigint"
    )
