"""Distributed connected components over an edge list.

Each task first contracts the edges in its partition into star graphs. Alternating large-star and
small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) then merge
those stars. No step increases the edge count, and a path graph converges in a logarithmic number
of steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from factorloom.llm.corpus import stored
from factorloom.llm.hot_keys import skew_aware_join
from factorloom.operators.reuse import materialize
from factorloom.operators.skew import max_group_rows

LINK_SCHEMA = "node bigint, parent bigint"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. ``roots`` maps each item to the smallest member of its set."""
    while True:
        is_disjoint = roots[left] != roots[right]
        if not is_disjoint.any():
            return roots
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def build_star_links(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node to its root, giving the fewest edges that preserve connectivity."""
    is_non_root = ids != ids[roots]
    return pa.record_batch(
        {"node": ids[is_non_root], "parent": ids[roots[is_non_root]]}
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest node ID in its component.

    Nodes whose ID equals their ``component_id`` are omitted. ``links`` is an undirected edge list
    with non-null endpoints ``node`` and ``parent``. Duplicate edges and self-loops are allowed.
    """
    links = materialize(links.select("node", "parent"))
    num_partitions = max(1, ceil(links.count() / max_group_rows(links.sparkSession)))
    partitioned_links = links.repartitionByRange(num_partitions, "parent", "node")
    links = stored(
        partitioned_links.mapInArrow(_build_local_star_links, LINK_SCHEMA), "links"
    )
    for step in cycle((_large_star, _small_star)):
        nodes = materialize(_compute_neighbour_stats(links))
        if nodes.where((col("smallest") < col("node")) & (col("degree") > 1)).isEmpty():
            return links.withColumnRenamed("parent", "component_id")
        links = stored(step(links, nodes).distinct(), "links")


def _build_local_star_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["node"], batch["parent"]]) for batch in batches]
    if endpoints:
        ids, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        yield build_star_links(
            ids, union_sets(np.arange(len(ids)), *indices.reshape(-1, 2).T)
        )


def _compute_neighbour_stats(links: DataFrame) -> DataFrame:
    """Compute each node's degree and the smallest ID among the node and its neighbours.

    Assumes ``parent`` is the smaller endpoint of each edge.
    """
    endpoints = links.select(explode(array("node", "parent")).alias("node"), "parent")
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("smallest"), count("*").alias("degree")
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        links, nodes.withColumnRenamed("node", "parent"), "parent", "degree"
    )
    return joined.select("node", col("smallest").alias("parent"))


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent and relink its other parents to that parent."""
    new_node = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("parent")
    )
    joined = skew_aware_join(links, nodes, "node", "degree")
    return joined.select(new_node.alias("node"), col("smallest").alias("parent"))
