"""Weighted sums of long series, such as the daily returns of many portfolios.

Joining every member with its whole series would shuffle members times days values. Instead, the
series are split into tiles of bounded size. Each group's weights are co-partitioned with the tiles
they reference and streamed against them, so only weights and computed sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from factorloom.functions.vectors import collect_in_order, from_matrix, to_matrix
from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.ranking import with_row_position

_TILE_SERIES = 250_000
_TILE_STEPS = 32
# Salting factor: each tile is replicated to this many tasks, and groups are hashed across them.
_LANES = 4
_TILE_KEYS = ["block", "band", "lane"]


def weighted_sums(
    members_df: DataFrame,
    keys: Sequence[str],
    series_df: DataFrame,
    join_key: str,
    start: Column,
    length: int,
) -> DataFrame:
    """Sum ``weight`` times ``values`` per group into the array ``sums``, from step ``start`` on.

    ``series_df`` has one equal-length ``values`` array per ``join_key``. Steps are 0-based, and
    ``start`` must depend only on ``keys``. Missing series and steps past the end count as 0.
    """
    indexed_df = with_row_position(series_df, [join_key], "number")
    band = expr(f"number div {_TILE_SERIES}").alias("band")
    position = (col("number") % _TILE_SERIES).cast("int").alias("place")
    block_values = F.slice("values", col("block") * _TILE_STEPS + 1, _TILE_STEPS)
    tiles_df = (
        indexed_df.withColumn("block", _blocks(lit(0), size("values")))
        .withColumn("lane", explode(sequence(lit(0), lit(_LANES - 1))))
        .select(
            "block",
            band,
            "lane",
            lit(0).alias("turn"),
            position,
            block_values.alias("values"),
        )
        .where(size("values") > 0)
    )
    weights_df = (
        members_df.join(
            prepare_join_lookup(indexed_df.select(join_key, "number")), join_key, "left"
        )
        .fillna({"number": 0})
        .select(*keys, band, struct(position, "weight").alias("entry"))
        .repartition(*keys, "band")
        .groupBy(*keys, "band")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .withColumn("block", _blocks(start, start + length - 1))
        .withColumns({"lane": pmod(xxhash64(*keys), lit(_LANES)), "turn": lit(1)})
        .withColumns({"places": col("entries.place"), "values": col("entries.weight")})
        .drop("entries")
    )
    union_df = tiles_df.unionByName(weights_df, allowMissingColumns=True)
    schema = union_df.select(
        *keys, "block", lit(None).cast("array<double>").alias("sums")
    ).schema
    sum_over_bands = aggregate(
        collect_list("sums"),
        array_repeat(lit(0.0), _TILE_STEPS),
        lambda acc, sums: zip_with(acc, sums, lambda x, y: x + y),
    )
    return (
        union_df.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "turn")
        .mapInArrow(partial(_sum_tiles, list(keys), _TILE_SERIES), schema)
        .repartition(*keys)
        .groupBy(*keys, "block")
        .agg(sum_over_bands.alias("sums"))
        .groupBy(*keys)
        .agg(flatten(collect_in_order("sums", "block")).alias("sums"))
        .withColumn("sums", F.slice("sums", start % _TILE_STEPS + 1, length))
    )


def _blocks(first: Column, last: Column) -> Column:
    return explode(
        sequence(*((step / _TILE_STEPS).cast("int") for step in (first, last)))
    )


def _sum_tiles(
    keys: list[str], tile_series: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute weighted sums per tile. Series (``turn`` 0) must precede weights (``turn`` 1)."""
    current_key = None
    for batch in batches:
        sort_keys = np.column_stack(
            [batch[name].to_numpy() for name in (*_TILE_KEYS, "turn")]
        )
        boundaries = np.flatnonzero(np.diff(sort_keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            rows, (*tile_key, row_type) = batch[start:end], sort_keys[start].tolist()
            if tile_key != current_key:
                current_key, tile = tile_key, np.zeros((_TILE_STEPS, tile_series))
            if row_type == 0:
                values = to_matrix(rows["values"]).T
                tile[: len(values), rows["place"].to_numpy()] = values
                continue
            positions, weights = (
                rows[name].flatten().to_numpy() for name in ("places", "values")
            )
            sizes = rows["places"].value_lengths().to_numpy()
            offsets = sizes.cumsum() - sizes
            sums = [
                np.add.reduceat(step[positions] * weights, offsets) for step in tile
            ]
            groups = rows.select([*keys, "block"])
            yield groups.append_column("sums", from_matrix(np.column_stack(sums)))
