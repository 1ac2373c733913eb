"""Assign rows to shards using Maglev consistent hashing.

Each shard name is hashed to a preference order over the slots of a prime-sized lookup table. The
table is filled round-robin, giving each shard its next preferred free slot (Eisenbud et al.,
"Maglev", 2016). Slot counts differ by at most one between shards, and adding or removing a shard
remaps few rows among the others. Assigning a row takes one hash and one lookup, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice
from math import isqrt

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from factorloom.operators.bounded import MAX_BROADCAST_ROWS, create_local_dataframe

TABLE_SIZE = 65_537


def make_shard_names(num_shards: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_lookup_table(shards: Iterable[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard name for each slot. Order and duplicates in ``shards`` are ignored.

    With at least 100 slots per shard, slot counts differ by at most 1% between shards.
    """
    names = sorted(set(shards))
    if not 2 <= size <= MAX_BROADCAST_ROWS or any(
        size % n == 0 for n in range(2, isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_BROADCAST_ROWS:,}"
        )
    if not 1 <= len(names) <= size:
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    shard_by_slot: dict[int, str] = {}
    round_robin = cycle([(name, _iter_preferred_slots(name, size)) for name in names])
    for name, preferences in islice(round_robin, size):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(size)]


def _iter_preferred_slots(name: str, size: int) -> Iterator[int]:
    """Iterate over slots in preference order. ``size`` is prime, so any stride visits them all."""
    offset = xxhash.xxh64_intdigest(name.encode(), 1) % size
    stride = xxhash.xxh64_intdigest(name.encode(), 2) % (size - 1) + 1
    return (slot % size for slot in count(offset, stride))


def assign_shards(
    df: DataFrame,
    shards: Iterable[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Assignment depends only on the key cast to a string, so it is the same for every integer type
    and independent of document text. Duplicate keys map to the same shard, as do all null keys.
    Empty input gives empty output.
    """
    lookup_rows = enumerate(build_lookup_table(shards, table_size))
    lookup_df = broadcast(
        create_local_dataframe(df.sparkSession, lookup_rows, "slot int, shard string")
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(table_size)).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard").alias("placed")
    joined = with_slot.join(
        lookup_df.alias("owners"), col("placed.slot") == col("owners.slot")
    )
    return joined.select("placed.*", "owners.shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new directory; large shards span multiple tasks."""
    sharded_df.drop("slot").hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
