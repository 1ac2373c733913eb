"""Find highly correlated series with locality-sensitive hashing (LSH), avoiding a cross join.

Random hyperplanes give each centred series a signature per band and one longer sketch (Charikar
2002). Series are self-joined on signature, shuffling only their IDs and sketches. The few pairs
whose sketches have a small Hamming distance are then joined to their values once and verified
exactly, so there are no false positives. Signature length scales with the series count, and band
count with signature length, to keep buckets small and the false negative rate constant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from factorloom.functions.vectors import dot, from_matrix, to_matrix
from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.reuse import materialize
from factorloom.operators.skew import max_group_rows

MISS_RATE = 0.005

_MIN_BITS = 6
# Assumes uncorrelated series. Stocks are correlated, so their buckets are many times larger.
_TARGET_BUCKET_ROWS = 4
_MAX_TILE_ROWS = 2048
_SKETCH_WORDS = 8
_BUCKET_KEYS = ["band", "signature"]


@dataclass(frozen=True)
class Banding:
    bits: int
    bands: int
    max_sketch_distance: int

    @classmethod
    def for_search(
        cls, series_count: int, threshold: float, miss_rate: float
    ) -> Banding:
        """Tune LSH for ``miss_rate`` at ``threshold``; the sketch filter accounts for a fifth."""
        bits = max(
            _MIN_BITS, math.ceil(math.log2(max(series_count, 1) / _TARGET_BUCKET_ROWS))
        )
        p_mismatch = math.acos(threshold) / math.pi
        sketch_bits = 64 * _SKETCH_WORDS
        bands = math.log(0.8 * miss_rate) / math.log1p(-((1 - p_mismatch) ** bits))
        distance = NormalDist(
            p_mismatch, math.sqrt(p_mismatch * (1 - p_mismatch) / sketch_bits)
        )
        return cls(
            bits,
            math.ceil(bands),
            round(sketch_bits * distance.inv_cdf(1 - miss_rate / 5)),
        )


def find_correlated_pairs(
    series_df: DataFrame, threshold: float, miss_rate: float = MISS_RATE, seed: int = 0
) -> DataFrame:
    """Return pairs ``id_a < id_b`` with a Pearson ``correlation`` of at least ``threshold``.

    ``series_df`` must have a string ``id`` and equal-length, non-constant ``values`` arrays.
    """
    unit_vectors_df, pairs_df = find_candidate_pairs(
        series_df, threshold, miss_rate, seed
    )
    for side in ("a", "b"):
        pairs_df = pairs_df.join(
            unit_vectors_df.toDF(f"id_{side}", f"unit_{side}"), f"id_{side}"
        )
    correlation = least(dot("unit_a", "unit_b"), lit(1.0)).alias("correlation")
    return pairs_df.select("id_a", "id_b", correlation).where(
        col("correlation") >= threshold
    )


def find_candidate_pairs(
    series_df: DataFrame, threshold: float, miss_rate: float = MISS_RATE, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the ``unit`` vector for each ``id`` and the distinct candidate pairs to verify."""
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1: {threshold}")
    series_df = materialize(series_df)
    banding = Banding.for_search(series_df.count(), threshold, miss_rate)
    hashed_df = materialize(_with_signatures(series_df, banding, seed))
    pairs_df = _generate_bucket_pairs(
        hashed_df.select("id", "sketch", posexplode("signatures").alias(*_BUCKET_KEYS))
    )
    word_distances = (
        f"bit_count(a.sketch[{n}] ^ b.sketch[{n}])" for n in range(_SKETCH_WORDS)
    )
    hamming_distance = expr(" + ".join(word_distances))
    ordered_ids = least("a.id", "b.id").alias("id_a"), greatest("a.id", "b.id").alias(
        "id_b"
    )
    candidates_df = pairs_df.where(hamming_distance <= banding.max_sketch_distance)
    return hashed_df.select("id", "unit"), candidates_df.select(*ordered_ids).distinct()


def _with_signatures(series_df: DataFrame, banding: Banding, seed: int) -> DataFrame:
    """Centre and L2-normalize each series so dot products are correlations, then hash it."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch["values"])
            rng = np.random.default_rng(seed)
            unit_vectors = values - values.mean(axis=1, keepdims=True)
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
            signatures = _hash_random_projections(
                unit_vectors, banding.bands, banding.bits, rng
            )
            sketch = _hash_random_projections(unit_vectors, _SKETCH_WORDS, 64, rng)
            columns = [
                batch["id"],
                *map(from_matrix, (unit_vectors, signatures, sketch)),
            ]
            yield pa.record_batch(columns, names=["id", "unit", "signatures", "sketch"])

    schema = (
        "id string, unit array<double>, signatures array<bigint>, sketch array<bigint>"
    )
    return series_df.mapInArrow(hash_batches, schema)


def _hash_random_projections(
    vectors: np.ndarray, num_words: int, bits: int, rng: np.random.Generator
) -> np.ndarray:
    hyperplanes = rng.standard_normal((num_words, vectors.shape[1], bits))
    return np.column_stack(
        [(vectors @ planes > 0) @ (1 << np.arange(bits)) for planes in hyperplanes]
    )


def _generate_bucket_pairs(buckets_df: DataFrame) -> DataFrame:
    """Self-join each bucket into pairs ``a``, ``b``, salting oversized buckets to limit skew."""
    rows_per_salt = min(_MAX_TILE_ROWS, max_group_rows(buckets_df.sparkSession))
    oversized_df = (
        buckets_df.groupBy(*_BUCKET_KEYS).count().where(col("count") > rows_per_salt)
    )
    num_salts = coalesce(ceil(col("count") / rows_per_salt), lit(1))
    salt = pmod(xxhash64("id"), num_salts)
    sized_df = buckets_df.join(prepare_join_lookup(oversized_df), _BUCKET_KEYS, "left")
    high_salts = explode(sequence(salt, num_salts - 1))
    low_salts = explode(sequence(lit(0), salt))
    left_df = sized_df.select("*", salt.alias("low"), high_salts.alias("high")).alias(
        "a"
    )
    right_df = sized_df.select("*", salt.alias("high"), low_salts.alias("low")).alias(
        "b"
    )
    is_canonical = (col("low") < col("high")) | (col("a.id") < col("b.id"))
    return left_df.join(right_df.hint("merge"), [*_BUCKET_KEYS, "low", "high"]).where(
        is_canonical
    )
