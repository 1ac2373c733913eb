"""Interpolated Kneser-Ney character models, trained with Spark and stored as sorted hash arrays.

A model predicts each lowercased letter of a word, and then the end of the word, from the preceding
symbols in that word. Non-letters are ignored. Let ``c`` be the raw count for the highest-order
n-grams and the continuation count (the number of distinct preceding symbols) for lower orders:

    P(symbol | context) = (c(context symbol) - discount) / c(context *)
                          + backoff(context) * P(symbol | context without its first symbol)

The backoff weight is the probability mass left over by the first term (Chen and Goodman, 1998).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    left,
    lit,
    log2,
    right,
    substring,
)

from factorloom.llm.batches import (
    lengths_to_offsets,
    index_ranges,
    dictionary_encode_lists,
    segment_sums,
    get_bytes_and_offsets,
)
from factorloom.operators.bounded import collect_arrow_bounded, prepare_join_lookup
from factorloom.operators.reuse import materialize

_BOUNDARY = ord(" ")
# Unigrams back off to a uniform distribution over roughly the number of Unicode letters.
ALPHABET_SIZE = 150_000


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities and context backoff weights, each sorted by hash."""

    gram_hashes: np.ndarray
    gram_terms: np.ndarray
    context_hashes: np.ndarray
    backoffs: np.ndarray


class _NgramBatch(NamedTuple):
    """The n-grams of a batch of texts, with words and n-grams dictionary-encoded."""

    symbols: np.ndarray
    gram_numbers: np.ndarray
    gram_bounds: np.ndarray
    word_numbers: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _NgramBatch:
        words, word_ids, word_offsets = dictionary_encode_lists(
            pc.utf8_split_whitespace(texts)
        )
        words = pc.utf8_lower(words)
        code_points = np.frombuffer(
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        n_letters = segment_sums(
            is_letter.astype(np.int64), lengths_to_offsets(pc.utf8_length(words))
        )
        # Pad each word with order - 1 leading boundary symbols and one end-of-word boundary.
        starts = lengths_to_offsets(n_letters + order)
        padded = np.full(starts[-1] + order, _BOUNDARY, np.uint32)
        padded[index_ranges(starts[:-1] + order - 1, n_letters)] = code_points[
            is_letter
        ]
        n_symbols = n_letters + (n_letters > 0)
        windows = np.lib.stride_tricks.sliding_window_view(padded, order)
        positions = index_ranges(starts[:-1], n_symbols)
        ngrams = pa.array(_hash_ngrams(windows)[positions]).dictionary_encode()
        ngram_ids = ngrams.indices.to_numpy()
        position_by_id = np.zeros(len(ngrams.dictionary), np.int64)
        position_by_id[ngram_ids] = positions
        return cls(
            windows[position_by_id],
            ngram_ids,
            lengths_to_offsets(n_symbols),
            word_ids,
            word_offsets,
        )

    def sum_per_text(self, ngram_values: np.ndarray) -> np.ndarray:
        word_sums = segment_sums(ngram_values[self.gram_numbers], self.gram_bounds)
        return segment_sums(word_sums[self.word_numbers], self.word_bounds)


def _hash_ngrams(symbols: np.ndarray) -> np.ndarray:
    hashes = np.full(len(symbols), 1 << 40, np.uint64)
    for column in symbols.T:
        hashes ^= column
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def count_ngrams(texts: pa.Array, order: int) -> pa.RecordBatch:
    """Return each distinct ``gram`` of length ``order`` in the texts, with its ``count``."""
    ngrams = _NgramBatch.of(texts, order)
    word_counts = np.bincount(
        ngrams.word_numbers, minlength=len(ngrams.gram_bounds) - 1
    )
    counts = np.bincount(
        ngrams.gram_numbers, np.repeat(word_counts, np.diff(ngrams.gram_bounds))
    )
    strings = np.ascontiguousarray(ngrams.symbols).view(f"U{order}").ravel().tolist()
    return pa.record_batch(
        {"gram": pa.array(strings, pa.string()), "count": counts.astype(int)}
    )


def compute_probabilities(model: CharacterModel, ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last symbol given its context."""
    probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
    for start in reversed(range(ngrams.shape[1])):
        probs *= _lookup_by_hash(
            model.context_hashes, model.backoffs, _hash_ngrams(ngrams[:, start:-1]), 1.0
        )
        probs += _lookup_by_hash(
            model.gram_hashes, model.gram_terms, _hash_ngrams(ngrams[:, start:]), 0.0
        )
    return probs


def _lookup_by_hash(
    hashes: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(hashes, queries), len(hashes) - 1)
    return np.where(hashes[indices] == queries, values[indices], default)


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of predicted symbols and its bits per symbol under each model."""
    ngrams = _NgramBatch.of(texts, order)
    n_symbols = segment_sums(
        np.diff(ngrams.gram_bounds)[ngrams.word_numbers], ngrams.word_bounds
    )
    bits = np.zeros((len(texts), len(models)))
    for model_index, model in enumerate(models):
        bits[:, model_index] = ngrams.sum_per_text(
            -np.log2(compute_probabilities(model, ngrams.symbols))
        )
    return n_symbols, bits / np.maximum(n_symbols, 1)[:, None]


def fit_character_models(
    counts: DataFrame, order: int, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Fit a model per language from a table with one ``count`` per ``lang`` and ``gram``.

    The models keep at most ``max_ngrams`` n-grams in total, split evenly across languages. The
    rarest are pruned and handled by backoff, but still contribute to the discounts and totals.
    """
    ngrams = materialize(_with_lower_order_ngrams(counts, order))
    frequency_band = floor(log2("seen"))
    band_stats = materialize(
        ngrams.groupBy("lang", "length", frequency_band.alias("band")).agg(
            count("*").alias("grams"),
            count_if(col("count") == 1).alias("once"),
            count_if(col("count") == 2).alias("twice"),
        )
    )
    max_per_lang = max_ngrams // max(1, band_stats.select("lang").distinct().count())
    n1, n2 = (
        F.sum(name).over(Window.partitionBy("lang", "length"))
        for name in ("once", "twice")
    )
    cumulative_ngrams = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    )
    # The smoothing constants keep the discount between 0 and 1 when there are no rare n-grams.
    retained_bands = band_stats.withColumns(
        {"discount": (n1 + 0.5) / (n1 + 2 * n2 + 1), "as_frequent": cumulative_ngrams}
    ).where(col("as_frequent") <= max_per_lang)
    context_window = Window.partitionBy("lang", left("gram", col("length") - 1))
    terms = (
        ngrams.withColumns(
            {"total": F.sum("count").over(context_window), "band": frequency_band}
        )
        .join(prepare_join_lookup(retained_bands), ["lang", "length", "band"])
        .select("lang", "gram", expr("(count - discount) / total AS term"))
    )
    table = collect_arrow_bounded(terms, max_ngrams, "n-grams")
    languages = sorted(table["lang"].unique().to_pylist())
    return {
        lang: _to_character_model(table.filter(pc.field("lang") == lang))
        for lang in languages
    }


def _with_lower_order_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of every ``length`` with their Kneser-Ney ``count`` and raw count ``seen``."""
    highest_order = counts.select("lang", "gram", "count", col("count").alias("seen"))
    suffixes = array(*(right("gram", lit(length)) for length in range(2, order + 1)))
    lower_orders = (
        highest_order.select("lang", "seen", explode(suffixes).alias("extended"))
        .groupBy("lang", substring("extended", 2, order).alias("gram"))
        .agg(count_distinct("extended").alias("count"), F.sum("seen").alias("seen"))
    )
    return highest_order.unionByName(lower_orders).withColumn(
        "length", F.length("gram")
    )


def _to_character_model(table: pa.Table) -> CharacterModel:
    table = table.sort_by("gram")
    symbols = (
        np.array(table["gram"].to_pylist()).view(np.uint32).reshape(table.num_rows, -1)
    )
    lengths = pc.utf8_length(table["gram"]).to_numpy()
    terms = table["term"].to_numpy()
    ngram_hashes, context_hashes = np.zeros((2, table.num_rows), np.uint64)
    for length in np.unique(lengths):
        mask = lengths == length
        ngram_hashes[mask] = _hash_ngrams(symbols[mask, :length])
        context_hashes[mask] = _hash_ngrams(symbols[mask, : length - 1])
    sort_indices = np.argsort(ngram_hashes)
    context_hashes, context_ids = np.unique(context_hashes, return_inverse=True)
    backoffs = np.maximum(1 - np.bincount(context_ids, terms), np.finfo(float).eps)
    return CharacterModel(
        ngram_hashes[sort_indices], terms[sort_indices], context_hashes, backoffs
    )
