"""Surface features that distinguish prose from lists, markup, all-caps and repetitive text.

Every feature is in [0, 1], is computed over the full text and requires no vocabulary.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from factorloom.functions.vectors import from_matrix
from factorloom.llm.batches import (
    dictionary_encode_lists,
    segment_sums,
    get_bytes_and_offsets,
    iter_text_slices,
)

# Byte classes for the ratio features. Each byte is counted in the first class that contains it.
_BYTE_CLASSES = {
    "letters": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" ",
    "line_breaks": b"\n",
    "stops_and_commas": b".,",
    "other_punctuation": b"!?:;'\"()-",
    "symbols": bytes(range(0x80)),
}
FEATURES = [
    *_BYTE_CLASSES,
    "shortness",
    "word_length",
    "words_without_letters",
    "repeated_words",
    "commonest_word",
    "repeated_word_triples",
    "repeated_lines",
    "unfinished_lines",
]


def text_features(text: Column) -> Column:
    """Compute the ``FEATURES`` array for a non-null text column."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return from_matrix(
            np.vstack(
                [
                    build_feature_matrix(text_slice)
                    for text_slice in iter_text_slices(texts)
                ]
            )
        )

    return extract_features(text)


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    trimmed = pc.ascii_trim_whitespace(texts)
    features = (
        _compute_byte_ratios(texts)
        | _compute_word_features(trimmed)
        | _compute_line_features(trimmed)
    )
    return np.column_stack([features[name] for name in FEATURES])


def _compute_byte_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    classes = list(_BYTE_CLASSES.values())
    class_lookup = bytes(
        next(i for i, byte_class in enumerate(classes) if byte in byte_class)
        for byte in range(256)
    )
    data, offsets = get_bytes_and_offsets(texts)
    byte_lengths = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * len(classes), byte_lengths)
    bin_indices += np.frombuffer(data.tobytes().translate(class_lookup), np.uint8)
    counts = np.bincount(bin_indices, minlength=len(texts) * len(classes)).reshape(
        -1, len(classes)
    )
    return dict(zip(_BYTE_CLASSES, counts.T / np.maximum(byte_lengths, 1)))


def _compute_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, word_ids, offsets = dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    word_counts = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    repeats, max_repeats = _count_repeats(text_indices, word_ids, len(texts))
    ids_u32 = word_ids.astype(np.uint32)
    trigram_hashes = (
        ids_u32[:-2] * np.uint32(0x9E3779B1)
        + ids_u32[1:-1] * np.uint32(0x85EBCA77)
        + ids_u32[2:]
    )
    in_same_text = text_indices[:-2] == text_indices[2:]
    repeated_trigrams, _ = _count_repeats(
        text_indices[2:][in_same_text], trigram_hashes[in_same_text], len(texts)
    )
    has_letter = pc.match_substring_regex(words, r"\pL")
    mean_length = _mean(pc.utf8_length(words), word_ids, offsets)
    return {
        "shortness": 1 / np.sqrt(word_counts),
        "word_length": mean_length / (mean_length + 5),
        "words_without_letters": 1 - _mean(has_letter, word_ids, offsets),
        "repeated_words": repeats / word_counts,
        "commonest_word": max_repeats / word_counts,
        "repeated_word_triples": repeated_trigrams / word_counts,
    }


def _compute_line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, line_ids, offsets = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    line_counts = np.diff(offsets)
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
    is_terminated = pc.is_in(last_chars, pa.array(["", *'.?!"。'], last_chars.type))
    has_text = pc.binary_length(last_chars).to_numpy()[line_ids] > 0
    text_indices = np.repeat(np.arange(len(texts)), line_counts)
    return {
        "repeated_lines": _count_repeats(
            text_indices[has_text], line_ids[has_text], len(texts)
        )[0]
        / line_counts,
        "unfinished_lines": 1 - _mean(is_terminated, line_ids, offsets),
    }


def _mean(
    item_values: pa.Array, item_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return segment_sums(
        item_values.cast(pa.float64()).to_numpy()[item_ids], offsets
    ) / np.diff(offsets)


def _count_repeats(
    text_indices: np.ndarray, item_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum per-item repeat counts, excluding first occurrences."""
    pairs, counts = np.unique(text_indices << 32 | item_ids, return_counts=True)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, pairs >> 32, counts - 1)
    return np.bincount(pairs >> 32, counts - 1, num_texts), max_repeats
