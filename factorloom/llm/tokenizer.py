"""Encode batches of text to token ids using a ``tokenizers`` JSON definition.

Byte-level BPE never merges across word boundaries, and most words in a batch are repeated. Each
distinct word is therefore encoded once, using the faster ``tiktoken`` with the same vocabulary.
Oversized words and other tokenizer types fall back to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from factorloom.llm.batches import lengths_to_offsets, get_bytes_and_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
# Regex used by the byte-level pre-tokenizer to split text before applying merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Encoding time in ``tiktoken`` is quadratic in the word length.
_MAX_WORD_BYTES = 512


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the ``Encoder`` arguments so that executors do not need the tokenizer file.

    ``path`` defaults to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory.
    """
    file_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    definition = file_path.read_text(encoding="utf-8")
    config = json.loads(definition)
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    return spark.sparkContext.broadcast(
        (definition, _extract_byte_ranks(config), special_ids)
    )


def _extract_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        == (False, True)
        and not any(model.get(option) for option in unsupported_options)
        and all(
            token["special"]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    # The file stores printable bytes as is and maps the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if len(token) == 1
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    if len(ranks) < 256 or merged_ids != sorted(merged_ids):
        return None
    return ranks | {
        t.translate(byte_decoder).encode("latin-1"): n
        for t, n in zip(merged_tokens, merged_ids)
    }


class Encoder:
    """Batch text encoder that does not add special tokens.

    Special token strings in the input are encoded as special tokens unless ``plain_text`` is set.
    """

    def __init__(
        self,
        definition: str,
        ranks: dict[bytes, int] | None,
        special_ids: dict[str, int],
        plain_text: bool = False,
    ):
        self._definition = definition
        self._plain_text = plain_text
        self._tokenizer = self._by_ranks = None
        if ranks:
            special_ids = {} if plain_text else special_ids
            self._by_ranks = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special_ids,
            )
            vocab = ranks | {
                token.encode(): token_id for token, token_id in special_ids.items()
            }
            self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
            self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        if self._by_ranks is None:
            ids = [self._encode_whole(text) for text in texts.to_pylist()]
            return _concat_token_ids(ids), lengths_to_offsets(
                np.array([len(seq) for seq in ids])
            )
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words, batching them into one call where concatenation preserves their boundaries."""
        data, offsets = get_bytes_and_offsets(words)
        oversized_indices = np.flatnonzero(np.diff(offsets) > _MAX_WORD_BYTES)
        is_chunk_boundary = ~_word_end_mask(data)[offsets]
        is_chunk_boundary[oversized_indices] = is_chunk_boundary[
            oversized_indices + 1
        ] = True
        id_chunks = []
        for start, end in pairwise(np.flatnonzero(is_chunk_boundary).tolist()):
            chunk = data[offsets[start] : offsets[end]].tobytes()
            if end == start + 1 and len(chunk) > _MAX_WORD_BYTES:
                id_chunks.append(self._encode_whole(chunk.decode()))
            else:
                id_chunks.append(
                    self._by_ranks.encode_to_numpy(
                        chunk.decode(), allowed_special="all"
                    )
                )
        ids = _concat_token_ids(id_chunks)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_whole(self, text: str) -> np.ndarray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = self._plain_text
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _concat_token_ids(id_chunks: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint32), *id_chunks])


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` of spaces and newlines known to follow a word.

    Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3, so characters with these lead
    bytes are never treated as the end of a word.
    """
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    mask[2:-1] &= data[:-2] != 0xC2
    mask[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return mask
