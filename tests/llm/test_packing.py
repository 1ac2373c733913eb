import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from factorloom.llm.packing import Packer, Piece, assemble_sequences, pack_documents
from factorloom.llm.queries import with_piece_checksums
from factorloom.llm.tokenizer import DEFAULT_FILE
from tests.llm.corpora import documents, generate_text, with_clashing_columns


def make_pieces(lengths) -> list[Piece]:
    return [
        Piece(n, 0, size, size, memoryview(bytes(4 * size)))
        for n, size in enumerate(lengths)
    ]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window.pieces] for window in windows]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    windows = list(
        Packer(10, max_padding=10).fill(make_pieces([5, 7, 2, 6, 4]), max_open=2)
    )
    assert get_piece_lengths(windows) == [[7, 2], [6, 4], [5]]


def test_piece_is_split_to_fill_window_only_when_padding_exceeds_limit():
    windows = list(
        Packer(10, max_padding=1).fill(make_pieces([9, 6, 6, 23]), max_open=1)
    )
    assert get_piece_lengths(windows) == [[9], [6, 4], [10], [10], [2, 3]]
    assert [window.leftover for window in windows] == [False] * 4 + [True]


@pytest.mark.parametrize("sizes", [range(1, 300), [65], [1, 127, 128, 256]])
def test_open_windows_are_bounded_and_merge_leaves_at_most_one_underfilled(sizes):
    lengths = random.Random(0).choices(sizes, k=2000)
    packer = Packer(128, 2)
    windows = []
    for window in packer.fill(make_pieces(lengths), max_open=8):
        assert len(packer.open) <= 8
        windows.append(window)
    merged = list(Packer(128, 2).merge(window for window in windows if window.leftover))
    token_counts = [
        sum(piece_lengths)
        for piece_lengths in get_piece_lengths(
            [w for w in windows if not w.leftover] + merged
        )
    ]
    assert sum(token_counts) == sum(lengths) and max(token_counts) <= 128
    assert sum(count < 126 for count in token_counts) <= 1


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    rng = random.Random(0)
    rows = [(n, generate_text(rng, rng.randint(1, 150), "el")) for n in range(300)]
    rows += [
        (900, None),
        (901, ""),
        (902, generate_text(rng, 20_000)),
        (None, "no id"),
        rows[0],
        rows[0],
    ]
    packed_df = pack_documents(
        with_clashing_columns(documents(spark, rows)), 1, 256, open_windows=8
    )
    pieces = with_piece_checksums(packed_df).collect()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.length, piece.ids_crc32) == (len(ids), zlib.crc32(piece.ids))
        assert piece.length > 0 and piece.offset == len(sequences[piece.sequence_id])
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id] += ids
    assert actual == expected
    assert sum(len(ids) < 252 for ids in sequences.values()) <= 1

    assembled = assemble_sequences(packed_df, pad_id=7, length=256).collect()
    padded = {
        sequence_id: ids + [7] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    } == padded


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), 1).collect() == []
