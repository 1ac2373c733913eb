"""Tests for per-document token counts. All token files are synthetic."""

import numpy as np
import pytest

from factorloom.llm.token_counts import count_tokens


def collect_token_counts(spark, path, *args) -> list[tuple]:
    rows = count_tokens(spark, str(path), *args).collect()
    return sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows)


@pytest.mark.parametrize(
    ("dtype", "block_bytes"), [("<u2", 200), (">u4", 1001), ("<u2", 1 << 20)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_bytes):
    rng = np.random.default_rng(0)
    separator = 0x0100
    expected = []
    files = {
        "a 100%.bin": [0, 0, 97, 99, 0, 3000, 5, 5, *rng.integers(0, 80, 40)],
        "b.bin": [7],
    }
    for name, lengths in files.items():
        # A read misaligned by one byte would mistake adjacent ids of 1 for the separator.
        doc_tokens = [
            [*rng.choice([1, 2, 60_000], length), separator] for length in lengths
        ]
        np.concatenate(doc_tokens).astype(dtype).tofile(tmp_path / name)
        offsets = np.cumsum([0, *map(len, doc_tokens)])
        expected += [
            (name, n, offsets[n], length, True) for n, length in enumerate(lengths)
        ]
    assert collect_token_counts(
        spark, tmp_path, separator, dtype, block_bytes
    ) == sorted(expected)


def test_unterminated_truncated_and_empty_files(spark, tmp_path):
    assert collect_token_counts(spark, tmp_path, 9) == []
    (tmp_path / "empty.bin").touch()
    (tmp_path / "half.bin").write_bytes(b"\x09")
    (tmp_path / "open.bin").write_bytes(
        np.array([1, 9, 2, 3, 4], "<u2").tobytes() + b"\x09"
    )
    (tmp_path / "none.bin").write_bytes(np.ones(6, "<u2").tobytes())
    assert collect_token_counts(spark, tmp_path, 9, "<u2", 4) == [
        ("none.bin", 0, 0, 6, False),
        ("open.bin", 0, 0, 1, True),
        ("open.bin", 1, 2, 3, False),
    ]
