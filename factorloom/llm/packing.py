"""Pack tokenized documents into fixed-length training sequences using bounded memory.

Each partition runs streaming best-fit bin packing with a fixed number of open windows (bins). A
document is added to the window with the least free capacity that can hold it. If none can, the
fullest window is emitted and a new one is opened. Only windows still open at the end of a partition
are shuffled, to be merged with those from other partitions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, concat, floor, lit, rpad, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.functions.vectors import collect_in_order
from factorloom.llm import corpus
from factorloom.llm.batches import (
    iter_text_slices,
    iter_and_release_memory,
    configure_arrow_batch_size,
)
from factorloom.llm.tokenizer import Encoder, broadcast_tokenizer

SEQUENCE_LENGTH = 2048
ID_BYTES = 4
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")),
        *((name, pa.int64()) for name in ("sequence_id", "offset")),
        ("ids", pa.binary()),
        ("leftover", pa.bool_()),
    ]
)
# This bit of a sequence id flags output of the merge stage; the higher bits hold the task index.
_MERGED_BIT = 32
_PARTITIONS_PER_MERGE = 8
_WINDOWS_PER_BATCH = 128
# Small Parquet pages let the merge stage skip to the leftover rows at the end of each file.
_SHORT_PAGES = {"parquet.page.row.count.limit": "256"}


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: memoryview

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return (
            Piece(self.doc_id, self.start, length, self.doc_tokens, head),
            Piece(
                self.doc_id,
                self.start + length,
                self.length - length,
                self.doc_tokens,
                tail,
            ),
        )


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= piece.length


@dataclass
class Packer:
    """Best-fit bin packer. Keeps open windows sorted fullest first and yields them as they close."""

    length: int
    max_padding: int
    open: list[Window] = field(default_factory=list)

    def place(self, piece: Piece, max_open: int) -> Iterator[Window]:
        while piece.length > self.length:
            head, piece = piece.cut(self.length)
            yield Window(0, [head])
        while (
            best_fit_index := bisect_left(
                self.open, piece.length, key=_get_free_capacity
            )
        ) == len(self.open):
            if len(self.open) < max_open or piece.length == self.length:
                self.open.append(Window(self.length))
                continue
            fullest = self.open.pop(0)
            if fullest.free > self.max_padding:
                head, piece = piece.cut(fullest.free)
                fullest.add(head)
            yield fullest
        window = self.open.pop(best_fit_index)
        window.add(piece)
        if window.free:
            insort(self.open, window, key=_get_free_capacity)
        else:
            yield window

    def fill(self, documents: Iterable[Piece], max_open: int) -> Iterator[Window]:
        for document in documents:
            yield from self.place(document, max_open)
        for window in self.open:
            yield Window(
                window.free, window.pieces, leftover=window.free > self.max_padding
            )

    def merge(self, leftovers: Iterable[Window]) -> Iterator[Window]:
        """Repack the emptiest window's pieces into the others until at most one remains open."""
        self.open = sorted(leftovers, key=_get_free_capacity)
        while len(self.open) > 1:
            for piece in self.open.pop().pieces:
                yield from self.place(piece, max_open=1)
        yield from self.open


_get_free_capacity = attrgetter("free")


def pack_documents(
    docs: DataFrame,
    eos_id: int,
    length: int = SEQUENCE_LENGTH,
    open_windows: int = 64,
    max_padding: int | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack into sequences of up to ``length``.

    A document is split if it exceeds the sequence length, or to fill a window that would otherwise
    need more than ``max_padding`` padding tokens (default: 1/64 of ``length``). Only the last
    sequence of each merge group of eight partitions can exceed this limit.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence, and the token ``ids`` as
    little-endian unsigned 32-bit integers.

    Null or empty text is encoded as just ``eos_id``. Every row is packed, including duplicates and
    rows with a null ``doc_id``. Best-fit ties go to the least recently updated window.
    Other columns are never read. Empty input gives empty output.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("the length and the number of open windows must be positive")
    max_padding = length // 64 if max_padding is None else max_padding
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_batches(batches, Encoder(*tokenizer.value), eos_id)
        windows = Packer(length, max_padding).fill(documents, open_windows)
        first_sequence_id = TaskContext.get().partitionId() << _MERGED_BIT + 1
        return iter_and_release_memory(_windows_to_batches(windows, first_sequence_id))

    def merge_leftovers(key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        windows = Packer(length, max_padding).merge(_pieces_to_windows(pieces, length))
        first_sequence_id = (2 * key[0].as_py() + 1) << _MERGED_BIT
        return pa.Table.from_batches(
            _windows_to_batches(windows, first_sequence_id), _PIECE_SCHEMA
        )

    schema = from_arrow_schema(_PIECE_SCHEMA)
    texts = docs.select(corpus.doc_id(), corpus.valid_utf8_text())
    pieces = corpus.stored(
        texts.mapInArrow(pack_partition, schema), "pieces", _SHORT_PAGES
    )
    partition_id = shiftright("sequence_id", _MERGED_BIT + 1)
    merged = (
        pieces.where("leftover")
        .withColumn("merge", floor(partition_id / _PARTITIONS_PER_MERGE))
        .groupBy("merge")
        .applyInArrow(merge_leftovers, schema)
    )
    return pieces.where(~col("leftover")).unionByName(merged).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``length`` and ``piece_lengths``."""
    ordered_pieces = collect_in_order("ids", "offset")
    token_ids = aggregate(
        ordered_pieces, lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return pieces.groupBy("sequence_id").agg(
        rpad(token_ids, length * ID_BYTES, padding).alias("ids"),
        collect_in_order("length", "offset").alias("piece_lengths"),
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_text_slices(batch["text"]):
            token_ids, offsets = encoder.encode(texts)
            token_ids = np.insert(token_ids, offsets[1:], eos_id).astype(
                "<u4", copy=False
            )
            for start, stop in pairwise((offsets + np.arange(len(offsets))).tolist()):
                doc_token_ids = memoryview(token_ids[start:stop].tobytes())
                yield Piece(next(doc_ids), 0, stop - start, stop - start, doc_token_ids)


def _windows_to_batches(
    windows: Iterable[Window], first_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(
        enumerate(windows, first_sequence_id), _WINDOWS_PER_BATCH
    ):
        rows = []
        for sequence_id, window in window_batch:
            offset = 0
            for piece in window.pieces:
                rows.append(
                    (
                        *piece[:-1],
                        sequence_id,
                        offset,
                        bytes(piece.ids),
                        window.leftover,
                    )
                )
                offset += piece.length
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)


def _pieces_to_windows(pieces: pa.Table, length: int) -> Iterator[Window]:
    rows = sorted(pieces.to_pylist(), key=itemgetter("sequence_id", "offset"))
    for _, sequence_rows in groupby(rows, itemgetter("sequence_id")):
        window = Window(length)
        for row in sequence_rows:
            window.add(
                Piece(
                    *(row[name] for name in Piece._fields[:-1]), memoryview(row["ids"])
                )
            )
        yield window
