"""Count tokens per document in flat token files that have no index.

Each file is a raw sequence of fixed-width token ids, with a separator id terminating each document.
Tasks read the file in blocks and locate separators with a single vectorised comparison. A prefix
scan over the block summaries then gives each block the number of preceding documents and the start
offset of its first document, which may begin any number of blocks earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
)

from factorloom.llm.corpus import stored
from factorloom.operators.reuse import materialize

BLOCK_BYTES = 8 << 20
_BLOCKS_PER_TASK = 32
_SCAN_SCHEMA = (
    "file string, block bigint, file_tokens bigint, n_ends bigint, last_end bigint, "
    "ends array<bigint>"
)


def resolve_file_system(hadoop_path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path (local, HDFS, S3 or GCS) to an Arrow file system and path."""
    uri = quote(hadoop_path, safe="/:@")
    return FileSystem.from_uri(f"s3:{uri[4:]}" if uri.startswith("s3a:") else uri)


def count_tokens(
    spark: SparkSession,
    path: str,
    separator_id: int,
    dtype: str = "<u2",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count the tokens of each document at ``path``, which may be a file, directory or glob.

    Returns one row per document with ``file``, ``doc_no`` (0-based within the file), ``start``
    (token offset in the file), ``n_tokens`` (excluding the separator) and ``terminated``.

    Consecutive separators produce an empty document, and duplicate documents are kept. Tokens after
    the last separator form a document with ``terminated`` set to false. Empty files and directories
    produce no rows, and trailing bytes that do not form a complete token id are ignored.
    """
    token_dtype = np.dtype(dtype)
    tokens_per_block = max(1, block_bytes // token_dtype.itemsize)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                start = block["block"] * tokens_per_block
                size = min(tokens_per_block, block["file_tokens"] - start)
                fs, file_path = resolve_file_system(block["file"])
                with fs.open_input_file(file_path) as stream:
                    data = stream.read_at(
                        size * token_dtype.itemsize, start * token_dtype.itemsize
                    )
                token_ids = np.frombuffer(data, token_dtype, size)
                doc_ends = start + np.flatnonzero(token_ids == separator_id)
                if (
                    start + size == block["file_tokens"]
                    and token_ids[-1] != separator_id
                ):
                    doc_ends = np.append(doc_ends, block["file_tokens"])
                yield (
                    batch[i : i + 1]
                    .append_column("n_ends", pa.array([len(doc_ends)]))
                    .append_column(
                        "last_end", pa.array([doc_ends[-1] if len(doc_ends) else -1])
                    )
                    .append_column("ends", pa.array([doc_ends]))
                )

    blocks_df = _blocks(spark, path, token_dtype.itemsize, tokens_per_block)
    return _merge_block_scans(
        stored(blocks_df.mapInArrow(scan_blocks, _SCAN_SCHEMA), "separators")
    )


def _blocks(
    spark: SparkSession, path: str, id_bytes: int, tokens_per_block: int
) -> DataFrame:
    """List the files without reading their contents and distribute their blocks across tasks."""
    listing_df = spark.read.format("binaryFile").load(path)
    files_df = materialize(
        listing_df.where(col("length") >= id_bytes)
        .select(
            col("path").alias("file"), expr(f"length div {id_bytes} AS file_tokens")
        )
        .withColumn("blocks", F.ceil(col("file_tokens") / tokens_per_block))
    )
    num_blocks = files_df.agg(F.sum("blocks")).first()[0] or 1
    num_tasks = max(
        ceil(num_blocks / _BLOCKS_PER_TASK),
        min(num_blocks, spark.sparkContext.defaultParallelism),
    )
    block_index = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    return files_df.select("file", block_index, "file_tokens").repartition(num_tasks)


def _merge_block_scans(scans_df: DataFrame) -> DataFrame:
    """Merge the per-block scan results into one row per document.

    The prefix scan processes only two summary values per block, not the separator offset arrays.
    """
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = scans_df.select(
        "file",
        "block",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("docs_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, F.size("ends"))
    spans = arrays_zip(previous_ends.alias("previous"), col("ends").alias("end"))
    start = col("span.previous") + 1
    end = col("span.end")
    return (
        scans_df.join(offsets_df, ["file", "block"])
        .select(
            "file",
            "file_tokens",
            "docs_before",
            posexplode(spans).alias("index", "span"),
        )
        .select(
            "file",
            (col("docs_before") + col("index")).alias("doc_no"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < col("file_tokens")).alias("terminated"),
        )
    )
