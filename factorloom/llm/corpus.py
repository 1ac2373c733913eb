"""Corpus table I/O and text expressions shared across operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
    xxhash64,
)

from factorloom.sources.workspace import resolve_output_folder

# Only ASCII whitespace separates words.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame if it has too few partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def stored(
    df: DataFrame, name: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet table in shared storage and read it back.

    Like a checkpoint, the result survives executor loss. It is also compressed, supports column
    pruning and gives the optimizer accurate size statistics.
    """
    path = resolve_output_folder(df.sparkSession, name, None).path
    df.write.options(compression="zstd", **(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, for use in Python UDFs."""
    return make_valid_utf8(text()).alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish documents that share a ``doc_id``."""
    return xxhash64(text()).alias("text_hash")


def ascii_lower(column: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster, but is equivalent only for ASCII input."""
    is_ascii = octet_length(column) == length(column)
    return when(is_ascii, lower(column)).otherwise(
        translate(column, _CAPITALS, _CAPITALS.lower())
    )


def replace_text(docs: DataFrame, row: Column, new_text: Column) -> Column:
    """Set the ``text`` field of ``row`` to ``new_text``, unless ``new_text`` is null.

    ``row`` is a struct of all columns in ``docs``. If present, ``n_chars`` is updated to match.
    """
    updated_row = row.withField("text", coalesce(new_text, row["text"]))
    if "n_chars" not in docs.columns:
        return updated_row
    new_length = length(new_text).cast(docs.schema["n_chars"].dataType)
    return updated_row.withField("n_chars", coalesce(new_length, row["n_chars"]))
