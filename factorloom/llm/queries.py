"""Queries that apply the corpus operators to the stored tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from factorloom.llm.corpus import repartition_for_parallelism, read_corpus_table
from factorloom.llm.embedding_dedup import find_near_duplicate_vectors
from factorloom.llm.language_id import LanguageIdentifier
from factorloom.llm.line_dedup import LineIndex
from factorloom.llm.mixing import assign_round_robin_weights, plan_mix
from factorloom.llm.packing import pack_documents
from factorloom.llm.quality import score_quality
from factorloom.llm.sharding import assign_shards, make_shard_names
from factorloom.llm.simhash import find_near_duplicate_groups
from factorloom.llm.top_k_search import quantize, find_top_inner_products

SHARDS = 256
END_OF_DOCUMENT_ID = 1


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from all classifier training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's lookup table slot and assigned shard."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return assign_shards(docs, make_shard_names(SHARDS)).select(
        "doc_id", "slot", "shard"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, using round-robin source weights 1, 2 and 3."""
    weights = assign_round_robin_weights(
        read_corpus_table(spark, data_dir, "documents")
    )
    return plan_mix(_read_documents(spark, data_dir), weights).drop("repeats", "key")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    pieces = pack_documents(_read_documents(spark, data_dir), END_OF_DOCUMENT_ID)
    return with_piece_checksums(pieces).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the held-out split."""
    docs = _read_documents(spark, data_dir)
    identifier = LanguageIdentifier.fit(docs.where(~is_held_out()))
    predictions = identifier.identify(
        docs.select("doc_id", is_held_out().alias("held_out"), "text")
    )
    return predictions.drop("text")


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of its remaining text."""
    docs = _read_documents(spark, data_dir)
    report = LineIndex.build(docs).report(docs)
    return report.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product matches for each vector whose id is a multiple of 50."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return find_top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95 and its near-duplicate group."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    scored = score_quality(_read_documents(spark, data_dir), labels)
    held_out = is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "strength")
