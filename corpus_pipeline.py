"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py <data_dir> <new_output_dir>

Each stage consumes the full output of the previous one. Results are written to shared storage and
read back, so losing an executor recomputes at most part of one stage. All stages except the last
preserve their input columns, including any extra ones, and all stages accept an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from factorloom.llm.corpus import repartition_for_parallelism, read_corpus_table, stored
from factorloom.llm.language_id import LanguageIdentifier
from factorloom.llm.line_dedup import drop_repeated_lines
from factorloom.llm.mixing import assign_round_robin_weights, mix_sources
from factorloom.llm.packing import pack_documents
from factorloom.llm.queries import END_OF_DOCUMENT_ID, with_piece_checksums
from factorloom.llm.simhash import drop_near_duplicates
from factorloom.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts in unknown languages.

    Texts that are null or contain no letters are also dropped. A document can pass without a label
    or ID, but the result is empty if no document is labelled. Duplicate rows get the same outcome.
    """
    docs = repartition_for_parallelism(docs)
    return LanguageIdentifier.fit(docs).accepted(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines of 40+ characters shared by 5+ documents from all but the last such document.

    No rows are dropped, even if their text becomes empty. Rows with the same ID count as one
    document, and rows with a null ID or text are unchanged.
    """
    return drop_repeated_lines(repartition_for_parallelism(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest ID in each cluster.

    Uses three-word shingles and links documents within a Hamming distance of 3. Null and blank
    texts form one cluster. Duplicate rows are kept once, and rows with a null ID are always kept.
    """
    return drop_near_duplicates(
        repartition_for_parallelism(docs), shingle_words=3, max_distance=3
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources to round-robin weights 1, 2 and 3, repeating a document up to three times.

    Null is treated as a separate source. Texts with no words are dropped, and duplicate rows are
    counted separately.
    """
    return mix_sources(
        repartition_for_parallelism(docs), assign_round_robin_weights(docs)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return the pieces of 2048-token sequences.

    A null or empty text yields only the end-of-document token. A null ``doc_id`` is preserved.
    """
    return with_piece_checksums(
        pack_documents(repartition_for_parallelism(docs), END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output_dir", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
