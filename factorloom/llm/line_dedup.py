"""Incremental, reversible deduplication of lines repeated across many documents.

A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. A key of
at least ``min_chars`` code points counts as repeated once it appears in ``min_documents``
documents. Its lines are then retained only in the ``keeper``, the one with the largest ``doc_id``.

Exact reference counts are maintained for every key. Sharded cuckoo filters of the currently
repeated keys act as a prefilter, so few other lines reach the exact lookup. The counts determine
when a key is inserted into or deleted from its filter, and are used to rebuild full filters.
Stored texts are never modified, so deleting a document restores the lines dropped because of it.

A null or empty text is treated as one empty line. Rows with the same ``doc_id`` count as one
document, and each is cleaned. Rows with a null id are not indexed and pass through unchanged, as
do other columns regardless of their names. Empty input produces an empty index and result.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from factorloom.llm import corpus
from factorloom.llm.cuckoo import CuckooFilter, FilterFullError
from factorloom.llm.hot_keys import get_target_group_size, skew_aware_join, salt_groups
from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.reuse import materialize
from factorloom.operators.skew import max_group_rows
from factorloom.sources.files import Folder
from factorloom.sources.versions import VersionStore

_KEY_BYTES = 16
_MIN_SHARDS = 16
_TABLES = ("references", "counts", "filters")
_SETTINGS_FILE = "settings.json"
_FILTER_SCHEMA = "shard bigint, slots binary"


@dataclass(frozen=True)
class LineRule:
    min_chars: int = 40
    min_documents: int = 5


@dataclass(frozen=True)
class LineIndex:
    """Immutable line index over a set of documents. Each update returns a new index.

    ``references`` has one row per key and document, with the matching line numbers. ``counts``
    has each key's ``n_documents`` and ``keeper``. ``filters`` has the ``slots`` of each shard.
    Keys are stored as SHA-256 digests truncated to 128 bits.
    """

    rule: LineRule
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, rule: LineRule = LineRule(), shards: int | None = None
    ):
        """Index the documents. Increase ``shards`` if the index is expected to grow substantially."""
        references = corpus.stored(
            _build_line_references(docs, rule), "line-references"
        )
        if shards is None:
            max_repeated_keys = references.count() / rule.min_documents
            shards = max(
                _MIN_SHARDS, ceil(max_repeated_keys / max_group_rows(docs.sparkSession))
            )
        counts = corpus.stored(_count_documents_per_line(references), "line-counts")
        repeated = counts.where(col("n_documents") >= rule.min_documents)
        filters = materialize(
            _build_shard_filters(repeated.withColumn("shard", _shard_id(shards)))
        )
        return cls(rule, shards, references, counts, filters)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Upsert documents, replacing any indexed document with the same ``doc_id``."""
        index = self.delete(docs)
        new_references = corpus.stored(
            _build_line_references(docs, self.rule), "line-references"
        )
        increments = _count_documents_per_line(new_references).toDF(
            "key", "change", "new_keeper"
        )
        changes = increments.join(index._counts_of(increments), "key", "left")
        changes = changes.withColumn("keeper", greatest("keeper", "new_keeper"))
        return index._changed(index.references.unionByName(new_references), changes)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored."""
        ids = prepare_join_lookup(docs.select(corpus.doc_id()).distinct())
        decrements = materialize(
            _count_documents_per_line(self.references.join(ids, "doc_id", "left_semi"))
        )
        if decrements.isEmpty():
            return self
        decrements = decrements.select("key", (-col("n_documents")).alias("change"))
        references = self.references.join(ids, "doc_id", "left_anti")
        affected_refs = references.join(
            prepare_join_lookup(decrements.select("key")), "key", "left_semi"
        )
        keepers = affected_refs.groupBy("key").agg(F.max("doc_id").alias("keeper"))
        changes = decrements.join(self._counts_of(decrements).drop("keeper"), "key")
        return self._changed(references, changes.join(keepers, "key", "left"))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the original ``n_lines``, ``n_dropped`` and the cleaned ``text``."""
        return self._with_new_text(docs.select(corpus.doc_id(), corpus.text())).select(
            "doc_id",
            size(_split_lines(col("row.text"))).cast("bigint").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
            coalesce("new_text", "row.text").alias("text"),
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove repeated lines from each row. Documents not in the index are left unchanged."""
        row = corpus.replace_text(docs, col("row"), col("new_text"))
        return self._with_new_text(docs).select(row.alias("row")).select("row.*")

    def save(self, path: str) -> None:
        """Publish a full snapshot of the index as the latest version under ``path``."""
        with VersionStore(
            Folder(self.counts.sparkSession, path)
        ).publishing() as folder:
            for name in _TABLES:
                getattr(self, name).write.parquet(folder.child(name).path)
            settings = {"rule": asdict(self.rule), "shards": self.shards}
            folder.write_text(_SETTINGS_FILE, json.dumps(settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        version = VersionStore(Folder(spark, path)).latest()
        if version is None:
            raise FileNotFoundError(f"no line index has been saved in {path}")
        settings = json.loads(version.folder.read_text(_SETTINGS_FILE))
        tables = (
            spark.read.parquet(version.folder.child(name).path) for name in _TABLES
        )
        return cls(LineRule(**settings["rule"]), settings["shards"], *tables)

    def _counts_of(self, keys: DataFrame) -> DataFrame:
        return self.counts.join(
            prepare_join_lookup(keys.select("key")), "key", "left_semi"
        )

    def _changed(self, references: DataFrame, changes: DataFrame) -> LineIndex:
        """Apply each key's ``change`` to its count. Unaffected counts are not rewritten."""
        old_count = coalesce("n_documents", lit(0))
        min_documents = self.rule.min_documents
        new_count = old_count + col("change")
        changes = corpus.stored(
            changes.select(
                "key",
                new_count.alias("n_documents"),
                "keeper",
                (old_count >= min_documents).alias("was_repeated"),
                (new_count >= min_documents).alias("is_repeated"),
            ),
            "line-counts",
        )
        updated_counts = changes.where(col("n_documents") > 0).select(
            *self.counts.columns
        )
        counts = self.counts.join(changes, "key", "left_anti").unionByName(
            updated_counts
        )
        filter_updates = changes.where(col("was_repeated") != col("is_repeated"))
        shard = _shard_id(self.shards).alias("shard")
        filters = materialize(
            filter_updates.select(shard, "key", "is_repeated")
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(_update_filter, _FILTER_SCHEMA)
        )
        full_shards = filters.where(isnull("slots")).select("shard")
        if not full_shards.isEmpty():
            repeated = counts.where(col("n_documents") >= min_documents).select(
                shard, "key"
            )
            rebuilt = _build_shard_filters(
                repeated.join(full_shards, "shard", "left_semi")
            )
            filters = materialize(filters.dropna().unionByName(rebuilt))
        return replace(self, references=references, counts=counts, filters=filters)

    def _dropped_lines(self) -> DataFrame:
        """Return the line numbers to drop from each document.

        Each shard's references are salted before probing its filter, since a line that appears in
        most documents would otherwise cause skew.
        """
        spark = self.counts.sparkSession
        sharded = self.references.withColumn("shard", _shard_id(self.shards))
        probes = salt_groups(
            sharded, ["shard"], "doc_id", get_target_group_size(spark, sharded.count())
        )
        filters = materialize(probes.select("shard", "part").distinct()).join(
            self.filters, "shard"
        )
        candidates = materialize(
            probes.groupBy("shard", "part")
            .cogroup(
                filters.toDF("in_shard", "in_part", "slots").groupBy(
                    "in_shard", "in_part"
                )
            )
            .applyInArrow(_probe_filter, probes.schema)
        )
        repeated = self.counts.where(col("n_documents") >= self.rule.min_documents)
        return (
            skew_aware_join(candidates, materialize(repeated), "key", "n_documents")
            .where(col("doc_id") != col("keeper"))
            .select("doc_id", inline("lines"))
            .groupBy("doc_id", "text_hash")
            .agg(collect_list("line_no").alias("dropped"))
        )

    def _with_new_text(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` with ``dropped`` line numbers and ``new_text``, null if unchanged."""
        keyed_docs = docs.select(
            corpus.doc_id(), corpus.text_hash(), struct("*").alias("row")
        )
        lines = when(isnotnull("dropped"), _split_lines(col("row.text")))
        retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        retained_lines = transform(
            retained_indices, lambda line_no: col("lines")[line_no]
        )
        return (
            keyed_docs.join(self._dropped_lines(), ["doc_id", "text_hash"], "left")
            .withColumn("lines", lines)
            .withColumn("new_text", array_join(retained_lines, "\n"))
        )


def drop_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Build a line index over the documents and remove their repeated lines."""
    return LineIndex.build(docs, rule).clean(docs)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _shard_id(shards: int) -> Column:
    return pmod(xxhash64("key"), lit(shards))


def _build_line_references(docs: DataFrame, rule: LineRule) -> DataFrame:
    stripped = btrim("line", lit(corpus.WHITESPACE))
    digest = unhex(sha2(corpus.ascii_lower(col("line")), 256))
    return (
        docs.where(isnotnull("doc_id"))
        .select(corpus.doc_id(), corpus.text_hash(), corpus.text())
        .select(
            "doc_id",
            "text_hash",
            posexplode(_split_lines(col("text"))).alias("line_no", "line"),
        )
        .withColumn("line", stripped)
        .where(length("line") >= rule.min_chars)
        .groupBy(substring(digest, 1, _KEY_BYTES).alias("key"), "doc_id")
        .agg(collect_set(struct("text_hash", "line_no")).alias("lines"))
    )


def _count_documents_per_line(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )


def _extract_key_hashes(table: pa.Table) -> np.ndarray:
    keys = b"".join(table["key"].to_pylist())
    return np.frombuffer(keys, "<i8")[:: _KEY_BYTES // 8]


def _make_filter_row(shard: pa.Scalar, slots: bytes | None) -> pa.Table:
    return pa.table({"shard": [shard.as_py()], "slots": pa.array([slots], pa.binary())})


def _build_shard_filter(key: tuple[pa.Scalar], keys: pa.Table) -> pa.Table:
    return _make_filter_row(
        key[0], CuckooFilter.holding(np.sort(_extract_key_hashes(keys))).to_bytes()
    )


def _build_shard_filters(keys: DataFrame) -> DataFrame:
    return (
        keys.select("shard", "key")
        .groupBy("shard")
        .applyInArrow(_build_shard_filter, _FILTER_SCHEMA)
    )


def _update_filter(
    key: tuple[pa.Scalar], crossing: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply key deletes and inserts to a shard's filter. Return null ``slots`` if it overflows."""
    if not stored.num_rows:
        return _build_shard_filter(key, crossing)
    hashes = _extract_key_hashes(crossing)
    is_insert = crossing["is_repeated"].to_numpy()
    shard_filter = CuckooFilter(stored["slots"][0].as_py())
    try:
        shard_filter.delete(np.sort(hashes[~is_insert]))
        shard_filter.insert(np.sort(hashes[is_insert]))
    except FilterFullError:
        return _make_filter_row(key[0], None)
    return _make_filter_row(key[0], shard_filter.to_bytes())


def _probe_filter(probes: pa.Table, stored: pa.Table) -> pa.Table:
    if not stored.num_rows:
        return probes[:0]
    return probes.filter(
        CuckooFilter(stored["slots"][0].as_py()).contains(_extract_key_hashes(probes))
    )
