"""Document-level language identification that rejects texts matching no trained language.

Each text is assigned the language whose Kneser-Ney model gives the lowest cross-entropy. A tenth
of the labelled texts is held out to estimate the mean and variance of in-language cross-entropy.
By Cantelli's inequality, a threshold of ``sqrt(1 / rate - 1)`` standard deviations above the mean
gives a false rejection rate of at most ``rate``, regardless of the distribution.

Texts that are null or contain no letters are labelled ``und`` and rejected, as are all texts if no
language was trained. Ties go to the language that sorts first. Duplicate rows are each counted and
scored. Predictions use only ``text``, and empty input returns an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import inf, sqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    transform,
    when,
)

from factorloom.functions.vectors import array_literal, from_matrix, total
from factorloom.llm import corpus, kneser_ney
from factorloom.llm.batches import (
    iter_text_slices,
    iter_and_release_memory,
    configure_arrow_batch_size,
)
from factorloom.operators.bounded import collect_bounded, prepare_join_lookup
from factorloom.operators.reuse import materialize

UNDETERMINED = "und"
_CALIBRATION_FOLDS = 10
# With fewer calibration texts than this, the variance is unknown and no rejection threshold is set.
_MIN_CALIBRATION_TEXTS = 10
_MIN_DEVIATION_BITS = 0.02
# Text length, in symbols, at which sampling variance equals the variance between long texts.
_SHORT_TEXT_SYMBOLS = 200


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a calibrated rejection threshold.

    ``usual_bits`` is the mean cross-entropy per language, and ``margin_bits`` is how far a long
    text may exceed it before being rejected.
    """

    languages: list[str]
    models: Broadcast
    order: int
    usual_bits: list[float | None]
    margin_bits: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        false_rejection_rate: float = 0.01,
        max_ngrams: int = 1_000_000,
    ) -> LanguageIdentifier:
        """Train on the ``text`` of all rows with a non-null ``lang``.

        ``max_ngrams`` bounds the size of the broadcast models, at up to 32 bytes per n-gram.
        """
        if order < 2 or not 0 < false_rejection_rate < 1:
            raise ValueError(
                "the order must be at least 2, and the rate between 0 and 1"
            )
        # Duplicate texts hash to the same fold, so training data cannot leak into calibration.
        is_holdout = pmod(corpus.text_hash(), lit(_CALIBRATION_FOLDS)) == 0
        labelled = docs.where(isnotnull("lang")).select(
            col("lang").cast("string"),
            is_holdout.alias("reserved"),
            corpus.valid_utf8_text(),
        )
        models = kneser_ney.fit_character_models(
            _count_training_ngrams(labelled, order), order, max_ngrams
        )
        broadcast_models = docs.sparkSession.sparkContext.broadcast(
            [tuple(m) for m in models.values()]
        )
        uncalibrated = cls(
            list(models), broadcast_models, order, [None] * len(models), inf
        )
        return uncalibrated._calibrated(
            labelled.where("reserved"), false_rejection_rate
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the following prediction columns, overwriting existing columns of the same name.

        - ``lang_pred``: the most likely language, even for a rejected text, or ``und``.
        - ``score``: its posterior probability times a goodness-of-fit factor that is 1 for a
          typical text and 1/2 at the rejection threshold; 0 for ``und``.
        - ``bits``: the cross-entropy per symbol under that language.
        - ``rejected``: whether the text matches no trained language.
        """
        predictions = self._verdicts(docs)
        output_cols = ["lang_pred", "score", "bits", "rejected"]
        row = col("row")
        for name in output_cols:
            row = row.withField(name, col(name))
        return predictions.select(row.alias("row")).select("row.*")

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows and return the rest unchanged."""
        return self._verdicts(docs).where(~col("rejected")).select("row.*")

    def _measured(self, docs: DataFrame) -> DataFrame:
        """Return each input ``row`` with its ``n_symbols`` and per-language ``entropies``."""
        configure_arrow_batch_size(docs.sparkSession)
        broadcast_models, order = self.models, self.order

        def score_batch(texts: pa.Array) -> pa.Array:
            models = [kneser_ney.CharacterModel(*m) for m in broadcast_models.value]
            results = []
            for text_slice in iter_text_slices(texts):
                n_symbols, bits = kneser_ney.compute_cross_entropies(
                    models, text_slice, order
                )
                columns = [pa.array(n_symbols), from_matrix(bits)]
                results.append(
                    pa.StructArray.from_arrays(columns, ["n_symbols", "entropies"])
                )
            return pa.concat_arrays(results)

        @arrow_udf("n_symbols bigint, entropies array<double>")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return iter_and_release_memory(map(score_batch, batches))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        scores = score_texts.asNondeterministic()(corpus.valid_utf8_text()).alias(
            "measures"
        )
        return docs.select(struct("*").alias("row"), scores).select("row", "measures.*")

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        n_symbols = col("n_symbols")
        bits = col("bits")
        best_index = array_position("entropies", bits).cast("int") - 1
        odds = transform(
            "entropies", lambda entropy: F.pow(2.0, (bits - entropy) * n_symbols)
        )
        mean_bits = get(array_literal(self.usual_bits, "double"), best_index)
        excess = greatest(bits - mean_bits, lit(0.0))
        excess_ratio = excess / (self.margin_bits * F.sqrt(_relative_variance()))
        language = get(array_literal(self.languages, "string"), best_index)
        scored = self._measured(docs)
        return scored.withColumn(
            "bits", when(n_symbols > 0, array_min("entropies"))
        ).select(
            "row",
            coalesce(language, lit(UNDETERMINED)).alias("lang_pred"),
            when(bits.isNull(), 0.0)
            .otherwise(1 / total(odds) / (1 + excess_ratio**2))
            .alias("score"),
            bits,
            (bits.isNull() | (excess_ratio > 1)).alias("rejected"),
        )

    def _calibrated(self, holdout: DataFrame, rate: float) -> LanguageIdentifier:
        label_position = array_position(
            array_literal(self.languages, "string"), col("row.lang")
        )
        bits = get("entropies", label_position.cast("int") - 1)
        weight = 1 / _relative_variance()
        mean = F.sum(weight * bits) / F.sum(weight)
        moments = (
            self._measured(holdout)
            .where((col("n_symbols") > 0) & (label_position > 0))
            .groupBy("row.lang")
            .agg(
                count("*").alias("texts"),
                mean.alias("mean"),
                (F.sum(weight * bits**2) - F.sum(weight) * mean**2).alias("squares"),
            )
        )
        rows = sorted(collect_bounded(moments, len(self.languages), "languages"))
        degrees_of_freedom = sum(row.texts - 1 for row in rows)
        if degrees_of_freedom < _MIN_CALIBRATION_TEXTS:
            return self
        variance = max(
            sum(row.squares for row in rows) / degrees_of_freedom,
            _MIN_DEVIATION_BITS**2,
        )
        means = {row.lang: row.mean for row in rows if row.texts > 1}
        mean_bits = [means.get(language) for language in self.languages]
        return replace(
            self, usual_bits=mean_bits, margin_bits=sqrt(variance * (1 / rate - 1))
        )


def _relative_variance() -> Column:
    return 1 + _SHORT_TEXT_SYMBOLS / greatest("n_symbols", lit(1))


def _count_training_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count training n-grams, falling back to the holdout set for languages that have none."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, is_holdout in set(zip(batch["lang"], batch["reserved"])):
                group = batch.filter(
                    (pc.field("lang") == lang) & (pc.field("reserved") == is_holdout)
                )
                for texts in iter_text_slices(group["text"]):
                    ngrams = kneser_ney.count_ngrams(texts, order)
                    ngrams = ngrams.append_column(
                        "lang", pa.repeat(lang, ngrams.num_rows)
                    )
                    yield ngrams.append_column(
                        "reserved", pa.repeat(is_holdout, ngrams.num_rows)
                    )

    configure_arrow_batch_size(labelled.sparkSession)
    schema = "gram string, count bigint, lang string, reserved boolean"
    counts = materialize(
        labelled.mapInArrow(
            lambda batches: iter_and_release_memory(count_batches(batches)), schema
        )
        .groupBy("lang", "reserved", "gram")
        .agg(F.sum("count").alias("count"))
    )
    training_folds = counts.groupBy("lang").agg(F.min("reserved").alias("reserved"))
    return counts.join(prepare_join_lookup(training_folds), ["lang", "reserved"])
