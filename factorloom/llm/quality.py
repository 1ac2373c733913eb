"""Score document quality with a Bradley-Terry model trained on preference pairs.

A document's strength is linear in its features, and the probability that one document is preferred
to another is the logistic function of their strength difference. Pairs identify strengths only up
to an additive constant, so the decision threshold is set at a quantile after training.

Null text is scored as empty text. Duplicate rows are each scored, and equal strengths get the same
prediction. Rows with a null id are scored but cannot be labelled. Scores use only ``text``; other
columns are never read. Empty input gives empty output.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from factorloom.functions.vectors import to_matrix
from factorloom.llm import corpus
from factorloom.llm.batches import configure_arrow_batch_size
from factorloom.llm.text_features import FEATURES, text_features
from factorloom.operators.order_statistics import select_values_at_ranks
from factorloom.operators.ranking import with_row_position
from factorloom.operators.reuse import materialize

MAX_PAIRS = 50_000
PASS_SCORE = 0.7
_PAIRS_PER_LABEL = 8
# Each feature is expanded into hinge terms at these knots, so both extremes can be penalised.
_KNOTS = (0.0, 0.05, 0.1, 0.2, 0.4, 0.7)
_L2_PENALTY = 1e-5
_MAX_ITERATIONS = 100


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for every row. This is the only scan of the text."""
    configure_arrow_batch_size(docs.sparkSession)
    features = text_features(corpus.valid_utf8_text()).alias("features")
    return materialize(docs.select(corpus.doc_id(), features))


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample ``winner`` and ``loser`` id pairs from rows of ``doc_id`` and a boolean ``good``.

    Returns eight pairs per labelled row, up to ``max_pairs``, or none if either class is missing.
    """
    sort_keys = ["good", xxhash64("doc_id"), "doc_id"]
    ranked = with_row_position(labels.select("doc_id", "good"), sort_keys, "position")
    num_negative, num_positive = ranked.agg(
        count_if(~col("good")), count_if("good")
    ).first()
    num_pairs = (
        min(max_pairs, _PAIRS_PER_LABEL * (num_negative + num_positive))
        if num_negative and num_positive
        else 0
    )
    pairs = labels.sparkSession.range(num_pairs)
    for role, start, class_size in (
        ("winner", num_negative + 1, num_positive),
        ("loser", 1, num_negative),
    ):
        position = start + pmod(xxhash64(lit(role), "id"), lit(max(class_size, 1)))
        candidates = ranked.select("position", col("doc_id").alias(role))
        pairs = pairs.withColumn("position", position).join(candidates, "position")
    return pairs.select("winner", "loser")


def fit_weights(
    features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Minimise the logistic loss on the feature differences of ``winner`` and ``loser``.

    Uses at most ``max_pairs`` pairs, sampled by hash. Pairs with a null or unknown id are ignored.
    If no pairs remain, all weights are 0.
    """
    sort_keys = [xxhash64("winner", "loser"), "winner", "loser"]
    sample = materialize(
        pairs.select("winner", "loser").dropna().orderBy(*sort_keys).limit(max_pairs)
    )
    sampled_ids = sample.select(explode(array("winner", "loser")).alias("doc_id"))
    sampled_features = features.join(broadcast(sampled_ids), "doc_id", "left_semi")
    features_by_id = materialize(
        sampled_features.groupBy("doc_id").agg(F.min("features").alias("features"))
    )
    for role in ("winner", "loser"):
        sample = sample.join(features_by_id.toDF(role, f"{role}_features"), role)
    table = sample.toArrow().sort_by([("winner", "ascending"), ("loser", "ascending")])
    if not table.num_rows:
        return np.zeros(len(FEATURES) * len(_KNOTS))
    return _fit_newton(
        _expand_hinge_features(table["winner_features"])
        - _expand_hinge_features(table["loser_features"])
    )


def strength(weights: np.ndarray) -> Column:
    """Compute the Bradley-Terry strength from the ``features`` column."""

    @arrow_udf("double")
    def compute_strength(features: pa.Array) -> pa.Array:
        return pa.array((_expand_hinge_features(features) * weights).sum(axis=1))

    return compute_strength("features")


def strength_quantile(scored: DataFrame, quantile: float) -> float:
    """Return the exact ``quantile`` of ``strength``, as the midpoint of two adjacent values.

    Quantile 0 returns a value below the minimum, and quantile 1 a value above the maximum.
    """
    num_rows = scored.count()
    if not num_rows:
        return 0.0
    num_below = round(quantile * num_rows)
    ranks = [lit(max(num_below, 1)), lit(min(num_below + 1, num_rows))]
    grouped = scored.select(lit(0).alias("all"), "strength")
    low, high = select_values_at_ranks(
        grouped, ["all"], "strength", lambda _: ranks
    ).first()["values"]
    return (low + high) / 2 + (num_below == num_rows) - (num_below == 0)


def with_quality_predictions(
    scored: DataFrame, threshold: float, pass_score: float = PASS_SCORE
) -> DataFrame:
    """Add ``predicted`` and a ``score`` in [0, 1] that equals ``pass_score`` at the threshold."""
    logit = col("strength") - threshold + log(pass_score / (1 - pass_score))
    score = when(col("strength") == threshold, pass_score).otherwise(
        1 / (1 + exp(-logit))
    )
    return scored.withColumns(
        {"score": score, "predicted": (score >= pass_score).cast("int")}
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
    pass_score: float = PASS_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``predicted`` (1 for good) for every row.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Null labels are ignored, and conflicting
    labels resolve to the minimum. The lowest-scoring ``drop_share`` of all documents fail. By
    default, the threshold is the quantile at which the number of failing labelled documents equals
    the number labelled 0. If the labels contain only one class, it is predicted for every document.
    With no labels, every document passes.
    """
    features = extract_document_features(docs)
    valid_labels = labels.select(corpus.doc_id(), "quality").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("good")
    )
    doc_labels = materialize(
        doc_labels.join(features.select("doc_id").distinct(), "doc_id")
    )
    weights = fit_weights(
        features, sample_preference_pairs(doc_labels, max_pairs), max_pairs
    )
    scored = materialize(features.select("doc_id", strength(weights).alias("strength")))
    if drop_share is not None:
        return with_quality_predictions(
            scored, strength_quantile(scored, drop_share), pass_score
        )
    strength_by_id = scored.groupBy("doc_id").agg(F.min("strength").alias("strength"))
    labelled = materialize(strength_by_id.join(doc_labels, "doc_id"))
    negative_fraction = labelled.agg(avg((~col("good")).cast("int"))).first()[0] or 0.0
    return with_quality_predictions(
        scored, strength_quantile(labelled, negative_fraction), pass_score
    )


def _expand_hinge_features(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    feature_matrix = to_matrix(features)
    return np.hstack([np.maximum(feature_matrix - knot, 0) for knot in _KNOTS])


def _fit_newton(differences: np.ndarray) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).mean()
            + _L2_PENALTY / 2 * weights @ weights
        )

    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    for _ in range(_MAX_ITERATIONS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _L2_PENALTY * weights - error_prob @ differences / num_pairs
        hessian = (
            (differences.T * (error_prob * (1 - error_prob))) @ differences / num_pairs
        )
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(num_features), gradient)
        if step @ gradient < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
