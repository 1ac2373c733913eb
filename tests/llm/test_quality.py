import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import least, lit

from factorloom.llm import quality, queries
from factorloom.llm.text_features import FEATURES, build_feature_matrix
from factorloom.operators.bounded import create_local_dataframe
from tests.llm.corpora import (
    documents,
    generate_text,
    run_corpus_sql,
    with_clashing_columns,
)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return document rows in which every fifth text is deliberately corrupted."""
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 40,
    ]
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(300)]
    return [
        (n, text if n % 5 else rng.choice(corruptions)(text))
        for n, text in enumerate(texts)
    ]


def test_features_match_hand_computed_values():
    empty_features, text_features = build_feature_matrix(
        pa.array(["", "Go go 42 #\nGo go 42 #\nend."])
    )
    assert dict(zip(FEATURES, text_features)) == pytest.approx(
        {
            **{
                "letters": 9 / 26,
                "capitals": 2 / 26,
                "digits": 4 / 26,
                "spaces": 6 / 26,
            },
            **{
                "line_breaks": 2 / 26,
                "stops_and_commas": 1 / 26,
                "other_punctuation": 0,
            },
            **{"symbols": 2 / 26, "shortness": 1 / 3, "word_length": 2 / 7},
            **{
                "words_without_letters": 4 / 9,
                "repeated_words": 4 / 9,
                "commonest_word": 1 / 9,
            },
            **{
                "repeated_word_triples": 2 / 9,
                "repeated_lines": 1 / 3,
                "unfinished_lines": 2 / 3,
            },
        }
    )
    assert np.isfinite(empty_features).all()


def test_recovers_true_strengths_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    feature_matrix = np.zeros((200, len(FEATURES)))
    feature_matrix[:, :2] = rng.random((200, 2))
    true_strengths = 4 * feature_matrix[:, 0] - 3 * feature_matrix[:, 1]
    left, right = rng.integers(0, 200, (2, 20_000))
    left_wins = rng.random(20_000) < 1 / (
        1 + np.exp(true_strengths[right] - true_strengths[left])
    )
    outcomes = [
        *zip(np.where(left_wins, left, right), np.where(left_wins, right, left)),
        (None, 1),
        (999, 1),
    ]
    pairs_df = create_local_dataframe(spark, outcomes, "winner bigint, loser bigint")
    features_df = create_local_dataframe(
        spark, enumerate(feature_matrix), "doc_id bigint, features array<double>"
    )
    strength = quality.strength(quality.fit_weights(features_df, pairs_df))
    fitted_strengths = np.array(
        features_df.orderBy("doc_id").select(strength).collect()
    ).ravel()
    assert np.std(fitted_strengths - true_strengths) < 0.08


def test_scores_unlabelled_and_edge_case_rows(spark, rows):
    long_text = generate_text(random.Random(1), 30_000)
    edge_cases = [(400, None), (401, ""), (402, long_text), (None, "No id."), rows[1]]
    label_rows = [(n, int(n % 5 > 0)) for n in range(200)] + [
        (0, 1),
        (None, 0),
        (250, None),
        (999, 0),
    ]
    docs = with_clashing_columns(documents(spark, rows + edge_cases))
    actual = quality.score_quality(
        docs, with_clashing_columns(labels(spark, label_rows))
    ).collect()
    by_id = {row.doc_id: row for row in actual}
    assert (
        len(actual) == len(rows + edge_cases) and by_id[400].score == by_id[401].score
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    assert all(by_id[n].predicted == (n % 5 > 0) for n in range(300))


def test_drop_share_rejects_lowest_scoring_fraction_of_all_documents(spark, rows):
    labels_df = labels(spark, [(n, int(n % 5 > 0)) for n in range(40)])
    scored_df = quality.score_quality(
        documents(spark, rows), labels_df, drop_share=0.37
    )
    predictions = [row.predicted for row in scored_df.orderBy("strength").collect()]
    assert predictions == [0] * 111 + [1] * 189


def test_all_rows_tied_at_threshold_pass(spark):
    scored_df = spark.range(10).select(
        least("id", lit(3)).cast("double").alias("strength")
    )
    predictions_df = quality.with_quality_predictions(
        scored_df, quality.strength_quantile(scored_df, 0.5)
    )
    assert [row.predicted for row in predictions_df.collect()] == [0] * 3 + [1] * 7


@pytest.mark.parametrize(
    ("size", "known", "verdicts"),
    [(3, [], [1] * 3), (3, [(1, 0)], [0] * 3), (0, [(1, 1)], [])],
)
def test_predictions_are_constant_without_preference_pairs(
    spark, rows, size, known, verdicts
):
    scored_df = quality.score_quality(
        documents(spark, rows[:size]), labels(spark, known)
    )
    assert [row.predicted for row in scored_df.collect()] == verdicts


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    ground_truth = run_corpus_sql("FROM labels", sample_dir).to_pandas()
    held_out = (
        queries.document_quality(spark, sample_dir)
        .where("held_out")
        .toPandas()
        .merge(ground_truth)
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
