import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit, unhex

from factorloom.llm import kneser_ney, queries
from factorloom.llm.language_id import LanguageIdentifier
from tests.llm.corpora import (
    documents,
    generate_text,
    run_corpus_sql,
    with_clashing_columns,
)

TRAINED_LANGUAGES = ["br", "el", "ka"]


def extract_trigrams(text: str) -> list[str]:
    words = ("".join(filter(str.isalpha, word)) for word in text.lower().split())
    return [
        f"  {word} "[i : i + 3] for word in words if word for i in range(len(word) + 1)
    ]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 0.5) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 1
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def fit_character_model(spark, text: str, max_ngrams: int) -> kneser_ney.CharacterModel:
    counts = pa.table(kneser_ney.count_ngrams(pa.array([text, "", "1 2"]), 3))
    assert dict(zip(*counts.to_pydict().values())) == Counter(extract_trigrams(text))
    counts_df = spark.createDataFrame(counts).withColumn("lang", lit("x"))
    return kneser_ney.fit_character_models(counts_df, 3, max_ngrams)["x"]


def test_cross_entropy_matches_reference_kneser_ney(spark):
    rng = random.Random(0)
    train_text = generate_text(rng, 300, "br")
    texts = [generate_text(rng, 15, "br"), "", "L'eau, 中文 42 Ök!"]
    sizes, entropies = kneser_ney.compute_cross_entropies(
        [fit_character_model(spark, train_text, 10_000)], pa.array(texts), 3
    )
    for text, size, (actual,) in zip(texts, sizes, entropies):
        probs = [
            reference_probability(Counter(extract_trigrams(train_text)), ngram)
            for ngram in extract_trigrams(text)
        ]
        assert size == len(probs)
        assert actual == pytest.approx(-sum(map(math.log2, probs)) / max(size, 1))


def test_pruned_model_respects_max_ngrams_and_probabilities_sum_to_one(spark):
    model = fit_character_model(spark, generate_text(random.Random(0), 300, "br"), 120)
    assert 30 < len(model.gram_hashes) <= 120
    for context in ("  ", "sc", "zz"):
        ngrams = np.zeros((kneser_ney.ALPHABET_SIZE, 3), np.uint32)
        ngrams[:, :2], ngrams[:, 2] = [*map(ord, context)], np.arange(len(ngrams))
        assert kneser_ney.compute_probabilities(model, ngrams).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, rng.randint(3, 120), lang), lang)
        for n, lang in enumerate(TRAINED_LANGUAGES * 90)
    ]
    rows += [
        (None, None, "ka"),
        (900, generate_text(rng, 99, "zy"), None),
        (901, "1", "digits"),
        rows[0],
    ]
    return LanguageIdentifier.fit(with_clashing_columns(documents(spark, rows)))


def test_accepts_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    rng = random.Random(2)
    labels = [*TRAINED_LANGUAGES, "zy"] * 40
    rows = [
        (n, generate_text(rng, rng.randint(5, 200), lang), lang)
        for n, lang in enumerate(labels)
    ]
    rows.append((999, "совсем другой алфавит и язык " * 3, "zy"))
    assert identifier.languages == TRAINED_LANGUAGES
    for row in identifier.identify(documents(spark, rows)).collect():
        assert row.rejected == (row.lang == "zy") == (row.score < 0.5)
        assert row.lang_pred == row.lang or (
            row.rejected and row.lang_pred in TRAINED_LANGUAGES
        )


def test_edge_case_rows_have_well_defined_predictions(spark, identifier):
    long_text = generate_text(random.Random(3), 50_000, "el")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 …"),
        (4, long_text, "ka"),
        *[(None, "kakita")] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    # Deliberately corrupt the text: byte 0xFF is not valid UTF-8.
    docs = docs.withColumn("text", concat("text", unhex(lit("FF")).cast("string")))
    predictions = identifier.identify(docs).collect()
    actual = Counter(
        (row.doc_id, row.lang_pred, row.rejected, row.score > 0) for row in predictions
    )
    undetermined = {(n, "und", True, False): 1 for n in (1, 2, 3)}
    assert actual == {
        **undetermined,
        (4, "el", False, True): 1,
        (None, "ka", False, True): 2,
    }
    accepted = identifier.accepted(docs)
    assert (
        accepted.dtypes == docs.dtypes
        and [row.score for row in accepted.collect()] == ["extra"] * 3
    )
    assert identifier.identify(documents(spark, [(1, ""), (2, None)])).count() == 2
    assert identifier.identify(docs.limit(0)).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    tied_docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    prediction = LanguageIdentifier.fit(tied_docs).identify(tied_docs).first()
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "a",
        0.5,
        False,
    )
    prediction = (
        LanguageIdentifier.fit(documents(spark, [])).identify(tied_docs).first()
    )
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "und",
        0,
        True,
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    ground_truth = run_corpus_sql(
        "SELECT doc_id, lang FROM documents", sample_dir
    ).to_pandas()
    predictions = (
        queries.document_languages(spark, sample_dir).toPandas().merge(ground_truth)
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == len(ground_truth) and predictions.score.between(0, 1).all()
    )
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.98 and held_out.rejected.mean() <= 0.01
