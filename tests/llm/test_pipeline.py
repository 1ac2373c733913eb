"""End-to-end pipeline test on a synthetic corpus with known cases, plus per-stage edge cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from factorloom.llm.corpus import stored
from tests.llm.corpora import documents, generate_text, with_clashing_columns

NOTICE = "Kakita nimoro sashi kunati morosa takiku nanimo."
STAGES = dict(corpus_pipeline.STAGES)


def test_every_stage_takes_effect(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    languages = (["ka", "br", "el"] * 67)[:200]
    clean = [
        (n, generate_text(rng, 120, lang), lang, f"s{n % 2}")
        for n, lang in enumerate(languages)
    ]
    with_boilerplate = [
        (300 + n, f"{generate_text(rng, 120)}\n{NOTICE}", "ka", "s1") for n in range(6)
    ]
    single_line = generate_text(rng, 3000).replace("\n", " ")
    near_duplicates = [(400 + n, single_line + " ka" * n, "ka", "s1") for n in range(3)]
    rejected = [
        (500, generate_text(rng, 80, "zy"), None, "s0"),
        (501, None, "ka"),
        (502, "1 2 3", "ka"),
    ]
    rows = [
        *clean,
        *with_boilerplate,
        *near_duplicates,
        (450, *clean[1][1:]),
        *rejected,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    stage_outputs = {}

    def store_and_capture(docs, name):
        docs = stored(docs, name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        stage_outputs[name] = docs.collect()
        return docs

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    id_counts = {
        name: Counter(row.doc_id for row in docs)
        for name, docs in stage_outputs.items()
    }

    assert (
        id_counts["language_id"]
        == id_counts["line_dedup"]
        == Counter(row[0] for row in rows[:-3])
    )
    assert [
        row.doc_id for row in stage_outputs["line_dedup"] if NOTICE in row.text
    ] == [305]
    assert sorted(id_counts["line_dedup"] - id_counts["simhash_near_dedup"]) == [
        401,
        402,
        450,
    ]
    assert {row[:4] for row in stage_outputs["simhash_near_dedup"]} >= set(clean)
    word_counts = Counter()
    for row in stage_outputs["source_mixing"]:
        word_counts[row.source] += len(row.text.split())
    total_words = sum(
        len(row.text.split()) for row in stage_outputs["simhash_near_dedup"]
    )
    assert word_counts == {
        "s0": round(total_words / 3),
        "s1": round(2 * total_words / 3),
    }
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == id_counts["source_mixing"]
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", {3: 2, 4: 1, None: 1}),
        ("line_dedup", {1: 1, 2: 1, 3: 2, 4: 1, None: 1}),
        ("simhash_near_dedup", {1: 1, 3: 1, 4: 1, None: 1}),
        ("source_mixing", {3: 6, 4: 1, None: 3}),
        ("packing", {1: 1, 2: 1, 3: 2, 4: 1, None: 1}),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, expected):
    duplicate_row = (3, "kaki tamo", "ka", "a")
    long_row = (4, generate_text(random.Random(0), 30_000), None, None)
    rows = [
        (1, None, "ka", "a"),
        (2, "", None, "a"),
        duplicate_row,
        duplicate_row,
        long_row,
    ]
    rows.append((None, "ro", "ka", "a"))
    docs = with_clashing_columns(documents(spark, rows))
    result = STAGES[name](spark, docs, str(tmp_path))
    if name == "packing":
        result = result.where("start = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in result.collect()) == expected
    assert STAGES[name](spark, documents(spark, []), str(tmp_path)).collect() == []
