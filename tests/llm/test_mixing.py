import random
from collections import Counter

import pytest

from factorloom.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from factorloom.operators.bounded import create_local_dataframe
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import documents, generate_text, with_clashing_columns


def size(text: str | None) -> int:
    return len((text or "").encode().split())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 400 + ["Zed"] * 60 + ["tiny"] * 3 + ["é"] * 90 + [None] * 40
    generated = [
        (n, generate_text(rng, rng.randint(1, 60)), None, source)
        for n, source in enumerate(sources)
    ]
    texts = [None, "", " \t\x0b", "one word", "long " * 20_000]
    edge_cases = [(1000 + n, text, None, "hot") for n, text in enumerate(texts)]
    return [
        *generated,
        *edge_cases,
        (None, "no id", None, "é"),
        (2000, None, None, "blank"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_clashing_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def plan(docs) -> list:
    return plan_mix(docs, assign_round_robin_weights(docs)).collect()


def test_weights_cycle_by_code_point_with_null_last(docs):
    expected = {"Zed": 1, "blank": 2, "hot": 3, "tiny": 1, "é": 2, None: 3}
    assert dict(assign_round_robin_weights(docs).collect()) == expected


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed(
    docs, rows, plan
):
    sizes, weights, capped = (
        Counter(),
        dict(assign_round_robin_weights(docs).collect()),
        {},
    )
    for _, text, _, source in rows:
        sizes[source] += size(text)
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if words_per_weight * weight > 3 * sizes[s]
        }
        if not newly_capped:
            break
        capped |= newly_capped
    assert len(capped) >= 3
    expected = {
        source: words_per_weight * weight for source, weight in uncapped.items()
    } | capped
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.doc_id: row["size"] for row in plan} == {
        row[0]: size(row[1]) for row in rows
    }


def test_plan_allocates_each_source_budget_in_key_order(plan):
    for source in {row.source for row in plan}:
        source_rows = sorted(
            (row for row in plan if row.source == source), key=lambda row: row.key
        )
        remaining = int(source_rows[0].target + 0.5)
        allocated = Counter()
        for row in source_rows * 3:
            allocated[row.doc_id] += min(remaining, row["size"])
            remaining -= min(remaining, row["size"])
        assert remaining == 0
        assert {row.doc_id: row.taken for row in source_rows} == allocated


def test_mix_matches_planned_word_counts_regardless_of_partitioning(docs, rows, plan):
    mixed_df = mix_sources(docs.repartition(5), assign_round_robin_weights(docs))
    assert mixed_df.dtypes == docs.dtypes
    texts = {row[0]: row[1] for row in rows}
    word_counts = Counter()
    truncated_counts = Counter()
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        assert row.key == row.epoch == "extra"
        word_counts[row.doc_id] += size(row.text)
        truncated_counts[row.source] += row.text != texts[row.doc_id]
    assert word_counts == {row.doc_id: row.taken for row in plan if row.taken}
    assert max(truncated_counts.values()) == 1


def test_duplicates_are_truncated_equally_and_unweighted_source_is_dropped(spark):
    docs = documents(
        spark, [(1, "a b c d", None, "x")] * 3 + [(2, "e f g h i j", None, "y")]
    )
    weights_df = create_local_dataframe(
        spark, [("x", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    assert (
        collect_sorted_tuples(mix_sources(docs, weights_df), "text")
        == [("a b c d",)] * 3 + [("a b",)] * 3
    )


def test_empty_input_returns_empty_plan(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_round_robin_weights(docs)).collect() == []
