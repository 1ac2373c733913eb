import random
from collections import defaultdict

import numpy as np
import pytest

from factorloom.llm import queries
from factorloom.llm.cuckoo import CuckooFilter, FilterFullError
from factorloom.llm.line_dedup import LineIndex, LineRule
from factorloom.llm.sql import REPEATED_LINE_REPORT_SQL
from tests.compare import assert_same_table, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    generate_text,
    run_corpus_sql,
    with_clashing_columns,
)


def run_line_dedup(rows: list[tuple], rule: LineRule = LineRule()) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        is_repeated = (
            len(normalize(line)) >= rule.min_chars
            and len(doc_ids) >= rule.min_documents
        )
        return not is_repeated or doc_id in (None, max(doc_ids))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    result = [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text in rows
    ]
    return sorted(result, key=str)


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    initial = hashes[:3000]
    added = hashes[3000:7000]
    absent = hashes[7000:]
    cuckoo = CuckooFilter.holding(initial)
    cuckoo.insert(added)
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert (
        cuckoo.contains(hashes[:7000]).all() and cuckoo.contains(absent).mean() < 2e-4
    )
    cuckoo.delete(initial)
    assert cuckoo.contains(added).all() and cuckoo.contains(initial).sum() <= 2
    with pytest.raises(FilterFullError):
        cuckoo.insert(absent)


def test_line_normalization_thresholds_and_edge_cases(spark):
    rng = random.Random(0)
    notice = "Every word of this made-up notice repeats."
    variants = [notice, notice.upper(), f" \t{notice}\r", f"{notice}\n\n{notice}"]
    variants.append(f"x\n{notice}\n")
    texts = [
        *variants,
        f"\u00a0{notice}",
        f"{generate_text(rng, 20_000)}\n{notice}\nend",
        None,
        "",
    ]
    texts += (
        ["é" * 40] * 5 + ["É" * 40] + ["y" * 39] * 6 + ["z" * 40 + "\n" + "z" * 40] * 4
    )
    rows = list(enumerate(texts))
    rows += [rows[-1], rows[0], (0, f"same id, other text\n{notice}"), (None, notice)]
    rows.append((-1, f"{notice}\nstays\n" * 100_000))
    docs = with_clashing_columns(documents(spark, rows))
    index = LineIndex.build(docs)
    result = index.clean(docs)
    assert result.dtypes == docs.dtypes
    actual = result.collect()
    assert sorted(
        ((row.doc_id, row.text) for row in actual), key=str
    ) == run_line_dedup(rows)
    assert all(
        row.n_chars == len(row.text or "") and row.lines == "extra" for row in actual
    )
    report = {row.doc_id: row[1:] for row in index.report(docs).collect()}
    assert [report[n] for n in (3, 4, 7)] == [(3, 2, ""), (3, 1, "x\n"), (1, 0, "")]


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, folder):
    rng = random.Random(1)
    rule = LineRule(min_chars=4, min_documents=3)

    def generate_rows(doc_ids: range, distinct_lines: int) -> list[tuple]:
        lines = [f"line {n}" for n in range(distinct_lines)]
        return [(doc_id, "\n".join(rng.choices(lines, k=12))) for doc_id in doc_ids]

    def assert_matches_reference(index: LineIndex, rows: list[tuple]) -> None:
        assert collect_sorted_tuples(
            index.clean(documents(spark, rows)), "doc_id", "text"
        ) == run_line_dedup(rows, rule)

    first_batch = generate_rows(range(8), 40)
    second_batch = generate_rows(range(6, 90), 300)
    index = LineIndex.build(documents(spark, first_batch), rule, shards=2)
    after_insert = index.insert(documents(spark, second_batch))
    assert len(after_insert.filters.first().slots) > 2 * len(
        index.filters.first().slots
    )
    after_insert.save(folder.path)
    after_insert = LineIndex.load(spark, folder.path)
    assert_matches_reference(after_insert, first_batch[:6] + second_batch)

    remaining = first_batch[:6] + second_batch[:9]
    after_delete = after_insert.delete(
        documents(spark, [*second_batch[9:], (555, "unknown"), (None, "no id")])
    )
    assert_matches_reference(after_delete, remaining)
    rebuilt = LineIndex.build(documents(spark, remaining), rule)
    assert collect_sorted_tuples(after_delete.counts) == collect_sorted_tuples(
        rebuilt.counts
    )
    fingerprints = np.frombuffer(
        b"".join(row.slots for row in after_delete.filters.collect()), "<u2"
    )
    assert (
        np.count_nonzero(fingerprints)
        == rebuilt.counts.where("n_documents >= 3").count()
    )


def test_insert_into_empty_index(spark):
    empty_df = documents(spark, [])
    rows = [(n, "n" * 40) for n in range(5)]
    index = LineIndex.build(empty_df)
    assert index.report(empty_df).collect() == []
    docs = documents(spark, rows)
    assert collect_sorted_tuples(
        index.insert(docs).clean(docs), "doc_id", "text"
    ) == run_line_dedup(rows)


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(REPEATED_LINE_REPORT_SQL, sample_dir)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_table(
        queries.repeated_line_report(spark, sample_dir).toArrow(), expected
    )
