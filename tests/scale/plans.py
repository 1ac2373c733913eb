"""Helpers for inspecting what a job materializes and shuffles."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def holds_factors(rows: DataFrame) -> bool:
    return bool({"factors", "scaled", "features"} & {*rows.columns})


def get_max_shuffle_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the row count of its largest shuffle."""
    return max(get_shuffle_row_counts(df))


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the row count of each shuffle in its physical plan."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )
