"""Mix sources according to target weights, with exact word budgets.

Documents are ordered pseudo-randomly within each source by a deterministic hash. A prefix sum of
document sizes in that order locates the cutoff where the source's budget is exhausted. If the
budget exceeds the source's size, the whole source is first repeated for one or more epochs.

A document's size is its word count, so null or blank text has size 0 and contributes nothing.
A null source is treated as a separate source, and a null ``doc_id`` as a regular id. Duplicate rows
are all counted. They share a sort position, and if the cutoff falls there the remaining words are
split evenly among them, rounded down. Other columns are never read. Empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from factorloom.functions.vectors import array_literal
from factorloom.llm import corpus
from factorloom.llm.hot_keys import get_target_group_size, skew_aware_join
from factorloom.operators.bounded import prepare_join_lookup
from factorloom.operators.ranking import with_row_position
from factorloom.operators.reuse import materialize

MAX_EPOCHS = 3
_WORD_WITH_LEADING_SPACE = rf"\G[\x20\x09-\x0D]*+{corpus.WORD}"


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = with_row_position(sources, [asc_nulls_last("source")], "position")
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(array_literal(weights, "double"), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each document.

    ``fraction`` of the total word count is allocated to sources in proportion to ``weights``, a
    table with one ``weight`` per ``source``. Sources without a positive weight get no words. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to
    the other sources. A source's budget is its rounded target.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, and:

    - ``repeats``: the number of identical input rows this row represents; ``taken`` is per row.
    - ``key`` and ``words_before``: the document's sort key and word offset within its source.
    - ``epochs``: the number of full passes over the source.
    """
    doc_sizes = materialize(
        docs.select(
            corpus.doc_id(),
            _source_join_key(),
            _key(seed),
            regexp_count(corpus.text(), lit(corpus.WORD)).cast("bigint").alias("size"),
        )
        .groupBy("doc_id", "group", "key", "size")
        .agg(count("*").alias("repeats"))
    )
    sources = _with_word_budgets(
        _aggregate_source_totals(doc_sizes, weights), fraction, max_epochs
    )
    budget = F.round("target").cast("bigint")
    source_size = greatest("source_size", lit(1))
    epochs = _integer_divide(budget, source_size)
    remaining_words = greatest(budget % source_size - col("words_before"), lit(0))
    partial_epoch_words = least(
        _integer_divide(remaining_words, col("repeats")), col("size")
    )
    return _with_word_offsets(doc_sizes, sources).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (epochs * col("size") + partial_epoch_words).alias("taken"),
        "group.source",
        "repeats",
        "key",
        "words_before",
        epochs.alias("epochs"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix`` and return one row per sampled copy, with the columns of ``docs``.

    The last copy sampled from a source is truncated to fit the word budget. To avoid shuffling
    text, the plan is reduced to one cutoff per source, which is compared with each document's key.
    """
    plan = plan_mix(docs, weights, fraction, max_epochs, seed)
    partial_epoch_words = col("taken") - col("epochs") * col("size")
    cutoff = F.min(
        when(
            partial_epoch_words < col("size"),
            struct("key", partial_epoch_words.alias("words")),
        )
    )
    cutoffs = plan.groupBy(_source_join_key()).agg(
        F.max("epochs").alias("epochs"), cutoff.alias("cut")
    )
    non_blank_docs = docs.where(corpus.text().rlike(corpus.WORD))
    keyed_docs = non_blank_docs.select(
        struct("*").alias("row"), _source_join_key(), _key(seed)
    )

    is_truncated = (col("key") == col("cut.key")) & (col("cut.words") > 0)
    num_copies = col("epochs") + ((col("key") < col("cut.key")) | is_truncated).cast(
        "int"
    )
    words = regexp_extract_all("row.text", lit(_WORD_WITH_LEADING_SPACE), 0)
    truncated_text = array_join(F.slice(words, 1, col("cut.words").cast("int")), "")
    new_text = when(is_truncated & (col("epoch") > col("epochs")), truncated_text)
    return (
        keyed_docs.join(prepare_join_lookup(cutoffs), "group")
        .where(num_copies > 0)
        .withColumn("epoch", explode(sequence(lit(1), num_copies)))
        .select(corpus.replace_text(docs, col("row"), new_text).alias("row"))
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("group")


def _key(seed: int) -> Column:
    return xxhash64(lit(seed), corpus.doc_id(), corpus.text()).alias("key")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _total_words() -> Column:
    return col("size") * col("repeats")


def _aggregate_source_totals(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = doc_sizes.groupBy("group").agg(
        F.sum(_total_words()).alias("source_size"), count("*").alias("documents")
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    clamped_weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    return materialize(
        totals.join(source_weights, "group", "left").withColumn(
            "weight", clamped_weight
        )
    )


def _with_word_budgets(
    sources: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count by weighted water-filling, up to its epoch cap."""
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        has_capacity = capacity > level * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(~has_capacity, capacity)),
            F.sum(when(has_capacity, weight)),
        ).first()
        next_level = (
            (fraction * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(capacity, level * weight))
        level = next_level


def _with_word_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Join the source columns and add ``words_before``, a per-source prefix sum in key order.

    Keys are uniformly distributed, so equal-width key ranges are balanced, and larger sources get
    more ranges. Each range is sorted and summed independently; only the range totals go through a
    per-source window.
    """
    rows_per_range = get_target_group_size(doc_sizes.sparkSession, doc_sizes.count())
    normalized_key = col("key") / 2.0**64 + 0.5
    bucketed = skew_aware_join(doc_sizes, sources, "group", "documents").withColumn(
        "range", floor(normalized_key * ceil(col("documents") / rows_per_range))
    )

    def exclusive_prefix_sum(word_count: Column, window: Window) -> Column:
        return (
            F.sum(word_count).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - word_count
        )

    range_totals = bucketed.groupBy("group", "range").agg(
        F.sum(_total_words()).alias("words")
    )
    range_offset = exclusive_prefix_sum(
        col("words"), Window.partitionBy("group").orderBy("range")
    )
    offsets = range_totals.select("group", "range", range_offset.alias("offset"))
    offset_in_range = exclusive_prefix_sum(
        _total_words(), Window.partitionBy("group", "range").orderBy("key", "doc_id")
    )
    joined = bucketed.join(offsets, ["group", "range"])
    return joined.withColumn("words_before", col("offset") + offset_in_range)
