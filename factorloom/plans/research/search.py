"""Search combinations of price and volume terms for factors not yet in the catalogue."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.bounded import create_local_dataframe
from factorloom.operators.moments import Moments
from factorloom.operators.rolling import Frame
from factorloom.plans.factors.catalogue import (
    FACTOR_NAMES,
    FACTORS,
    INPUTS,
    TERMS,
    WINDOW_LENGTHS,
    Factor,
    Formula,
)
from factorloom.plans.market.bars import Market
from factorloom.plans.models.dataset import (
    SplitPeriods,
    model_panel,
    compute_split_moments,
)
from factorloom.plans.research.redundancy import (
    find_redundant_factors,
    nan_to_null,
    compute_similarities,
)

SEARCH_TERMS = (
    "ret",
    "overnight",
    "intraday",
    "log_range",
    "upper_shadow",
    "lower_shadow",
    "volume_change",
    "volume",
)

_SCHEMA = (
    "formula string, train_ic double, valid_ic double, test_ic double, nearest_factor string, "
    "similarity double, verdict string"
)


def generate_candidate_factors(
    terms: Sequence[str] = SEARCH_TERMS, lengths: Sequence[int] = WINDOW_LENGTHS
) -> list[Factor]:
    """Generate four rolling statistics per term and all pairwise correlations per window length."""
    are_supported = {*terms} <= {*INPUTS, *TERMS} and {*lengths} <= {*WINDOW_LENGTHS}
    if not (terms and lengths and are_supported):
        raise ValueError(
            f"choose terms from {[*INPUTS, *TERMS]} and lengths from {WINDOW_LENGTHS}"
        )
    formulas: dict[str, Formula] = {}
    for x in terms:
        formulas[f"sd({x})"] = partial(Frame.sd, x=x)
        formulas[f"skewness({x})"] = partial(Frame.skewness, x=x)
        formulas[f"steadiness({x})"] = partial(_mean_to_std_ratio, x=x)
        formulas[f"trend({x})"] = partial(Frame.corr, x=x, y="bar_no")
    for x, y in combinations(terms, 2):
        formulas[f"corr({x}, {y})"] = partial(Frame.corr, x=x, y=y)
    return [
        Factor(f"{name} over {length}", "candidate", formula, length)
        for name, formula in formulas.items()
        for length in sorted(set(lengths))
    ]


def _mean_to_std_ratio(frame: Frame, x: str) -> str:
    return f"try_divide({frame.mean(x)}, {frame.sd(x)})"


def evaluate_candidates(
    names: Sequence[str],
    split_moments: Sequence[Moments],
    min_ic: float,
    max_similarity: float,
) -> list[tuple]:
    """Build one report row per candidate from the moments of the catalogue, candidates and label.

    The verdict is ``known`` if the candidate is highly correlated with a catalogue factor,
    ``weak`` unless its training and validation ICs share a sign and reach ``min_ic`` in magnitude,
    ``overlaps`` if it is highly correlated with a stronger new factor, and ``new`` otherwise.
    The test IC is reported but does not affect the verdict.
    """
    known_count = len(FACTOR_NAMES)
    train_ic, valid_ic, test_ic = (
        moments.correlation[-1, known_count:-1] for moments in split_moments
    )
    similarity = compute_similarities(split_moments[0].correlation)
    catalogue_sim = similarity[known_count:-1, :known_count]
    candidate_sim = similarity[known_count:-1, known_count:-1]
    is_known = catalogue_sim.max(axis=1) > max_similarity
    strength = np.where(
        train_ic * valid_ic > 0, np.minimum(abs(train_ic), abs(valid_ic)), 0
    )
    ranked_indices = np.argsort(-strength, kind="stable")
    eligible_indices = [
        i for i in ranked_indices if strength[i] >= min_ic and not is_known[i]
    ]
    redundant_with = find_redundant_factors(
        eligible_indices, candidate_sim, max_similarity
    )

    def classify_candidate(index: int) -> str:
        if index in redundant_with:
            return "new" if redundant_with[index] is None else "overlaps"
        return "known" if is_known[index] else "weak"

    return [
        (
            name,
            *(nan_to_null(ic[i]) for ic in (train_ic, valid_ic, test_ic)),
            FACTOR_NAMES[catalogue_sim[i].argmax()],
            catalogue_sim[i].max(),
            classify_candidate(i),
        )
        for i, name in enumerate(names)
    ]


def factor_search(
    spark: SparkSession,
    data_dir: str,
    min_ic: float = 0.01,
    max_similarity: float = 0.7,
    periods: SplitPeriods = SplitPeriods(),
    terms: Sequence[str] = SEARCH_TERMS,
    lengths: Sequence[int] = WINDOW_LENGTHS,
) -> DataFrame:
    """Search formulas over ``terms`` for predictive factors that differ from the catalogue."""
    candidates = generate_candidate_factors(terms, lengths)
    with model_panel(Market.read(spark, data_dir), [*FACTORS, *candidates]) as panel:
        split_moments = compute_split_moments(panel, periods, "train", "valid", "test")
    names = [candidate.name for candidate in candidates]
    return create_local_dataframe(
        spark,
        evaluate_candidates(names, split_moments, min_ic, max_similarity),
        _SCHEMA,
    )
