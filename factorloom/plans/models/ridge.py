"""Fitting, tuning, scoring and explaining the linear stock-scoring model."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factorloom.operators.bounded import create_local_dataframe
from factorloom.operators.reuse import materialize
from factorloom.plans.factors.catalogue import FACTOR_NAMES, WINDOW_LENGTHS
from factorloom.plans.factors.scaling import ScaledPanel
from factorloom.plans.market.bars import Market
from factorloom.plans.models.dataset import (
    SplitPeriods,
    model_panel,
    compute_split_moments,
    compute_training_moments,
    compute_tuning_moments,
)
from factorloom.plans.models.linear import (
    DEFAULT_PENALTY,
    PENALTY_GRID,
    LinearModel,
    try_penalties,
)
from factorloom.sources.files import Folder
from factorloom.sources.period_tables import PeriodTable
from factorloom.sources.workspace import resolve_output_folder


def get_score_table(folder: Folder) -> PeriodTable:
    """Return the score table, partitioned by date."""
    schema = "dt date, trade_code string, pred double"
    return PeriodTable(folder.child("scores"), schema, day="dt", period="day")


def _filter_rows_to_score(
    panel: ScaledPanel, periods: SplitPeriods, model: LinearModel
) -> ScaledPanel:
    return panel.where(periods.is_test() & lit(model.train_rows > 0))


def ridge_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
    periods: SplitPeriods = SplitPeriods(),
) -> DataFrame:
    """Fit and save a ridge model on all factors, and return its intercept and coefficients."""
    train_moments = compute_training_moments(Market.read(spark, data_dir), periods)
    terms = {}
    if train_moments.count:
        model = LinearModel.fit(train_moments, penalty, periods.train_end)
        model.save(resolve_output_folder(spark, "ridge_fit", output_dir))
        terms = {"intercept": model.intercept, **model.coefficients}
    return create_local_dataframe(
        spark, terms.items(), "term string, coefficient double"
    )


def model_tune(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[float] = PENALTY_GRID,
    periods: SplitPeriods = SplitPeriods(),
) -> DataFrame:
    """Tune the ridge penalty on the validation period and save the best model."""
    train_moments, valid_moments = compute_tuning_moments(
        Market.read(spark, data_dir), periods
    )
    trials = try_penalties(train_moments, valid_moments, periods.train_end, penalties)
    if trials:
        trials[0].model.save(resolve_output_folder(spark, "model_tune", output_dir))
    report = [
        (
            round(Decimal(trial.model.penalty), 3),
            trial.train_rmse,
            trial.valid_rmse,
            rank == 0,
        )
        for rank, trial in enumerate(trials)
    ]
    schema = (
        "penalty decimal(6,3), train_rmse double, valid_rmse double, chosen boolean"
    )
    return create_local_dataframe(spark, sorted(report), schema)


def model_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
    periods: SplitPeriods = SplitPeriods(),
) -> DataFrame:
    """Fit and save the model, score the test period, and write the scores partitioned by date."""
    folder = resolve_output_folder(spark, "model_score", output_dir)
    with model_panel(Market.read(spark, data_dir)) as panel:
        (train_moments,) = compute_split_moments(panel, periods, "train")
        LinearModel.fit(train_moments, penalty, periods.train_end).save(folder)
        model = LinearModel.load(folder)
        scores = materialize(model.scores(_filter_rows_to_score(panel, periods, model)))
    get_score_table(folder).replace_periods(scores)
    return scores


def prediction_attribution(
    spark: SparkSession,
    data_dir: str,
    penalty: float = DEFAULT_PENALTY,
    periods: SplitPeriods = SplitPeriods(),
) -> DataFrame:
    """Decompose each test-period score into contributions from the six factor families."""
    with model_panel(Market.read(spark, data_dir), read_later=True) as panel:
        (train_moments,) = compute_split_moments(panel, periods, "train")
        model = LinearModel.fit(train_moments, penalty, periods.train_end)
        contributions = model.family_contributions(
            _filter_rows_to_score(panel, periods, model)
        )
        # Bucketed bars outlive the context and use less storage than a materialized result would.
        return contributions if panel.source.is_bucketed else materialize(contributions)


def factor_importance(
    spark: SparkSession,
    data_dir: str,
    penalty: float = DEFAULT_PENALTY,
    periods: SplitPeriods = SplitPeriods(),
) -> DataFrame:
    """Run a feature ablation: report validation RMSE with each of the 30 measures dropped."""
    train_moments, valid_moments = compute_tuning_moments(
        Market.read(spark, data_dir), periods
    )

    def compute_rmse_without(excluded_factors: Sequence[str]) -> float:
        names = [name for name in FACTOR_NAMES if name not in excluded_factors]
        indices = [*map(FACTOR_NAMES.index, names), len(FACTOR_NAMES)]
        model = LinearModel.fit(
            train_moments.select(indices), penalty, periods.train_end, names
        )
        return model.rmse(valid_moments.select(indices))

    report = []
    if train_moments.count and valid_moments.count:
        baseline_rmse = compute_rmse_without([])
        num_windows = len(WINDOW_LENGTHS)
        measures = [
            FACTOR_NAMES[i : i + num_windows]
            for i in range(0, len(FACTOR_NAMES), num_windows)
        ]
        report = [
            (i, names[0], compute_rmse_without(names), baseline_rmse)
            for i, names in enumerate(measures, 1)
        ]
    schema = (
        "measure_no int, first_factor string, rmse_without double, rmse_full double"
    )
    return create_local_dataframe(spark, report, schema)
