"""End-to-end backtest over a test year: model, weekly portfolios, returns, trades and signals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from factorloom.operators.reuse import materialize
from factorloom.plans.factors.catalogue import FACTOR_NAMES
from factorloom.plans.factors.scaling import ScaledPanel
from factorloom.plans.market.bars import Market
from factorloom.plans.models.dataset import SplitPeriods, compute_split_moments
from factorloom.plans.models.linear import DEFAULT_PENALTY, LinearModel, try_penalties
from factorloom.plans.portfolio.attribution import value_latest_holdings
from factorloom.plans.portfolio.performance import net_values
from factorloom.plans.portfolio.positions import get_latest_portfolios
from factorloom.plans.portfolio.trading import compute_target_weight_trades
from factorloom.plans.research.redundancy import (
    FACTOR_LIST_FILE,
    factor_pruning,
    read_factor_list,
)
from factorloom.plans.selection import rules
from factorloom.plans.strategy.scoring import model_scores, tuned_model
from factorloom.sources.files import Folder
from factorloom.sources.signal_files import write_signal_file
from factorloom.sources.versions import VersionStore
from factorloom.sources.workspace import resolve_output_folder


def write_reports(
    holdings: DataFrame, market: Market, sizes: Sequence[int], folder: Folder
) -> None:
    """Write daily returns, trades and final holdings, plus one signal file per portfolio."""
    positions = holdings.withColumnRenamed("top_n", "strategy_id")
    reports = {
        "daily_returns": net_values(positions, market),
        "trades": compute_target_weight_trades(positions),
        "final_holdings": value_latest_holdings(positions, market),
    }
    for name, report in reports.items():
        report.withColumnRenamed("strategy_id", "top_n").write.parquet(
            folder.child(name).path
        )
    latest_portfolios = get_latest_portfolios(positions)
    for size in sizes:
        signal = latest_portfolios.where(col("strategy_id") == size)
        write_signal_file(signal, folder.child(f"top_{size}"))


def run_backtest(
    market: Market,
    train_model: Callable[[ScaledPanel], LinearModel],
    factors: Sequence[str],
    sizes: Sequence[int],
    periods: SplitPeriods,
    folder: Folder,
    needs_tuning: bool = False,
) -> tuple[LinearModel, DataFrame]:
    """Train and save a model, then backtest the saved model on the year after validation.

    The model and all reports are published atomically. Returns the model and every holding with
    its return. With ``needs_tuning``, a model that could not be tuned produces no holdings.
    """
    rebalances = rules.rebalances_in(market, periods.valid_end.year + 1)
    with VersionStore(folder).publishing() as version_folder:

        def train_and_save_model(panel: ScaledPanel) -> LinearModel:
            train_model(panel).save(version_folder)
            return LinearModel.load(version_folder)

        model, scored = model_scores(
            market, rebalances, periods.valid_end, train_and_save_model, factors
        )
        scored = scored.where(lit(model.is_tuned or not needs_tuning))
        holdings = rules.equal_weight_holdings(scored, market.st_periods, sizes)
        holdings = materialize(holdings.drop("pick_rank"))
        holdings_market = market.narrowed_to(holdings)
        write_reports(holdings, holdings_market, sizes, version_folder)
    return model, rules.with_holding_return(holdings, holdings_market)


def factor_model_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: Sequence[int] = rules.PROFILE_SIZES,
    periods: SplitPeriods = SplitPeriods(),
    factors: Sequence[str] = FACTOR_NAMES,
) -> DataFrame:
    """Train and tune the model, then backtest its weekly picks over the following year.

    Builds one portfolio for each size in ``top_n`` and returns every holding with its return.
    """
    market = Market.read(spark, data_dir)
    folder = resolve_output_folder(spark, "model_run", output_dir)
    train_model = partial(tuned_model, periods=periods)
    _, holdings = run_backtest(market, train_model, factors, top_n, periods, folder)
    return holdings


def factor_list_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: Sequence[int] = rules.PROFILE_SIZES,
    periods: SplitPeriods = SplitPeriods(),
    factor_file: str | None = None,
) -> DataFrame:
    """Backtest a model that uses only the listed factors, by default those retained by pruning.

    The best model fitted on the training period is used without refitting, so the reported
    validation error applies to the model that trades. Without tuning data, there are no holdings.
    """
    folder = resolve_output_folder(spark, "factor_list_backtest", output_dir)
    if factor_file is None:
        factor_pruning(spark, data_dir, folder.path, periods=periods)
    factors = read_factor_list(
        spark, factor_file or f"{folder.path}/{FACTOR_LIST_FILE}"
    )

    def train_model(panel: ScaledPanel) -> LinearModel:
        train, valid = compute_split_moments(panel, periods, "train", "valid")
        if trials := try_penalties(
            train, valid, periods.train_end, factors=panel.names
        ):
            return replace(trials[0].model, valid_rmse=trials[0].valid_rmse)
        return LinearModel.fit(train, DEFAULT_PENALTY, periods.train_end, panel.names)

    market = Market.read(spark, data_dir)
    model, holdings = run_backtest(
        market, train_model, factors, top_n, periods, folder, needs_tuning=True
    )
    return holdings.withColumns(
        {
            "factor_count": lit(len(model.coefficients)),
            "penalty": lit(model.penalty).cast("decimal(6,3)"),
            "valid_rmse": lit(model.valid_rmse).cast("double"),
        }
    )
