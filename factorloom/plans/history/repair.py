"""Reconcile the stored history against its source and repair it with upserts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from factorloom.functions.calendar import date_literal
from factorloom.operators.dedup import keep_last
from factorloom.operators.reuse import materialize
from factorloom.plans.history.refresh import open_history, pool_rows
from factorloom.plans.market.bars import has_bar_key, get_max_date
from factorloom.sources.history_store import HistoryStore
from factorloom.sources.tables import BAR_COLUMNS, BAR_KEY, BAR_VALUES, read_table
from factorloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Maps each merge action to its day-count column in the reconciliation report.
_DAYS_BY_ACTION = {
    "unchanged": "equal_days",
    "updated": "changed_days",
    "inserted": "missing_days",
    "kept": "surplus_days",
}


def merged(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``history``, returning one row per key with its ``merge_action``.

    On a key match, every source column overwrites the target value, even when it is null.
    """
    target = keep_last(history.where(has_bar_key()), BAR_KEY, "line_no")
    source = keep_last(updates.where(has_bar_key()), BAR_KEY, "row_id")
    in_source = col("row_id").isNotNull()
    in_target = col("line_no").isNotNull()

    def build_bar_struct(alias: str):
        return struct(*(f"{alias}.{name}" for name in BAR_VALUES))

    def merge_column(name: str):
        target_value = col(f"target.`{name}`")
        if name not in source.columns:
            return target_value
        return (
            when(in_source, col(f"source.`{name}`")).otherwise(target_value).alias(name)
        )

    action = (
        when(~in_target, "inserted")
        .when(~in_source, "kept")
        .when(
            build_bar_struct("source").eqNullSafe(build_bar_struct("target")),
            "unchanged",
        )
        .otherwise("updated")
    )
    values = map(merge_column, target.drop(*BAR_KEY, "line_no").columns)
    joined = target.alias("target").join(source.alias("source"), BAR_KEY, "full")
    return joined.select(*BAR_KEY, *values, action.alias("merge_action"))


def repair_history(
    store: HistoryStore, marketinfo: DataFrame, pool: DataFrame
) -> DataFrame:
    """Upsert all market rows for the stock pool into the store and return the merged rows."""
    merged_bars = materialize(merged(store.read(), pool_rows(marketinfo, pool)))
    counts = [
        count_if(col("merge_action") == name).alias(name) for name in _DAYS_BY_ACTION
    ]
    store.save(merged_bars.drop("merge_action"))
    log.info("merged into the history: %s", merged_bars.agg(*counts).first().asDict())
    return merged_bars


def reconcile_by_stock(
    history: DataFrame, marketinfo: DataFrame, pool: DataFrame
) -> DataFrame:
    """Compare each stock in the history or pool with the source, up to the latest stored date."""
    stored = history.where(has_bar_key())
    stocks = materialize(
        stored.select("trade_code", lit(False).alias("in_pool"))
        .union(pool.select("trade_code", lit(True)))
        .groupBy("trade_code")
        .agg(F.max("in_pool").alias("in_pool"))
    )
    source = pool_rows(marketinfo, stocks).where(
        col("dt") <= date_literal(get_max_date(stored))
    )
    action = col("merge_action")
    day_counts = (
        merged(stored, source)
        .groupBy("trade_code")
        .agg(
            *(
                count_if(action == name).alias(label)
                for name, label in _DAYS_BY_ACTION.items()
            ),
            F.min(when(action != "unchanged", col("dt"))).alias("first_mismatch"),
        )
    )
    return stocks.join(day_counts, "trade_code", "left").fillna(
        0, list(_DAYS_BY_ACTION.values())
    )


def history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving bars and corrections into the history, and backfill new pool members."""
    store = open_history(
        resolve_output_folder(spark, "history_upsert", output_dir), data_dir
    )
    marketinfo, pool = (
        read_table(spark, data_dir, name) for name in ("marketinfo", "stock_pool")
    )
    return repair_history(store, marketinfo, pool).select(*BAR_COLUMNS, "merge_action")


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-stock differences between the stored history and the source."""
    table_names = ("price_history", "marketinfo", "stock_pool")
    return reconcile_by_stock(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
