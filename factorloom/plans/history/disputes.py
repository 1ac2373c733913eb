"""Refresh the history from a source with no version ordering, flagging conflicting bars."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct

from factorloom.operators.bounded import create_local_dataframe
from factorloom.operators.reuse import materialize
from factorloom.plans.history.refresh import Fetch, refresh, winning_versions
from factorloom.plans.history.summary import LoadSummary
from factorloom.sources.history_store import HistoryStore
from factorloom.sources.tables import BAR_SCHEMA, BAR_VALUES

log = logging.getLogger(__name__)


def refresh_and_flag_conflicts(store: HistoryStore, fetch: Fetch) -> DataFrame:
    """Refresh the history and return the new bars, with conflicts flagged for review.

    ``source_rows`` counts a bar's fetched versions, and ``is_disputed`` is true if any two of
    them differ in a price, the volume or the amount.
    """
    start = LoadSummary(*store.extent()).next_start
    fetched = (
        fetch(start)
        if start
        else create_local_dataframe(store.folder.spark, [], BAR_SCHEMA)
    )
    values = struct(*(name for name in BAR_VALUES if name in fetched.columns))
    audit_aggs = {
        "source_rows": count("*"),
        "is_disputed": F.min(values) != F.max(values),
    }
    new_bars = materialize(
        winning_versions(fetched, *(c.alias(name) for name, c in audit_aggs.items()))
    )
    refresh(store, lambda _: new_bars.drop(*audit_aggs))
    counts = new_bars.agg(
        F.sum("source_rows"), count("*"), count_if("is_disputed")
    ).first()
    log.info(
        "%d fetched rows gave %d bars, %d of them disputed", *(n or 0 for n in counts)
    )
    return new_bars
