"""Bar ingestion and maintenance: loads, refreshes, repairs, validation and CSV import/export."""

from factorloom.plans.history.csv_exchange import history_csv_export, history_csv_import
from factorloom.plans.history.quality import approx_feed_profile, bar_validation
from factorloom.plans.history.repair import history_reconcile, history_upsert
from factorloom.plans.history.versions import bar_version_history, bars_keep_last

__all__ = [
    "approx_feed_profile",
    "bar_validation",
    "bar_version_history",
    "bars_keep_last",
    "history_csv_export",
    "history_csv_import",
    "history_reconcile",
    "history_upsert",
]
