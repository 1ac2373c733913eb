"""An incrementally maintained result table whose changes are published after every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from factorloom.operators.bounded import create_local_dataframe
from factorloom.sources.files import Folder
from factorloom.sources.period_tables import KeyedTable
from factorloom.sources.versions import VersionStore
from factorloom.streaming.closes import ChangedStocks


class ChangeFeed:
    """A change data feed with one version per batch, containing only the rows that changed.

    ``change`` is ``raised`` for inserts and updates, and ``withdrawn`` for deletes. Publishing is
    idempotent: a batch retried after a restart reuses its committed version, so no change is
    emitted twice. The result has one row per stock, or one per stock and ``day``.
    """

    def __init__(self, folder: Folder, schema: str, day: str | None = None):
        self._spark = folder.spark
        self._versions = VersionStore(folder)
        self._schema = f"{schema}, change string, batch_no bigint"
        self._columns = StructType.fromDDL(schema).names
        self._day = day
        self._keys = ["trade_code", day] if day else ["trade_code"]
        state_folder = folder.child("standing")
        self._table = KeyedTable(
            state_folder, self._schema, self._keys, "batch_no", day
        )

    def current(self) -> DataFrame:
        return self._standing(self._table.read())

    def latest_changes(self) -> DataFrame:
        if latest := self._versions.latest():
            return self._spark.read.schema(self._schema).parquet(latest.folder.path)
        return create_local_dataframe(self._spark, [], self._schema)

    def publish(
        self, changed_stocks: ChangedStocks, df: DataFrame, batch_no: int
    ) -> None:
        """Replace the rows for the changed stocks and dates with ``df``; keep all other rows."""
        if not self._versions.has_reached(batch_no):
            row = struct(*self._columns)
            before = col("before")
            after = col("after")
            change_type = when(after.isNull(), "withdrawn").otherwise("raised")
            changes = (
                self._standing(changed_stocks.rows_in(self._table, self._day))
                .select(*self._keys, row.alias("before"))
                .join(df.select(*self._keys, row.alias("after")), self._keys, "full")
                .where(~before.eqNullSafe(after))
                .select(
                    coalesce(after, before).alias("row"), change_type.alias("change")
                )
                .select(
                    "row.*", "change", lit(batch_no).cast("bigint").alias("batch_no")
                )
            )
            with self._versions.publishing(batch_no) as version_folder:
                changes.write.parquet(version_folder.path)
        self._table.upsert(self.latest_changes())
        self._versions.expire()

    def _standing(self, df: DataFrame) -> DataFrame:
        return df.where(col("change") != "withdrawn").select(*self._columns)
