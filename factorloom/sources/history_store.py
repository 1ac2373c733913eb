"""Price history storage: UTF-8 CSV with a header, sorted by stock and date."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    regexp_count,
    regexp_extract,
    to_date,
)

from factorloom.operators.reuse import persisted
from factorloom.operators.skew import shuffles_sized_for
from factorloom.sources.csv_dialect import (
    BAR_HEADERS,
    MAX_LINES_PER_TASK,
    READ_OPTIONS,
    WRITE_OPTIONS,
    line_in_task,
)
from factorloom.sources.files import Folder
from factorloom.sources.tables import cast_bar_columns
from factorloom.sources.versions import VersionStore

_SCHEMA_FILE = "_schema.ddl"
_EXTENT_FILE = "_extent.json"
_NAMES_BY_HEADER = {header: name for name, header in BAR_HEADERS.items()}


def history_order() -> list[Column]:
    return [asc_nulls_last("trade_code"), asc_nulls_last("dt")]


def read_history_file(
    spark: SparkSession, path: str, date_format: str | None = None
) -> DataFrame:
    """Read another tool's single-file CSV history into a DataFrame for ``HistoryStore.save``.

    Columns are matched by header, missing values are null, and extra columns remain strings.
    Dates are ISO unless a format is given. Unparseable dates or numbers raise an error, as do
    numbers that exceed their column's decimal scale.
    """
    # The file is splittable unless a quoted field spans multiple lines.
    unbalanced_lines = spark.read.text(path).where(
        regexp_count("value", lit('"')) % 2 == 1
    )
    is_multiline = not unbalanced_lines.isEmpty()
    lines = spark.read.csv(
        path, header=True, multiLine=is_multiline, escape='"', mode="FAILFAST"
    )
    line_no = (col("_metadata.file_block_start") + line_in_task()).alias("line_no")
    lines = lines.select(line_no, "*").withColumnsRenamed(_NAMES_BY_HEADER)
    return cast_bar_columns(lines).withColumn("dt", to_date("dt", date_format))


class HistoryStore:
    """Writes each save as a new version, so an interrupted write leaves the last one readable."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._versions = VersionStore(folder)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def extent(self) -> tuple[int, date | None, date | None]:
        """Return the row count and the minimum and maximum dates, as recorded at save time."""
        version = self._versions.latest()
        if version is None:
            return 0, None, None
        if not version.folder.has(_EXTENT_FILE):
            return _extent(self.read())
        row_count, *date_bounds = json.loads(version.folder.read_text(_EXTENT_FILE))
        return row_count, *(
            bound and date.fromisoformat(bound) for bound in date_bounds
        )

    def read(self) -> DataFrame:
        """Read the latest version with its saved schema. ``line_no`` increases in line order."""
        version = self._versions.latest()
        if version is None:
            raise FileNotFoundError(f"no finished history in {self.folder.path}")
        lines = (
            self.folder.spark.read.schema(version.folder.read_text(_SCHEMA_FILE))
            .options(**READ_OPTIONS)
            .csv(version.folder.path)
        )
        # Part files are numbered in sort order, and each is read sequentially by a single task.
        file_no = regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast(
            "bigint"
        )
        line_no = (file_no * MAX_LINES_PER_TASK + line_in_task()).alias("line_no")
        return lines.select(line_no, "*").withColumnsRenamed(_NAMES_BY_HEADER)

    def save(self, df: DataFrame) -> None:
        """Publish ``df`` with all its data columns. Duplicate keys keep their ``line_no`` order."""
        sort_keys = history_order() + (["line_no"] if "line_no" in df.columns else [])
        lines = df.orderBy(*sort_keys).drop("line_no").withColumnsRenamed(BAR_HEADERS)
        with persisted(df), self._versions.publishing() as version_folder:
            extent = _extent(df)
            # A file is read by one task, so a longer history needs more files, not larger ones.
            with shuffles_sized_for(df.sparkSession, extent[0]):
                lines.write.options(**WRITE_OPTIONS).csv(version_folder.path)
            version_folder.write_text(_SCHEMA_FILE, lines.schema.toNullable().toDDL())
            version_folder.write_text(_EXTENT_FILE, json.dumps(extent, default=str))


def _extent(df: DataFrame) -> tuple[int, date | None, date | None]:
    return tuple(df.agg(count("*"), F.min("dt"), F.max("dt")).first())
