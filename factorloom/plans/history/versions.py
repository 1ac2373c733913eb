"""Bar versions: deduplication to the latest version, and SCD Type 2 version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lag, lead, row_number, struct

from factorloom.operators.dedup import keep_last
from factorloom.operators.ranking import with_group_position
from factorloom.operators.skew import transform_by_group_size
from factorloom.plans.market.bars import has_bar_key
from factorloom.sources.dated import read_by_month, write_by_month
from factorloom.sources.files import Folder
from factorloom.sources.tables import BAR_KEY, BAR_VALUES, read_table
from factorloom.sources.versions import VersionStore
from factorloom.sources.workspace import resolve_output_folder


def compact_bar_versions(marketinfo: DataFrame) -> DataFrame:
    """Return the latest version and the version count for each key, including null keys."""
    versions = marketinfo.select(*BAR_KEY, "row_id", *BAR_VALUES, "remark")
    return keep_last(versions, BAR_KEY, "row_id", count("*").alias("version_count"))


def build_version_history(marketinfo: DataFrame) -> DataFrame:
    """Return one row per change in a bar's values, with that version's validity interval."""
    bar = struct(*BAR_VALUES).alias("bar")
    known_from = col("loaded_at").alias("known_from")
    deliveries = marketinfo.where(has_bar_key()).select(
        *BAR_KEY, "row_id", bar, known_from
    )
    return transform_by_group_size(
        deliveries, BAR_KEY, _build_versions_with_windows, _build_versions_with_joins
    )


def _has_changed() -> Column:
    return ~col("bar").eqNullSafe(col("previous_bar"))


def _select_version_columns(
    changes: DataFrame, version_no: Column, known_until: Column
) -> DataFrame:
    return changes.select(
        *BAR_KEY,
        version_no.cast("bigint").alias("version_no"),
        "row_id",
        "bar.*",
        "known_from",
        known_until.alias("known_until"),
    )


def _build_versions_with_windows(deliveries: DataFrame) -> DataFrame:
    window = Window.partitionBy(*BAR_KEY).orderBy("row_id")
    changes = deliveries.withColumn("previous_bar", lag("bar").over(window)).where(
        _has_changed()
    )
    return _select_version_columns(
        changes, row_number().over(window), lead("known_from").over(window)
    )


def _build_versions_with_joins(deliveries: DataFrame) -> DataFrame:
    """Build versions for skewed keys, using self-joins on row position instead of lag/lead."""

    def with_shifted_column(
        df: DataFrame, input_col: str, offset: int, output_col: str
    ) -> DataFrame:
        numbered = with_group_position(df, BAR_KEY, ["row_id"])
        shifted_position = (col("position") - offset).alias("position")
        shifted = numbered.select(
            *BAR_KEY, shifted_position, col(input_col).alias(output_col)
        )
        return numbered.join(shifted, [*BAR_KEY, "position"], "left")

    changes = with_shifted_column(deliveries, "bar", -1, "previous_bar").where(
        _has_changed()
    )
    changes = with_shifted_column(
        changes.select(*deliveries.columns), "known_from", 1, "known_until"
    )
    return _select_version_columns(changes, col("position"), col("known_until"))


def _publish(df: DataFrame, folder: Folder) -> DataFrame:
    with VersionStore(folder).publishing() as version_folder:
        write_by_month(df, version_folder)
    return read_by_month(version_folder, df.schema)


def bars_keep_last(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each date and stock in the market table, partitioned by month."""
    bars = compact_bar_versions(read_table(spark, data_dir, "marketinfo"))
    return _publish(bars, resolve_output_folder(spark, "compacted_bars", output_dir))


def bar_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the point-in-time history of each bar so that past runs can be reproduced."""
    versions = build_version_history(read_table(spark, data_dir, "marketinfo"))
    return _publish(versions, resolve_output_folder(spark, "bar_versions", output_dir))
