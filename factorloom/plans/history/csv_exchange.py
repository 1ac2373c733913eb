"""Import bars from raw CSV files and export the history as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    date_format,
    lit,
    regexp_extract,
    replace,
    when,
)

from factorloom.operators.dedup import keep_last
from factorloom.operators.ranking import with_row_position
from factorloom.operators.reuse import materialize
from factorloom.sources.csv_dialect import BAR_HEADERS, write_formatted_lines
from factorloom.sources.files import Folder
from factorloom.sources.history_store import history_order
from factorloom.sources.raw_csv import parse_bars, read_lines
from factorloom.sources.tables import BAR_COLUMNS, BAR_KEY, BAR_VALUES, read_table
from factorloom.sources.versions import VersionStore, replacing_latest
from factorloom.sources.workspace import resolve_output_folder


def import_csv_files(
    input_folder: Folder, output: Folder, strict: bool = False
) -> DataFrame:
    """Publish valid lines to ``bars`` and invalid lines to ``quarantine``; return all lines.

    In ``strict`` mode, an unparseable date fails the import before anything is written.
    """
    lines = materialize(parse_bars(read_lines(input_folder.spark, input_folder.path)))
    status = col("status")
    if strict and (bad_row := lines.where(status == "bad_date").first()):
        raise ValueError(
            f"no valid date in line {bad_row.line_no} of {bad_row.file}: {bad_row.text}"
        )
    with VersionStore(output).publishing() as staging:
        bars = lines.where(status == "ok").select("file", "line_no", *BAR_COLUMNS)
        bars.write.parquet(staging.child("bars").path)
        quarantined = lines.where(status != "ok").select(
            "file", "line_no", "text", "status"
        )
        quarantined.write.parquet(staging.child("quarantine").path)
    return lines


def unpack_archive(archive: DataFrame, folder: Folder) -> None:
    """Write each non-empty archived CSV to a file under ``file_id=<id>/``, from the executors."""
    csv_texts = archive.where(col("csv_text") != "").select("file_id", "csv_text")
    repartitioned = csv_texts.repartition(
        folder.spark.sparkContext.defaultParallelism, "file_id"
    )
    repartitioned.write.partitionBy("file_id").text(folder.path, lineSep="\r\n")


def export_history(history: DataFrame, output: Folder) -> DataFrame:
    """Publish the latest row per day and stock as CSV; return ``row_pos`` and ``csv_line``.

    Reading the files in ``latest`` in filename order yields lines sorted by stock and day.
    """
    bars = with_row_position(
        keep_last(history, BAR_KEY, "line_no"), history_order(), "row_pos"
    )
    fields = [
        date_format("dt", "yyyy-MM-dd"),
        _quote_if_needed(col("trade_code")),
        *(col(name).cast("string") for name in BAR_VALUES),
    ]
    lines = bars.select(
        "row_pos", array_join(array(*fields), ",", "").alias("csv_line")
    )
    with replacing_latest(output) as staging:
        write_formatted_lines(lines.select("csv_line"), BAR_HEADERS.values(), staging)
    return lines


def _quote_if_needed(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def history_csv_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the archived raw CSV files into typed rows and quarantine invalid lines."""
    folder = resolve_output_folder(spark, "csv_import", output_dir)
    with VersionStore(folder.child("unpacked")).publishing() as input_folder:
        unpack_archive(read_table(spark, data_dir, "history_files"), input_folder)
    lines = import_csv_files(input_folder, folder.child("imported"), strict)
    file_id = regexp_extract("file", r"/file_id=(-?[0-9]+)/[^/]*$", 1).cast("bigint")
    return lines.select(file_id.alias("file_id"), "line_no", "status", *BAR_COLUMNS)


def history_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history as CSV, one line per day and stock, and return the written lines."""
    history = read_table(spark, data_dir, "price_history")
    return export_history(
        history, resolve_output_folder(spark, "csv_export", output_dir)
    )
