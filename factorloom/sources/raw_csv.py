"""Reader for manually created CSV exports whose columns differ between files.

Spark's CSV reader applies one column order to all files and does not expose line numbers. The files
are therefore read as text, which still splits a large file across tasks, and each line is joined to
the header of its own file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    first,
    get,
    greatest,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from factorloom.operators.reuse import materialize
from factorloom.session import setting
from factorloom.sources.csv_dialect import BAR_HEADERS
from factorloom.sources.tables import BAR_TYPES, BAR_VALUES

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*),"
_DATE_PATTERN = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?: (?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2})?\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"

# By default Spark lists each subfolder in a separate task, and counts every file as 4 MB or more.
# For an archive of small files, task startup overhead then dominates.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_FILE_OPEN_COST = "128k"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty lines of the UTF-8 files in ``folder``, excluding header lines.

    Columns are ``file``, ``line_no`` (the header is line 1), ``text`` and the file's ``header``.
    """
    with setting(
        spark, _LISTING_TASKS_SETTING, str(4 * spark.sparkContext.defaultParallelism)
    ):
        raw_lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    with setting(spark, _FILE_OPEN_COST_SETTING, _FILE_OPEN_COST):
        lines = materialize(
            raw_lines.select(
                col("_metadata.file_path").alias("file"),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("id"),
                regexp_replace("value", r"\r\z", "").alias("text"),
            )
        )
    file_window = Window.partitionBy("file").orderBy("block")
    header = regexp_replace(first("first_line").over(file_window), r"\A\x{FEFF}", "")
    line_offset = F.sum("line_count").over(file_window) - col("line_count")
    blocks = (
        lines.groupBy("file", "block")
        .agg(
            count("*").alias("line_count"),
            F.min("id").alias("first_id"),
            min_by("text", "id").alias("first_line"),
        )
        .select(
            "file",
            "block",
            (line_offset + 1 - col("first_id")).alias("shift"),
            _fields(header).alias("header"),
        )
    )
    return (
        lines.join(blocks, ["file", "block"])
        .select("file", (col("id") + col("shift")).alias("line_no"), "text", "header")
        .where((col("line_no") > 1) & (col("text") != ""))
    )


def parse_bars(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and the typed bar columns, which are null unless it is ``ok``."""
    raw_cols = {
        f"raw_{name}": nullif(
            get("fields", array_position("header", header) - 1), lit("")
        )
        for name, header in BAR_HEADERS.items()
    }
    typed_cols = {
        "dt": regexp_extract("raw_dt", _DATE_PATTERN, 1).try_cast("date"),
        "trade_code": col("raw_trade_code"),
        **{
            name: _parse_number(col(f"raw_{name}"), BAR_TYPES[name])
            for name in BAR_VALUES
        },
    }
    parse_errors = [
        col(f"raw_{name}").isNotNull() & col(name).isNull() for name in BAR_VALUES
    ]
    status = (
        when(size("fields") != size("header"), "field_count")
        .when(col("dt").isNull(), "bad_date")
        .when(col("trade_code").isNull(), "no_code")
        .when(greatest(*parse_errors), "bad_number")
        .otherwise("ok")
    )
    bar_cols = [
        when(col("status") == "ok", col(name)).alias(name) for name in typed_cols
    ]
    return (
        lines.withColumn("fields", _fields(col("text")))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("status", status)
        .select("file", "line_no", "text", "status", *bar_cols)
    )


def _fields(line: Column) -> Column:
    """Split a CSV line on unquoted commas, strip enclosing quotes and unescape doubled quotes."""

    def unquote(field: Column) -> Column:
        inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), inner).otherwise(
            field
        )

    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def _parse_number(text: Column, kind: str) -> Column:
    return when(
        text.rlike(_INTEGER_PATTERN if kind == "bigint" else _DECIMAL_PATTERN),
        text.try_cast(kind),
    )
