"""The input tables and their schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, raise_error, when
from pyspark.sql.types import StructType

BAR_KEY = ["dt", "trade_code"]
PRICES = ["open_price", "high_price", "low_price", "close_price"]
BAR_VALUES = [*PRICES, "volume", "amount"]
BAR_COLUMNS = [*BAR_KEY, *BAR_VALUES]
BAR_TYPES = {
    "dt": "date",
    "trade_code": "string",
    **dict.fromkeys(PRICES, "decimal(12,2)"),
    "volume": "bigint",
    "amount": "decimal(18,2)",
}
_VALUES_SCHEMA = ", ".join(f"{name} {BAR_TYPES[name]}" for name in BAR_VALUES)
BAR_SCHEMA = f"dt date, trade_code string, {_VALUES_SCHEMA}"
BAR_VERSION_SCHEMA = f"dt date, trade_code string, row_id bigint, {_VALUES_SCHEMA}"

SCHEMAS = {
    # Every ingested version of a daily bar; a higher row_id supersedes a lower one.
    "marketinfo": f"row_id bigint, {BAR_SCHEMA}, remark string, loaded_at timestamp_ntz",
    # The stock pool's existing price history; a higher line_no supersedes a lower one.
    "price_history": f"line_no bigint, {BAR_SCHEMA}",
    # An archive of raw CSV exports, one whole file per row.
    "history_files": "file_id bigint, file_name string, csv_text string",
    "securities": (
        "trade_code string, sec_name string, industry string, list_date date, delist_date date"
    ),
    # Special treatment (ST) periods, the exchange's risk warning; a null end_dt is open-ended.
    "st_periods": "trade_code string, start_dt date, end_dt date, st_kind string",
    # The manually maintained list of stocks whose history is refreshed.
    "stock_pool": "trade_code string, pool_style string",
    "trade_calendar": "dt date",
    "strategies": "strategy_id bigint, risk_profile string, top_n int, capital decimal(18,2)",
    # Every signal record that the strategies emitted; a higher line_id supersedes a lower one.
    "signal_archive": (
        "line_id bigint, strategy_id bigint, trade_code string, weight double, pred double, "
        "signal_date date, exec_date date"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_merged_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a bar table with its declared schema plus any extra columns found in its files."""
    path = f"{data_dir}/{name}.parquet"
    merged_schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    if missing := [
        key for key in BAR_KEY if key not in map(str.lower, merged_schema.names)
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    extra_fields = [
        field
        for field in merged_schema
        if field.name.lower() not in declared_schema.names
    ]
    return spark.read.schema(StructType([*declared_schema, *extra_fields])).parquet(
        path
    )


def cast_bar_columns(df: DataFrame) -> DataFrame:
    """Cast prices, volume and amount to their storage types, filling missing columns with null.

    A value that does not fit its type raises an error instead of being rounded.
    """
    dtypes = dict(df.dtypes)

    def cast_column(name: str) -> Column:
        if name not in dtypes:
            return lit(None).cast(BAR_TYPES[name])
        exact = col(name).try_cast("decimal(38,10)")
        value = exact.try_cast(BAR_TYPES[name])
        error_msg = concat(lit(f"{name} does not fit {BAR_TYPES[name]}: "), col(name))
        return when(isnull(name) | (value == exact), value).otherwise(
            raise_error(error_msg)
        )

    return df.withColumns(
        {n: cast_column(n) for n in BAR_VALUES if dtypes.get(n) != BAR_TYPES[n]}
    )
