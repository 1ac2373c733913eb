import pytest
from pyspark.sql import DataFrameWriter

from factorloom.plans.factors.panel import MAX_CACHED_VALUES_SETTING
from tests.scale.plans import get_shuffle_row_counts


@pytest.fixture
def stored(spark, settings, monkeypatch) -> list:
    """Record persisted and checkpointed DataFrames, treating every panel as too large to cache."""
    settings(MAX_CACHED_VALUES_SETTING, 0)
    recorded_dfs, df_class = [], type(spark.range(0))

    def spy_on(method):
        def wrapper(df):
            recorded_dfs.append(df)
            return method(df)

        return wrapper

    for name in ("persist", "checkpoint"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    return recorded_dfs


@pytest.fixture
def small_tasks(monkeypatch) -> int:
    """Lower the deliveries-per-task limit so that a small market dataset is treated as large."""
    monkeypatch.setattr(
        "factorloom.plans.market.bars._DELIVERIES_PER_TASK", 2000, raising=False
    )
    return 2000


@pytest.fixture
def shuffled(settings, monkeypatch) -> list[int]:
    """Record shuffle row counts for each Parquet write, with automatic broadcast joins disabled."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        row_counts.extend(get_shuffle_row_counts(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return row_counts
