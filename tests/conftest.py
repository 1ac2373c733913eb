from __future__ import annotations

import os

import pytest

from factorloom.plans.market.bars import Market
from factorloom.plans.models.sql import TRAINING_SET_SQL
from factorloom.session import build_session
from factorloom.sources.files import Folder
from tests.compare import run_sql
from tests.markets import generate_dirty_market, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn300m -XX:ReservedCodeCacheSize=512m",
        f"-Dderby.stream.error.file={tmp_dir}/derby.log",
    ]
    session = build_session(
        "tests",
        {
            "spark.master": "local[3]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "3",
            # Keep small test tables spread across several partitions, as large tables would be.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    originals = {}

    def set_conf(name: str, value) -> None:
        originals.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in originals.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_dirty_market())


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def either_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def market(spark, awkward_dir) -> Market:
    return Market.read(spark, awkward_dir)


@pytest.fixture(scope="session")
def examples(awkward_dir):
    """Return the SQL reference training set for the dirty market data as a pandas DataFrame."""
    return (
        run_sql(TRAINING_SET_SQL, awkward_dir)
        .to_pandas()
        .set_index(["dt", "trade_code"])
    )
