"""Tests for the CLI and job output locations."""

import json
from datetime import date
from unittest.mock import Mock

import pytest

from factorloom.cli import main
from factorloom.sources.workspace import shared_folder


def test_runs_job_with_options_and_saves_result(spark, awkward_dir, folder):
    main(
        ["weekly_holdings", awkward_dir, "--sizes", "2", "3", "--save-to", folder.path]
    )
    assert {row.top_n for row in spark.read.parquet(folder.path).collect()} == {2, 3}


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(make_mock_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session("yarn", None))
    assert shared_folder(make_mock_session("local[2]", None))
