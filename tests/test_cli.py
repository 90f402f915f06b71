"""Tests for the CLI and default job output locations."""

from __future__ import annotations

import logging
from types import SimpleNamespace

import pytest

from panelcast import cli, runtime


def run(command: str) -> None:
    cli.main(command.split())


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert runtime.scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
