"""Tests for the model registry, model exports, the run log and their end-to-end workflow."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pytest

from panelcast.datasets import load_validated_requests
from panelcast.equivalent_sql import build_sql
from panelcast.plans import run_records
from panelcast.sources.registry import ModelNotFoundError, Registry, load_export
from panelcast.sources.runs import RunLog, backtest_metrics, stable_id
from tests.comparing import assert_same_rows, run_sql
from tests.faults import stopping_at
from tests.tables import START, add_rows, make_random_forest


def test_versions_increment_per_model_name_and_earlier_versions_are_retained(
    spark, tmp_path
):
    registry = Registry(spark, str(tmp_path))
    assert [
        registry.register(name, make_random_forest(run_id), run_id)
        for run_id, name in enumerate(["a", "A", "a"])
    ] == [1, 1, 2]
    assert [registry.load("a", version).forest for version in (1, 2)] == [
        make_random_forest(0),
        make_random_forest(2),
    ]


@pytest.mark.parametrize("table", ["model_nodes", "model_versions"])
def test_interrupted_registration_is_not_visible_and_retries_are_idempotent(
    spark, tmp_path, table
):
    registry = Registry(spark, str(tmp_path))
    forest = make_random_forest(0)
    with stopping_at(f"{table}.parquet"):
        registry.register("a", forest, run_id=7)
    assert registry.versions().isEmpty()
    assert [registry.register("a", forest, run_id=7) for _ in range(2)] == [1, 1]
    assert (registry.versions().count(), registry.nodes().count()) == (
        1,
        len(forest.nodes()),
    )


def test_large_registry_is_loaded_in_batches(spark, awkward_dir):
    registry = Registry(spark, awkward_dir)
    (all_models,), batches = registry.cohorts(), list(registry.cohorts(max_nodes=50))
    assert (
        len(batches) == 3
        and {key: forest for batch in batches for key, forest in batch.items()}
        == all_models
    )


def test_retried_backtest_is_appended_to_run_log_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        entries_df = run_records.record_backtest_run(
            spark, awkward_dir, runs=str(tmp_path)
        )
    assert dict(
        entries_df.where("kind = 'param'").select("entry_name", "param_value").collect()
    ) == {
        "n_splits": "3",
        "horizon": "28",
        "dataset": "active_items_only",
        "zero_pct_threshold": "0.7",
    }
    before_df, after_df = (
        RunLog(spark, log_dir).entries() for log_dir in (awkward_dir, str(tmp_path))
    )
    assert (
        before_df.exceptAll(after_df).isEmpty()
        and after_df.exceptAll(before_df).count() == entries_df.count() == 9
    )


def test_run_id_collision_generates_new_stable_id(spark, tmp_path):
    existing_id = stable_id("nightly", "new", "key", 0)
    add_rows(
        tmp_path,
        "run_log",
        [(1, existing_id, "nightly", "old", "param", "a", "1", None, START)],
    )
    first_id, retry_id = (
        RunLog(spark, str(tmp_path)).record("nightly", "new", {"a": 2}, {}, "key")
        for _ in range(2)
    )
    assert first_id == retry_id != existing_id


def test_backtest_mean_ignores_null_fold_scores():
    assert list(backtest_metrics([0.5, None, 1.0]).values()) == [
        0.5,
        None,
        1.0,
        0.75,
        25.0,
    ]
    assert set(backtest_metrics([None]).values()) == {None}
