"""Test that incremental updates produce the same tables regardless of batching, duplicates and interruptions."""

from __future__ import annotations

import shutil
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from panelcast.sources import files
from panelcast.sources.versioned import VersionedTable
from tests.faults import stopping_at
from tests.tables import (
    add_rows,
    date_of,
)


def copy_inputs_with_rows(
    target_dir: Path, data_dir: str, table_name: str, rows: Sequence[tuple]
) -> str:
    """Copy the input tables to ``target_dir``, replacing the contents of ``table_name`` with ``rows``."""
    shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    add_rows(target_dir, table_name, rows)
    return str(target_dir)


@pytest.mark.parametrize("max_patch_bytes", [0, 500, 10**6])
def test_merge_upserts_rows_via_patch_or_rewrite(spark, tmp_path, max_patch_bytes):
    table = VersionedTable(
        spark, str(tmp_path), ["a", "b"], F.col("a") % 3, max_patch_bytes
    )
    rng, expected = np.random.default_rng(0), {}
    for version in range(1, 5):
        changes = {
            (int(a), [None, "x"][b]): version
            for a, b in rng.integers([3 * version, 2], size=(12, 2))
        }
        changes_df = spark.createDataFrame(list(changes), "a int, b string")
        (table.merge if table.exists() else table.create)(changes_df, last=version)
        expected |= changes
        actual = VersionedTable(spark, str(tmp_path)).read().collect()
        assert (
            len(actual) == len(expected)
            and {(a, b): row_version for a, b, row_version in actual} == expected
        )
    assert {row[:2] for row in table.read([1]).collect()} == {
        key for key in expected if key[0] % 3 == 1
    }
    assert table.notes() == {"last": 4}
    active_files = " ".join(table.read().inputFiles())
    assert table.unused_folders() and not any(
        folder in active_files for folder in table.unused_folders()
    )


def test_current_version_lookup_avoids_linear_scan(monkeypatch):
    for latest in (0, 1, 2, 3, 64, 1000):
        calls = []
        monkeypatch.setattr(
            files,
            "exists",
            lambda _, path: calls.append(path) or int(Path(path).stem) <= latest,
        )
        assert VersionedTable(None, "table").version() == latest and len(calls) <= 21


def test_interrupted_merge_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), ["id"], F.col("id") % 2, max_patch_bytes=0
    )
    table.create(spark.range(3))
    with stopping_at("_versions"):
        table.merge(spark.range(9))
    assert sorted(table.read().collect()) == [(0, 1), (1, 1), (2, 1)]
