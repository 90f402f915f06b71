"""Tests for request validation (against Python's JSON parser) and scoring output tables."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from panelcast.datasets import write_with_quarantine
from panelcast.models import scoring
from tests.brute_force import predict
from tests.tables import record

# Hypothesis strategies for synthetic requests, most of them deliberately malformed.
NUMBERS = st.sampled_from(
    [
        "0",
        "-0",
        "3",
        "3.0",
        "3.5",
        "1e2",
        "1E-2",
        "1e999",
        "01",
        "1.",
        ".5",
        "+1",
        "0x1",
        "1d",
        "9" * 45,
        "NaN",
        "-Infinity",
        "0.0001",
        "true",
        "null",
        "",
        "[]",
        '{"a":1,"a":2}',
        "1\\n",
    ]
)
VALUES = NUMBERS | NUMBERS.map('"{}"'.format) | st.text(max_size=4).map(json.dumps)
NAMES = st.sampled_from(["item_id", "lag_7", "month", "Month", "m\\u006fnth", "x"])
EXTRA_FIELDS = st.lists(st.tuples(NAMES, VALUES), max_size=3)
RECORDS = EXTRA_FIELDS.map(
    lambda fields: json.dumps(record())[:-1]
    + "".join(f',"{k}":{v}' for k, v in fields)
    + "}"
)
BODY_PADDING = st.sampled_from(
    ["", "", "", "", "", " \r\n\t", "\ufeff", "\f", "]", ",1]", "/**/", "{}", "\x00"]
)


def padded_bodies(bodies: st.SearchStrategy[str]) -> st.SearchStrategy[list[str]]:
    return st.lists(
        st.tuples(BODY_PADDING, bodies, BODY_PADDING).map("".join),
        min_size=60,
        max_size=60,
    )


bulk_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def test_write_with_quarantine_runs_one_task_per_partition(spark):
    def emit_task_id(batches):
        for _ in batches:
            yield pa.record_batch(
                {
                    "task": [TaskContext.get().taskAttemptId()],
                    "error": pa.nulls(1, pa.string()),
                }
            )

    n_partitions = spark.sparkContext.defaultParallelism + 12
    df = spark.range(0, n_partitions, 1, n_partitions).mapInArrow(
        emit_task_id, "task long, error string"
    )
    valid_df, quarantined_df = write_with_quarantine(
        df, (None, ["task"]), (None, ["task", "error"])
    )
    assert (valid_df.distinct().count(), quarantined_df.count()) == (n_partitions, 0)
