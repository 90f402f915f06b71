"""Streaming jobs give the result of one whole delivery, however it is cut and wherever they stop."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from panelcast.equivalent_sql import build_sql
from panelcast.streaming import requests, sales
from panelcast.streaming.feeds import Feed
from tests.comparing import assert_same_rows, run_sql
from tests.faults import stopping_at
from tests.tables import add_rows, edge_case_reports, edge_case_requests

JOBS = [
    requests.score_stream,
    requests.request_traffic_stream,
    requests.live_accuracy_stream,
    sales.daily_sales_stream,
    sales.online_features_stream,
    sales.active_status_stream,
]


def append_stream_inputs(folder: Path, part: slice) -> None:
    add_rows(folder, "sales_reports", edge_case_reports()[part])
    add_rows(folder, "forecast_requests", edge_case_requests()[part])


@pytest.fixture
def inbox(awkward_dir, tmp_path) -> Path:
    """The input tables before any report or request has arrived."""
    feeds = shutil.ignore_patterns("sales_reports.parquet", "forecast_requests.parquet")
    return shutil.copytree(awkward_dir, tmp_path / "inbox", ignore=feeds)


@pytest.mark.parametrize("job", JOBS)
def test_late_and_repeated_deliveries_across_restarts(
    spark, awkward_dir, inbox, tmp_path, job
):
    def run():
        return job(
            spark,
            str(inbox),
            output=str(tmp_path / "output"),
            feed=Feed(files_per_batch=1),
        )

    append_stream_inputs(inbox, slice(None, None, -2))
    run()
    append_stream_inputs(inbox, slice(-2, None, -2))
    append_stream_inputs(inbox, slice(None, None, 3))
    if job is not requests.score_stream:
        with stopping_at(
            "accuracy/_versions"
            if job is requests.live_accuracy_stream
            else "_versions"
        ):
            run()
    assert_same_rows(run(), run_sql(build_sql(job.__name__), awkward_dir))
    assert not spark.streams.active


def test_a_batch_that_is_replayed_is_not_answered_twice(spark, awkward_dir, tmp_path):
    requests.score_stream(spark, awkward_dir, output=str(tmp_path))
    # Without its commit mark, the batch looks as if the job had stopped just after writing it.
    for mark in (tmp_path / "_checkpoints/responses/commits").iterdir():
        mark.unlink()
    answers = requests.score_stream(spark, awkward_dir, output=str(tmp_path))
    assert_same_rows(answers, run_sql(build_sql("score_stream"), awkward_dir))


@pytest.mark.parametrize("job", JOBS[:4])
def test_nothing_has_arrived_yet(spark, inbox, job):
    for name in ("sales_reports", "forecast_requests"):
        (inbox / f"{name}.parquet").mkdir()
    assert job(spark, str(inbox)).isEmpty()
