"""The run log: an append-only table of training run parameters and metrics."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.runtime import create_local_dataframe
from panelcast.sources.tables import append_once, read_or_empty, table_path

_ENTRIES_PER_RUN = 1000


def stable_id(*parts: object) -> int:
    """Hash ``parts`` to a deterministic, unsigned 48-bit ID."""
    return int.from_bytes(
        hashlib.blake2b(repr(parts).encode(), digest_size=6).digest(), "big"
    )


def active_dataset_params(threshold: float) -> dict[str, object]:
    """Return the parameters that mark a run as using only active series."""
    return {"dataset": "active_items_only", "zero_pct_threshold": threshold}


def mean_score(scores: Iterable[float | None]) -> float | None:
    """Return the unweighted mean of the non-null fold scores, or None if there are none."""
    non_null_scores = [score for score in scores if score is not None]
    return fmean(non_null_scores) if non_null_scores else None


def backtest_metrics(fold_mapes: Sequence[float | None]) -> dict[str, float | None]:
    """Build the metrics logged for a backtest from its MAPEs, given in fold order."""
    mean_mape = mean_score(fold_mapes)
    return {
        **{f"fold_{fold}_mape": mape for fold, mape in enumerate(fold_mapes, start=1)},
        "mean_mape": mean_mape,
        "approx_accuracy_pct": None if mean_mape is None else (1 - mean_mape) * 100,
    }


@dataclass(frozen=True)
class RunLog:
    """Reader and writer for the ``run_log`` table in ``folder``."""

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        return read_or_empty(self.spark, self.folder, "run_log")

    def record(
        self,
        experiment: str,
        run_name: str,
        params: Mapping[str, object],
        metrics: Mapping[str, float | None],
        run_key: str | None = None,
    ) -> int:
        """Append a run atomically and return its ``run_id``.

        ``run_key`` is an idempotency key, such as the scheduler's run date, that distinguishes a retry from
        a new run with the same name. Retries are no-ops. Without a key, every call creates a new run.
        """
        identity = (experiment, run_name, run_key or uuid.uuid4().hex)
        for attempt in count():
            run_id = stable_id(*identity, attempt)
            existing_run = (
                self.entries()
                .where(F.col("run_id") == run_id)
                .select("experiment", "run_name")
                .first()
            )
            if existing_run == (experiment, run_name):
                return run_id
            if existing_run is None:
                break
        run = dict(run_id=run_id, experiment=experiment, run_name=run_name)
        self._append(f"run-{run_id}", run_id, run, params, metrics)
        return run_id

    def attach(
        self, run_id: int, experiment: str, run_name: str, params: Mapping[str, object]
    ) -> None:
        """Add parameters to a run atomically. A retry with the same parameter names is a no-op."""
        params_id = stable_id(run_id, *params)
        run = dict(run_id=run_id, experiment=experiment, run_name=run_name)
        self._append(f"run-{run_id}-{params_id}", params_id, run, params, {})

    def _append(
        self,
        idempotency_key: str,
        base_id: int,
        run: dict,
        params: Mapping,
        metrics: Mapping,
    ) -> None:
        payloads = [
            *(
                dict(kind="param", entry_name=key, param_value=str(value))
                for key, value in params.items()
            ),
            *(
                dict(kind="metric", entry_name=key, metric_value=value)
                for key, value in metrics.items()
            ),
        ]
        run = dict(run, logged_at=dt.datetime.now(dt.timezone.utc))
        entries = [
            dict(run, **payload, entry_id=base_id * _ENTRIES_PER_RUN + i)
            for i, payload in enumerate(payloads)
        ]
        append_once(
            create_local_dataframe(self.spark, entries, schemas.RUN_LOG),
            table_path(self.folder, "run_log"),
            idempotency_key,
        )
