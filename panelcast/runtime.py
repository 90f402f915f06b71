"""Spark runtime utilities for sessions, partition sizing, checkpoints, broadcasts and package distribution."""

from __future__ import annotations

import atexit
import io
import math
import shutil
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.sources import files

MAX_BROADCAST_BYTES = 32 * 2**20
INPUT_BYTES_PER_TASK = 16 * 2**20
ROWS_PER_TASK = 500_000  # Small enough for a task to sort its daily rows in memory

_contexts_with_package = weakref.WeakSet()


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the project defaults. The caller configures the master and resources."""
    return SparkSession.builder.appName("panelcast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # The jobs share large generated classes, which are expensive to recompile.
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` to queries started within the block, then restore the previous session config."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_num_partitions(
    spark: SparkSession, *sources: DataFrame, n_rows: int = 0
) -> int:
    """Estimate a partition count for compute-heavy stages, at least one per 16 MB of input files in ``sources``.

    Adaptive query execution coalesces shuffle partitions by size, which would leave most cores idle when
    each small row is exploded into a thousand days or used to fit a model. Daily sales compress so well that
    file size is a poor proxy for volume, so callers processing daily rows also pass the row count, ``n_rows``.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    n_bytes = files.estimate_file_bytes(
        spark, sorted({uri for df in sources for uri in df.inputFiles()})
    )
    min_partitions = math.ceil(
        max(n_bytes / INPUT_BYTES_PER_TASK, n_rows / ROWS_PER_TASK)
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(shuffle_partitions or 0),
        min_partitions,
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def estimate_broadcast_bytes(rows: DataFrame) -> Column:
    """Build an aggregate expression estimating the broadcast size of ``rows``. Arrays and maps must be numeric."""
    size_templates = {
        "string": "octet_length(`{}`)",
        "array": "8 * size(`{}`)",
        "map": "16 * size(`{}`)",
    }
    column_types = ((field.name, field.dataType.typeName()) for field in rows.schema)
    size_exprs = (
        f"coalesce({size_templates[dtype].format(name)}, 0)"
        for name, dtype in column_types
        if dtype in size_templates
    )
    return F.expr(
        f"coalesce(sum({' + '.join([f'{16 * len(rows.columns)}L', *size_exprs])}), 0)"
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure already materialized ``rows`` and hint a broadcast join if small enough, else a sort-merge join."""
    (n_bytes,) = rows.agg(estimate_broadcast_bytes(rows)).first()
    return rows.hint("broadcast" if n_bytes <= MAX_BROADCAST_BYTES else "merge")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with exact size statistics for the optimizer."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    if (
        package_dir.is_dir()
    ):  # Otherwise it was imported from an archive, which Spark already distributes
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{scratch_path(spark, package_dir.name)}.zip"
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)
