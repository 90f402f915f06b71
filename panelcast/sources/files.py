"""Utilities for small files on any Hadoop-compatible file system.

Publishing requires atomic rename, which local disks, HDFS and hierarchical object stores support.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

_OUTPUT_NAME = re.compile(r"part-|_temporary|\.|\w+=")
_MAX_SAMPLED_FILES = 64


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, so that it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of every file at or under ``path`` that Spark would read."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    data_files = {}
    for status in fs.listStatus(hadoop_path):
        if not status.getPath().getName().startswith(("_", ".")):
            child_path = status.getPath().toString()
            child_stats = {child_path: (status.getLen(), status.getModificationTime())}
            data_files |= (
                list_data_files(spark, child_path)
                if status.isDirectory()
                else child_stats
            )
    return data_files


def estimate_file_bytes(spark: SparkSession, uris: Sequence[str]) -> float:
    """Estimate the total size of the files from ``DataFrame.inputFiles``, sampling evenly if there are many."""
    sampled_uris = [
        unquote(uri) for uri in uris[:: len(uris) // _MAX_SAMPLED_FILES + 1]
    ]
    sizes = [
        fs.getFileStatus(hadoop_path).getLen()
        for fs, hadoop_path in (_get_fs_and_path(spark, uri) for uri in sampled_uris)
    ]
    return sum(sizes) * len(uris) / max(len(sizes), 1)


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` has no ``_SUCCESS`` marker and contains anything but Spark output."""
    if not exists(spark, f"{path}/_SUCCESS"):
        unexpected_names = [
            name for name in list_names(spark, path) if not _OUTPUT_NAME.match(name)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{path} will not be replaced, because it holds {unexpected_names[0]}."
            )


def remove_scratch_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch directory that the current job created and no longer needs."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the staged file or directory ``draft`` to ``path``, which must not exist."""
    fs, target_path = _get_fs_and_path(spark, path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, draft)[1], target_path
    ):
        raise FileExistsError(f"Another writer has already published {path}.")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, so that readers never see a partial write."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)
