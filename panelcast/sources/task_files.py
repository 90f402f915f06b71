"""Direct file I/O from Python tasks, using fully qualified paths from ``files.qualify_path``.

Tasks have no Hadoop client, so they use PyArrow, which supports mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def get_fs_and_path(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


@contextmanager
def creating(location: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream and atomically publish the file on success. A retried task may overwrite it."""
    filesystem, path = get_fs_and_path(location)
    staging_path = f"{path}-{uuid.uuid4().hex}"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(staging_path) as stream:
        yield stream
    filesystem.move(staging_path, path)


def exists(location: str) -> bool:
    filesystem, path = get_fs_and_path(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def read(location: str) -> bytes:
    filesystem, path = get_fs_and_path(location)
    with filesystem.open_input_stream(path) as stream:
        return stream.read()
