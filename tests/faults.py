"""Fault injection that fails a job just before it commits an output."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.sources import files


@contextmanager
def stopping_at(path_part: str) -> Iterator[None]:
    """Inject a failure when publishing to a path containing ``path_part``, and assert that the enclosed job raises it."""
    original_publish = files.publish

    def publish_or_fail(spark, staging_path: str, path: str) -> None:
        if path_part in path:
            raise InterruptedError("stopped by the test")
        original_publish(spark, staging_path, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish", publish_or_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield
