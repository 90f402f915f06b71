"""Bucketed shuffle for large numbers of small integer records, such as one per word in a corpus.

A Spark row would be several times larger than such a record, so each batch serializes its records into one binary
payload row per bucket, and Spark groups those rows. Callers pre-aggregate by key within each batch, so even a hot
key reaches its bucket only once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import find_run_starts
from panelcast.llm.texts import Columns, arrow_schema

PAYLOAD_SCHEMA = "bucket int, widths binary, content binary"
TEXT_BYTES_PER_BUCKET = 6 * 2**20


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate the bucket count for about a million records per bucket, assuming one record per word of ``texts``."""
    (n_bytes,) = texts.agg(F.sum(F.octet_length("text") + 1)).first()
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        (n_bytes or 0) // TEXT_BYTES_PER_BUCKET + 1,
    )


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes into equal-width buckets by their upper 32 bits, preserving hash order."""
    return (((hashes >> 32) * np.uint64(n_buckets)) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def _used_bytes_mask(widths: bytes) -> np.ndarray:
    return np.arange(8) < np.frombuffer(widths, np.uint8)[:, None]


def encode_payloads(buckets: np.ndarray, columns: Sequence[np.ndarray]) -> Columns:
    """Serialize records into one payload per bucket.

    Each column is stored at its minimum byte width and split into byte planes for better compression.
    """
    order = np.argsort(buckets, kind="stable")
    records = np.stack([column[order].astype("<u8") for column in columns])
    widths = bytes(
        (int(max_value).bit_length() + 7) // 8
        for max_value in records.max(axis=1, initial=1)
    )
    byte_planes = (
        records.view(np.uint8)
        .reshape(*records.shape, 8)
        .transpose(0, 2, 1)[_used_bytes_mask(widths)]
    )
    starts = find_run_starts(buckets[order])
    return {
        "bucket": buckets[order[starts]],
        "widths": [widths] * len(starts),
        "content": [
            byte_planes[:, start:stop].tobytes()
            for start, stop in pairwise([*starts, len(order)])
        ],
    }


def _decode_payloads(payloads: pa.Table, n_columns: int) -> np.ndarray:
    chunks = [np.zeros((n_columns, 0), np.int64)]
    for payload in payloads.drop_null().to_pylist():
        byte_planes = np.frombuffer(payload["content"], np.uint8).reshape(
            sum(payload["widths"]), -1
        )
        records = np.zeros((n_columns, byte_planes.shape[1], 8), np.uint8)
        records.transpose(0, 2, 1)[_used_bytes_mask(payload["widths"])] = byte_planes
        chunks.append(records.view("<i8")[:, :, 0])
    return np.concatenate(chunks, axis=1)


def map_buckets(
    payloads: DataFrame,
    n_buckets: int,
    n_columns: int,
    func: Callable[[int, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every bucket, including empty ones, passing the bucket id and its records as int64 columns."""
    output_schema = arrow_schema(schema)

    def process_bucket(key, group):
        return pa.table(
            func(key[0].as_py(), _decode_payloads(group, n_columns)),
            schema=output_schema,
        )

    all_buckets = payloads.sparkSession.range(n_buckets, numPartitions=1).selectExpr(
        "int(id) AS bucket"
    )
    return (
        payloads.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )
