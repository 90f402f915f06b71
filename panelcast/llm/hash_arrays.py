"""Count tables keyed by sorted 64-bit hashes, written in shards by tasks and memory-mapped by workers."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from xxhash import xxh3_128_hexdigest

from panelcast.llm.arrays import hash_columns, find_run_starts
from panelcast.llm.parcels import assign_buckets
from panelcast.sources.task_files import creating, get_fs_and_path

MAX_MAPPED_SHARDS = 2**15


class Shard(NamedTuple):
    """Keys with dictionary-encoded counts, since few are distinct. Key ``i`` maps to ``counts[:, codes[i]]``."""

    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def _resolve_local_path(location: str) -> str:
    """Return a local path. Mounted files are read in place; others are cached per executor in the SparkFiles root."""
    filesystem, path = get_fs_and_path(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    cached_path = os.path.join(
        SparkFiles.getRootDirectory(), xxh3_128_hexdigest(location.encode())
    )
    if not os.path.exists(cached_path):
        tmp_path = f"{cached_path}-{uuid.uuid4().hex}"
        fs.copy_files(
            path,
            tmp_path,
            source_filesystem=filesystem,
            destination_filesystem=fs.LocalFileSystem(),
        )
        os.replace(tmp_path, cached_path)
    return cached_path


@lru_cache(MAX_MAPPED_SHARDS)
def _mmap_shard(location: str, n_counts: int) -> Shard:
    with pa.memory_map(_resolve_local_path(location)) as source:
        keys, codes, counts = (
            column.values.to_numpy()
            for column in pa.ipc.open_file(source).get_batch(0).columns
        )
    return Shard(keys, codes, counts.reshape(n_counts, -1))


@dataclass(frozen=True)
class ShardedCountTable:
    """A lookup table mapping each hash to ``n_counts`` counts, stored in files with the path prefix ``location``."""

    location: str
    n_shards: int
    n_counts: int

    def write_shard(self, shard_id: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write ``keys``, which must be ascending, and their columns of ``counts``. Idempotent on task retry."""
        _, unique_idx, codes = np.unique(
            hash_columns(counts), return_index=True, return_inverse=True
        )
        shard = Shard(
            keys,
            codes.astype(np.min_scalar_type(len(unique_idx))),
            counts[:, unique_idx].ravel(),
        )
        batch = pa.record_batch(
            [pa.LargeListArray.from_arrays([0, len(arr)], arr) for arr in shard],
            shard._fields,
        )
        with creating(f"{self.location}-{shard_id}.arrow") as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def shard(self, shard_id: int) -> Shard:
        return _mmap_shard(f"{self.location}-{shard_id}.arrow", self.n_counts)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each key's unique id and column of counts. Missing keys get id -1 and zero counts."""
        key_ids = np.full(len(keys), -1)
        counts = np.zeros((self.n_counts, len(keys)), np.int64)
        order = np.argsort(keys)
        shard_ids = assign_buckets(keys[order], self.n_shards)
        for start, stop in pairwise([*find_run_starts(shard_ids), len(keys)]):
            shard = self.shard(shard_ids[start])
            query_idx = order[start:stop]
            if len(shard.keys):
                positions = np.minimum(
                    np.searchsorted(shard.keys, keys[query_idx]), len(shard.keys) - 1
                )
                found = shard.keys[positions] == keys[query_idx]
                query_idx = query_idx[found]
                positions = positions[found]
                key_ids[query_idx] = positions * self.n_shards + shard_ids[start]
                counts[:, query_idx] = shard.counts[:, shard.codes[positions]]
        return key_ids, counts
