"""Versioned Parquet tables with atomic upserts."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.runtime import (
    MAX_BROADCAST_BYTES,
    create_local_dataframe,
    estimate_broadcast_bytes,
)
from panelcast.schemas import INT, build_schema, column_types
from panelcast.sources import files


@dataclass
class _Manifest:
    """Metadata for one table version: each partition's directory and last-modified version, plus the patch."""

    version: int
    schema: dict
    keys: list[str]
    notes: dict = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)
    patch: str | None = None


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A keyed, single-writer table that supports upserts.

    A merge writes to new directories, then commits by publishing a small manifest that lists the active ones.
    Readers see the previous version until the commit, so an interrupted merge leaves the table unchanged.
    Files are never modified or deleted.

    Changed rows accumulate in a patch that is applied to the partitions at read time (merge-on-read). When
    its keys become too large to broadcast, the partitions with the most changes are compacted. A few
    corrections spread across many partitions therefore never trigger a full rewrite.

    ``keys`` and ``partition`` are required only for merges. ``partition`` must be an integer expression with
    bounded cardinality that depends only on the keys. Each row's ``table_version`` is the version that last wrote it.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition: Column | None = None
    max_patch_bytes: int = MAX_BROADCAST_BYTES

    def version(self) -> int:
        """Return the current version number, starting at 1, or 0 if the table does not exist.

        Versions are contiguous, so exponential search finds the latest without listing every manifest.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = next(filter(is_missing, (2**exponent for exponent in count())))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def exists(self) -> bool:
        return self.version() > 0

    def notes(self) -> dict:
        """Return the custom metadata that writers committed with their data."""
        return self._manifest().notes

    def partitions(self, changed_after: int = 0) -> list[int]:
        """Return the partitions modified after version ``changed_after``."""
        return sorted(
            int(part)
            for part, version in self._manifest().changed_in.items()
            if version > changed_after
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return df.agg(F.collect_set(self.partition)).first()[0]

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the current version, for a retention job to delete."""
        manifest = self._manifest()
        active_dirs = {
            folder.partition("/")[0]
            for folder in [*manifest.folders.values(), manifest.patch]
            if folder
        }
        names = files.list_names(self.spark, self.path)
        # Skip directories of later versions, which may belong to an in-progress merge.
        candidate_dirs = (
            name for name in names if "v" < name < f"v{manifest.version + 1:08d}"
        )
        return [
            f"{self.path}/{name}" for name in candidate_dirs if name not in active_dirs
        ]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later merges do not affect the result."""
        manifest = self._manifest()
        base_df = self._read_partitions(manifest, partitions)
        if manifest.patch is None:
            return base_df
        patch_df = self._read_folders(manifest, [manifest.patch])
        if partitions is not None:
            patch_df = patch_df.where(self.partition.isin(list(partitions)))
        return (
            _upsert_rows(base_df, patch_df, manifest.keys, "broadcast")
            if manifest.folders
            else patch_df
        )

    def create(self, df: DataFrame, *, rebalance: bool = True, **notes) -> None:
        """Write ``df`` as the first version.

        Disable ``rebalance`` to avoid a full shuffle when each task has enough rows to write well-sized files.
        """
        self._write_whole(self._first_manifest(df.schema, notes), df, rebalance)

    def replace(self, df: DataFrame) -> DataFrame:
        """Atomically create or overwrite the table with ``df`` and return the data read back from storage."""
        manifest = self._first_manifest(df.schema, {})
        manifest.version += self.version()
        self._write_whole(manifest, df)
        return self._read_partitions(manifest, None).drop("table_version")

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(self._first_manifest(schema, {}))

    def merge(self, updates_df: DataFrame, **notes) -> None:
        """Upsert ``updates_df``, which must contain one row per key."""
        manifest = self._manifest()
        manifest.version += 1
        old_patch_df = (
            self._read_folders(manifest, [manifest.patch]) if manifest.patch else None
        )
        patch_df = self._write_patch(
            manifest, updates_df.withColumn("table_version", F.lit(manifest.version))
        )
        key_bytes = self._key_bytes(patch_df)
        if not key_bytes and notes.items() <= manifest.notes.items():
            return
        manifest.notes |= notes
        manifest.changed_in |= {str(part): manifest.version for part in key_bytes}
        if old_patch_df is not None:
            join_strategy = (
                "broadcast"
                if sum(key_bytes.values()) <= MAX_BROADCAST_BYTES
                else "merge"
            )
            patch_df = self._write_patch(
                manifest,
                _upsert_rows(old_patch_df, patch_df, self.keys, join_strategy).hint(
                    "rebalance"
                ),
            )
            key_bytes = self._key_bytes(patch_df)
        if parts_to_compact := _select_largest_partitions(
            key_bytes, self.max_patch_bytes
        ):
            should_compact = self.partition.isin(parts_to_compact)
            base_df = self._read_partitions(manifest, parts_to_compact)
            self._write_partitions(
                manifest,
                _upsert_rows(
                    base_df, patch_df.where(should_compact), self.keys, "merge"
                ),
            )
            self._write_patch(manifest, patch_df.where(~should_compact))
        self._publish(manifest)

    def _key_bytes(self, df: DataFrame) -> dict[int, int]:
        """Estimate the broadcast size in bytes of the key columns of ``df``, per partition."""
        return dict(
            df.groupBy(self.partition)
            .agg(estimate_broadcast_bytes(df.select(*self.keys)))
            .collect()
        )

    def _read_folders(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _read_partitions(
        self, manifest: _Manifest, partitions: Collection[int] | None
    ) -> DataFrame:
        folders = [
            folder
            for part, folder in manifest.folders.items()
            if partitions is None or int(part) in partitions
        ]
        return self._read_folders(manifest, folders)

    def _write_patch(self, manifest: _Manifest, df: DataFrame) -> DataFrame:
        manifest.patch = _new_version_dir_name(manifest)
        df.write.parquet(f"{self.path}/{manifest.patch}")
        return self._read_folders(manifest, [manifest.patch])

    def _write_whole(
        self, manifest: _Manifest, df: DataFrame, rebalance: bool = True
    ) -> None:
        self._write_partitions(
            manifest, df.withColumn("table_version", F.lit(manifest.version)), rebalance
        )
        manifest.changed_in = dict.fromkeys(manifest.folders, manifest.version)
        self._publish(manifest)

    def _write_partitions(
        self, manifest: _Manifest, df: DataFrame, rebalance: bool = True
    ) -> None:
        version_dir = _new_version_dir_name(manifest)
        output_df = df.withColumn(
            "part", F.lit(0) if self.partition is None else self.partition
        )
        # Without rebalancing, every task would write a file into every partition. Large partitions are still split.
        output_df = output_df.hint("rebalance", "part") if rebalance else output_df
        output_df.write.partitionBy("part").parquet(f"{self.path}/{version_dir}")
        for name in files.list_names(self.spark, f"{self.path}/{version_dir}"):
            if name.startswith("part="):
                manifest.folders[name.removeprefix("part=")] = f"{version_dir}/{name}"

    def _first_manifest(self, schema: StructType, notes: dict) -> _Manifest:
        if any(
            name.startswith("part-") for name in files.list_names(self.spark, self.path)
        ):
            raise FileExistsError(
                f"{self.path} holds a plain table; a maintained one needs a folder of its own."
            )
        return _Manifest(
            1,
            build_schema(**column_types(schema), table_version=INT).jsonValue(),
            list(self.keys),
            notes,
        )

    def _manifest(self) -> _Manifest:
        version = self.version()
        if not version:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return _Manifest(
            **json.loads(files.read_bytes(self.spark, self._manifest_path(version)))
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"

    def _publish(self, manifest: _Manifest) -> None:
        files.write_bytes(
            self.spark,
            self._manifest_path(manifest.version),
            json.dumps(asdict(manifest)).encode(),
        )


def _select_largest_partitions(sizes: dict[int, int], max_bytes: int) -> list[int]:
    """Select the fewest partitions to remove so that the remaining ``sizes`` total at most ``max_bytes``."""
    partitions = sorted(sizes, key=sizes.get)
    return [
        part
        for part, total in zip(partitions, accumulate(map(sizes.get, partitions)))
        if total > max_bytes
    ]


def _new_version_dir_name(manifest: _Manifest) -> str:
    return f"v{manifest.version:08d}-{uuid.uuid4().hex[:8]}"


def _upsert_rows(
    base_df: DataFrame, updates_df: DataFrame, keys: Sequence[str], join_strategy: str
) -> DataFrame:
    update_keys_df = updates_df.select(*keys).hint(join_strategy)
    unchanged_df = base_df.join(
        update_keys_df,
        [base_df[key].eqNullSafe(update_keys_df[key]) for key in keys],
        "left_anti",
    )
    return unchanged_df.unionByName(updates_df)
