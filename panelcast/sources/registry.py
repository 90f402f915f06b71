"""Model registry backed by two Parquet tables, and self-contained model exports for scoring."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelcast import defaults, schemas
from panelcast.models.scoring import MAX_BROADCAST_NODES
from panelcast.models.trees import Forest
from panelcast.runtime import create_local_dataframe
from panelcast.schemas import FEATURES
from panelcast.sources.runs import stable_id
from panelcast.sources.tables import (
    append_once,
    copy_tables_if_absent,
    read_or_empty,
    read_table,
    table_path,
)
from panelcast.sources.versioned import VersionedTable

_EXPORT_SCHEMA = schemas.build_schema(
    model_name=schemas.STRING,
    model_version=schemas.INT,
    base_score=schemas.DOUBLE,
    features=ArrayType(schemas.STRING),
    **schemas.column_types(schemas.TREE_NODE),
)


class ModelNotFoundError(LookupError):
    """Raised when no model exists with the given name and version, or at the given path."""


@dataclass(frozen=True)
class NamedModel:
    name: str
    version: int
    forest: Forest

    @property
    def label(self) -> str:
        """The model identifier used in responses."""
        return f"{self.name}-v{self.version}"


def _collect_nodes(nodes_df: DataFrame) -> list[dict]:
    arrow_table = nodes_df.limit(MAX_BROADCAST_NODES + 1).toArrow()
    if len(arrow_table) > MAX_BROADCAST_NODES:
        raise ValueError(
            f"A model with more than {MAX_BROADCAST_NODES} nodes is too large to load."
        )
    return arrow_table.to_pylist()


@dataclass(frozen=True)
class Registry:
    """Single-writer registry stored as the ``model_versions`` and ``model_nodes`` tables in one directory.

    Versions are append-only. A model's nodes are written before its version row, so any visible
    version is complete.
    """

    spark: SparkSession
    folder: str

    def versions(self) -> DataFrame:
        return read_or_empty(self.spark, self.folder, "model_versions")

    def nodes(self) -> DataFrame:
        return read_or_empty(self.spark, self.folder, "model_nodes")

    def load(
        self, name: str = defaults.MODEL_NAME, version: int = defaults.PINNED_VERSION
    ) -> NamedModel:
        entry = self._entry(name, version)
        return NamedModel(
            name,
            version,
            self._forests({entry.model_id: entry.base_score})[entry.model_id],
        )

    def export(self, name: str, version: int, path: str) -> DataFrame:
        """Export a version to ``path`` like ``export_model``, without loading it, and return the exported nodes."""
        entry = self._entry(name, version)
        nodes_df = self.nodes().where(F.col("model_id") == entry.model_id)
        return _publish_export(nodes_df, name, version, entry.base_score, path)

    def cohorts(
        self, max_nodes: int = MAX_BROADCAST_NODES
    ) -> Iterator[dict[int, Forest]]:
        """Yield all models, keyed by ID, in batches small enough to broadcast."""
        counts_df = (
            self.nodes().groupBy("model_id").count().join(self.versions(), "model_id")
        )
        base_scores, batch_node_count = {}, 0
        for model_id, base_score, node_count in counts_df.select(
            "model_id", "base_score", "count"
        ).toLocalIterator():
            if base_scores and batch_node_count + node_count > max_nodes:
                yield self._forests(base_scores)
                base_scores, batch_node_count = {}, 0
            base_scores[model_id], batch_node_count = (
                base_score,
                batch_node_count + node_count,
            )
        if base_scores:
            yield self._forests(base_scores)

    def register(self, name: str, forest: Forest, run_id: int) -> int:
        """Register a run's model as the next version of ``name``. A retry returns the same version."""
        run_version = F.when(F.col("run_id") == run_id, F.col("model_version"))
        versions_df = self.versions().where(F.col("model_name") == name)
        latest_version, existing_version = versions_df.agg(
            F.max("model_version"), F.max(run_version)
        ).first()
        if existing_version is not None:
            return existing_version
        version = (latest_version or 0) + 1
        nodes = forest.nodes()
        # The ID hashes the content, so nodes left by an interrupted attempt are reused only if they are identical.
        model_id = stable_id(name, run_id, nodes)
        entry = dict(
            model_id=model_id,
            model_name=name,
            model_version=version,
            run_id=run_id,
            base_score=forest.base_score,
            registered_at=dt.datetime.now(dt.timezone.utc),
        )
        self._append(
            "model_nodes", [dict(node, model_id=model_id) for node in nodes], model_id
        )
        self._append("model_versions", [entry], model_id)
        return version

    def copy_to(self, target_dir: str) -> Registry:
        """Return a registry in ``target_dir`` seeded with these models. Existing tables are left unchanged."""
        copy_tables_if_absent(
            self.spark, self.folder, target_dir, "model_nodes", "model_versions"
        )
        return Registry(self.spark, target_dir)

    def _entry(self, name: str, version: int) -> Row:
        predicate = (F.col("model_name") == name) & (F.col("model_version") == version)
        entry = (
            self.versions().where(predicate).select("model_id", "base_score").first()
        )
        if entry is None:
            raise ModelNotFoundError(
                f"The registry in {self.folder} has no version {version} of {name!r}."
            )
        return entry

    def _append(self, table_name: str, records: list[dict], model_id: int) -> None:
        df = create_local_dataframe(
            self.spark, records, schemas.INPUT_SCHEMAS[table_name]
        )
        append_once(df, table_path(self.folder, table_name), f"model-{model_id}")

    def _forests(self, base_scores: dict[int, float]) -> dict[int, Forest]:
        nodes_by_model = defaultdict(list)
        for node in _collect_nodes(
            self.nodes().where(F.col("model_id").isin(list(base_scores)))
        ):
            nodes_by_model[node["model_id"]].append(node)
        return {
            model_id: Forest.from_nodes(score, nodes_by_model[model_id])
            for model_id, score in base_scores.items()
        }


def _publish_export(
    nodes_df: DataFrame, name: str, version: int, base_score: float, path: str
) -> DataFrame:
    metadata = dict(
        model_name=name, model_version=version, base_score=base_score, features=FEATURES
    )
    export_df = nodes_df.withColumns(
        {column: F.lit(value) for column, value in metadata.items()}
    ).to(_EXPORT_SCHEMA)
    return VersionedTable(nodes_df.sparkSession, path).replace(export_df)


def export_model(spark: SparkSession, model: NamedModel, path: str) -> None:
    """Export a self-contained scoring model to ``path``, atomically replacing any previous export."""
    nodes_df = create_local_dataframe(spark, model.forest.nodes(), schemas.TREE_NODE)
    _publish_export(nodes_df, model.name, model.version, model.forest.base_score, path)


def load_export(spark: SparkSession, path: str) -> NamedModel:
    """Load the latest model exported to ``path``."""
    nodes = VersionedTable(spark, path).exists() and _collect_nodes(
        read_table(spark, path, _EXPORT_SCHEMA)
    )
    if not nodes:
        raise ModelNotFoundError(f"No model has been exported to {path}.")
    metadata = nodes[0]
    if metadata["features"] != FEATURES:
        raise ValueError(
            f"The model at {path} was trained on other features: {metadata['features']}."
        )
    return NamedModel(
        metadata["model_name"],
        metadata["model_version"],
        Forest.from_nodes(metadata["base_score"], nodes),
    )


def load_scoring_model(
    spark: SparkSession, data_dir: str, export_path: str | None = None
) -> NamedModel:
    """Load the serving model from ``export_path`` if given, otherwise load the registry's pinned version."""
    return (
        load_export(spark, export_path)
        if export_path
        else Registry(spark, data_dir).load()
    )
