"""Assign items to connected components from similarity join links, without materializing all pairs."""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import Columns
from panelcast.runtime import checkpoint_dataframe
from panelcast.sources.tables import write_table

LINK_STATS_SCHEMA = "node long, n_links long, anchor long"


class LinkAccumulator:
    """Accumulates links between two blocks of nodes, tracking each node's link count and smallest reachable node.

    Each node represents a group of exact duplicates, and links to it are weighted by the group size.
    """

    def __init__(
        self,
        left: np.ndarray,
        left_copies: np.ndarray,
        right: np.ndarray,
        right_copies: np.ndarray,
    ):
        self.nodes, first_indices, inverse = np.unique(
            np.append(left, right), return_index=True, return_inverse=True
        )
        self.copies = np.append(left_copies, right_copies)[first_indices]
        self.left = inverse[: len(left)]
        self.right = inverse[len(left) :]
        self.n_links = np.zeros(len(self.nodes), np.int64)
        self.roots = np.arange(len(self.nodes))

    def add(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Record links between the given rows of the two blocks. Each link must be added only once."""
        left = self.left[left_rows]
        right = self.right[right_rows]
        np.add.at(self.n_links, left, self.copies[right])
        np.add.at(self.n_links, right, self.copies[left])
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def rows(self) -> Columns:
        linked = self.n_links > 0
        return {
            "node": self.nodes[linked],
            "n_links": self.n_links[linked],
            "anchor": self.nodes[self.roots[linked]],
        }


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("anchor") == F.col("parent"), F.col("node")).otherwise(
        F.col("anchor")
    )
    return edges.join(parents, "node").select(
        source_node.alias("node"), F.col("parent").alias("anchor")
    )


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(parents.withColumnRenamed("node", "anchor"), "anchor", "left")
    return joined.select("node", F.coalesce("parent", "anchor").alias("anchor"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for every non-root node, given edges that point to a smaller ``anchor``.

    Uses the alternating algorithm of Kiveris et al. (2014), whose iteration count is logarithmic in component size.
    No adjacency lists are collected and both sides of each join are materialized, so Spark can split skewed keys.
    """
    for step in cycle([_small_star, _large_star]):
        edges = write_table(edges.distinct())
        endpoints = edges.unionByName(
            edges.select(F.col("anchor").alias("node")), allowMissingColumns=True
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("anchor").alias("parent"), F.count("*").alias("degree")
        )
        parents = checkpoint_dataframe(node_stats.where(F.col("parent").isNotNull()))
        if parents.where(F.col("degree") > 1).isEmpty():
            return parents.select("node", F.col("parent").alias("component_id"))
        edges = step(edges, parents)


def group_exact_duplicates(items: DataFrame, id_col: str) -> DataFrame:
    """Group by non-null ``fingerprint``, returning the smallest id as ``node`` and the row count as ``copies``."""
    fingerprinted = items.where(F.col("fingerprint").isNotNull())
    groups = fingerprinted.groupBy("fingerprint").agg(
        F.min(id_col).alias("node"), F.count("*").alias("copies")
    )
    return checkpoint_dataframe(groups)


def with_components(
    items: DataFrame, id_col: str, duplicate_groups: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Replace ``fingerprint`` with ``n_links``, ``component_id`` and ``kept`` (true for a component's smallest id)."""
    link_stats = checkpoint_dataframe(link_stats)
    components = connected_components(
        link_stats.where(F.col("anchor") < F.col("node")).select("node", "anchor")
    )
    external_link_counts = link_stats.groupBy("node").agg(
        F.sum("n_links").alias("to_others")
    )
    n_links = F.col("copies") - 1 + F.coalesce("to_others", F.lit(0))
    linked_groups = checkpoint_dataframe(
        duplicate_groups.join(external_link_counts, "node", "left")
        .where(n_links > 0)
        .join(components, "node", "left")
        .select(
            "fingerprint",
            n_links.alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    # Exclude null fingerprints from the join to avoid skew: they would all be shuffled to one task.
    has_fingerprint = F.col("fingerprint").isNotNull()
    joined = items.where(has_fingerprint).join(linked_groups, "fingerprint", "left")
    return (
        joined.unionByName(items.where(~has_fingerprint), allowMissingColumns=True)
        .withColumns(
            {
                "n_links": F.coalesce("n_links", F.lit(0)),
                "component_id": F.coalesce("component_id", id_col),
            }
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
        .drop("fingerprint")
    )
