"""Mix sources to target weights by allocating a token budget over a hierarchy of domains, languages and sources.

A node's capacity is the token count of its leaves times the maximum number of epochs. Its budget is split among its
children by weight. Budget that exceeds a child's capacity is redistributed to its siblings first, and moves to other
branches only once they are all at capacity. Each leaf samples documents up to its budget, in a different seeded order
for each epoch.

Uses only built-in Spark functions, with no UDFs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.prefix_sums import with_prefix_sums
from panelcast.llm.texts import WORD_PATTERN, text_or_empty
from panelcast.runtime import broadcast_if_small, checkpoint_dataframe

LEVELS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class MixtureConfig:
    """A mixture's hierarchy, node weights (relative to siblings) and token budget.

    Sources missing from ``domain_of`` belong to ``default_domain``. Weights default to 1, and a weight of 0 excludes
    the node. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 42

    def __post_init__(self):
        weights = (
            weight for level in self.weights.values() for weight in level.values()
        )
        values = [*weights, self.total_tokens or 0, self.corpus_share]
        if self.max_epochs < 1 or not all(
            0 <= value < float("inf") for value in values
        ):
            raise ValueError(
                "A recipe needs at least one epoch, and finite weights and budgets that are not negative."
            )

    @property
    def weights(self) -> dict[str, Mapping[str, float]]:
        return dict(
            zip(
                LEVELS,
                [self.domain_weights, self.language_weights, self.source_weights],
            )
        )


def _map_lookup(key: Column, mapping: Mapping, default: object) -> Column:
    map_col = F.create_map(*map(F.lit, chain(*mapping.items())))
    return (
        F.coalesce(F.try_element_at(map_col, key), F.lit(default))
        if mapping
        else F.lit(default)
    )


def _level_weight(config: MixtureConfig, level: str) -> Column:
    return _map_lookup(
        F.col(level),
        {name: float(weight) for name, weight in config.weights[level].items()},
        1.0,
    )


def _allocate_budget(
    nodes: DataFrame, level_cols: list[str], weight: Column
) -> DataFrame:
    """Replace the parent's ``budget`` with each node's allocation, ``min(capacity, rate * weight)``.

    The rate is found by water-filling. With siblings sorted by capacity-to-weight ratio, it is the maximum of the
    rates obtained by filling the first k siblings to capacity and splitting the remaining budget among the rest.
    """
    sibling_window = Window.partitionBy(*level_cols[:-1])
    ordered_window = sibling_window.orderBy(F.col("capacity") / weight, level_cols[-1])
    preceding_capacity = F.sum("capacity").over(ordered_window) - F.col("capacity")
    remaining_weight = F.sum(weight).over(
        ordered_window.rowsBetween(0, Window.unboundedFollowing)
    )
    share = F.least("capacity", weight * F.max("rate").over(sibling_window))
    # Round the cumulative sum so that the integer allocations still add up to the parent's budget.
    return (
        nodes.withColumn(
            "rate", (F.col("budget") - preceding_capacity) / remaining_weight
        )
        .withColumn("share", share)
        .withColumn("so_far", F.round(F.sum("share").over(ordered_window)).cast("long"))
        .withColumn(
            "budget",
            F.least(
                "capacity", F.col("so_far") - F.lag("so_far", 1, 0).over(ordered_window)
            ),
        )
        .drop("rate", "share", "so_far")
    )


def plan_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the ``budget`` of each non-excluded leaf from its ``LEVELS`` columns and ``available`` token count."""
    (corpus_tokens,) = leaves.agg(F.coalesce(F.sum("available"), F.lit(0))).first()
    total_budget = (
        round(config.corpus_share * corpus_tokens)
        if config.total_tokens is None
        else config.total_tokens
    )
    included_leaves = leaves.where(
        F.least(*(_level_weight(config, level) for level in LEVELS)) > 0
    )
    parents = None
    for depth, level in enumerate(LEVELS, 1):
        level_cols = LEVELS[:depth]
        nodes = included_leaves.groupBy(level_cols).agg(
            F.sum("available").alias("available")
        )
        if parents is None:
            nodes = nodes.withColumn("budget", F.lit(total_budget))
        else:
            nodes = nodes.join(parents.drop("available"), level_cols[:-1])
        nodes = nodes.withColumn("capacity", F.col("available") * config.max_epochs)
        parents = _allocate_budget(
            nodes, level_cols, _level_weight(config, level)
        ).drop("capacity")
    return parents


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    tokens_col: str | None = None,
) -> DataFrame:
    """Return one row per sampled ``doc_id`` and 0-based ``epoch``, with its leaf, ``n_tokens`` and ``leaf_budget``.

    A document's token count is ``tokens_col`` if given, otherwise its word count plus one EOS token. A document is
    included in full if it starts within its leaf's budget, so a leaf overshoots by less than one document. If the
    corpus cannot fill the budget, all of it is repeated ``max_epochs`` times. Sampling depends on the seed and the
    ids, not on the partitioning.

    A null text, language or source is treated as an empty string, and a token count that is null or below 1 as 1.
    Rows with a null id are dropped. Rows with the same id are merged, with their token counts summed, and assigned
    to the leaf that sorts first. Empty input returns an empty DataFrame.
    """
    token_count = (
        F.col(tokens_col)
        if tokens_col
        else F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)) + 1
    )
    source = text_or_empty(source_col)
    level_values = (
        _map_lookup(source, config.domain_of, config.default_domain),
        text_or_empty(lang_col),
        source,
    )
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.struct(
            *(value.alias(level) for level, value in zip(LEVELS, level_values))
        ).alias("leaf"),
        F.greatest(token_count.cast("long"), F.lit(1)).alias("n_tokens"),
    )
    by_id = (
        rows.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min("leaf").alias("leaf"), F.sum("n_tokens").alias("n_tokens"))
    )
    documents = checkpoint_dataframe(by_id.select("doc_id", "leaf.*", "n_tokens"))
    leaves = checkpoint_dataframe(
        documents.groupBy(LEVELS).agg(F.sum("n_tokens").alias("available"))
    )
    budgets = checkpoint_dataframe(
        plan_budgets(leaves, config).withColumn(
            "whole_epochs", F.expr("budget div available")
        )
    )

    # Full epochs include every document, so the order only matters for the final, partial epoch.
    with_sort_key = documents.join(broadcast_if_small(budgets), LEVELS).withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "whole_epochs", "doc_id")
    )
    ordered = with_prefix_sums(
        with_sort_key, LEVELS, ["draw", "doc_id"], {"tokens": F.col("n_tokens")}
    )
    n_epochs = F.col("whole_epochs") + (
        F.col("tokens_before") < F.col("budget") % F.col("available")
    ).cast("long")
    return ordered.where(n_epochs > 0).select(
        "doc_id",
        F.explode(F.sequence(F.lit(0), n_epochs - 1)).alias("epoch"),
        *LEVELS,
        "n_tokens",
        F.col("budget").alias("leaf_budget"),
    )
