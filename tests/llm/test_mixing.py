"""Test token budgets against hand-computed allocations, and document sampling against a sequential reference."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelcast.llm.mixing import MixtureConfig, mix_sources, plan_budgets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
LEAVES = [
    ("web", "en", "a", 1000),
    ("web", "en", "b", 50),
    ("web", "de", "a", 400),
    ("books", "en", "c", 2000),
]


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        (MixtureConfig(total_tokens=400), [50, 50, 100, 200]),
        (MixtureConfig(total_tokens=1200), [250, 50, 300, 600]),
        (MixtureConfig(total_tokens=2400), [750, 50, 400, 1200]),
        (MixtureConfig(total_tokens=3200), [1000, 50, 400, 1750]),
        (MixtureConfig(total_tokens=10**6, max_epochs=2), [2000, 100, 800, 4000]),
        (
            MixtureConfig(
                total_tokens=1000,
                domain_weights={"web": 4},
                source_weights={"b": 0},
                language_weights={"de": 1 / 3},
            ),
            [600, None, 200, 200],
        ),
    ],
)
def test_unused_budget_is_redistributed_to_sibling_nodes_first(spark, recipe, expected):
    budgets_df = plan_budgets(
        table(
            spark, LEAVES, "domain string, lang string, source string, available long"
        ),
        recipe,
    )
    budgets = {
        (row.domain, row.lang, row.source): row.budget for row in budgets_df.collect()
    }
    assert [budgets.get(leaf[:3]) for leaf in LEAVES] == expected


def test_sampling_fills_leaf_budgets_in_seeded_order_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(40)) for _ in range(600)),
        prose(rng, 20_000),
    ]
    languages = ["en", "en", "de", None]
    sources = ["hot"] * 5 + ["a", "b", None]
    rows = [
        (doc_id, text, rng.choice(languages), rng.choice(sources))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "domain epoch budget n_tokens"
    )
    config = MixtureConfig(
        domain_of={"a": "books"},
        domain_weights={"books": 0.5},
        max_epochs=3,
        corpus_share=0.9,
        seed=7,
    )
    sampled_rows = mix_sources(docs_df, config).collect()
    budgets = {(row.lang, row.source): row.leaf_budget for row in sampled_rows}
    assert sum(budgets.values()) == round(
        0.9 * sum(len(split_words(text)) + 1 for text in texts)
    )

    epoch_hashes = F.array(
        *(
            F.xxhash64(F.lit(7), F.lit(epoch).cast("long"), "doc_id")
            for epoch in range(3)
        )
    )
    sort_keys = dict(docs_df.select("doc_id", epoch_hashes).collect())
    tokens_used = defaultdict(int)
    expected = set()
    for epoch in range(3):
        for doc_id, text, lang, source in sorted(
            rows, key=lambda row: sort_keys[row[0]][epoch]
        ):
            if tokens_used[leaf := (lang or "", source or "")] < budgets[leaf]:
                expected.add((doc_id, epoch))
                tokens_used[leaf] += len(split_words(text)) + 1
    assert sorted(row[:2] for row in sampled_rows) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert sorted(mix_sources(docs_df.repartition(5), config).collect()) == sorted(
        sampled_rows
    )
    assert sorted(mix_sources(docs_df, replace(config, seed=8)).collect()) != sorted(
        sampled_rows
    )


def test_handles_precomputed_token_counts_and_duplicate_or_null_ids(spark):
    rows = [
        (1, 5, "en", "b"),
        (1, 6, "en", "a"),
        (2, None, "en", "a"),
        (3, -4, "en", "a"),
        (None, 9, "en", "a"),
    ]
    sampled_df = mix_sources(
        table(spark, rows, "doc_id long, cost long, lang string, source string"),
        tokens_col="cost",
    )
    token_counts_df = sampled_df.select("doc_id", "source", "n_tokens")
    assert sorted(token_counts_df.collect()) == [(1, "a", 11), (2, "a", 1), (3, "a", 1)]


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(table(spark, [], DOCS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        MixtureConfig(source_weights={"a": -1})
