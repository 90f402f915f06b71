"""Test the Jaccard similarity join and set trie against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.components import connected_components
from panelcast.llm.jaccard_join import jaccard_join
from panelcast.llm.set_trie import SetTrie
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    documents,
    apply_random_edits,
    split_lowercase_words,
    prose,
    table,
    with_conflicting_columns,
)


def brute_force_jaccard_clusters(
    texts: dict[int, str | None], n: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        return {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        }

    shingles = {
        doc_id: build_shingles(split_lowercase_words(text))
        for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left
        and 100 * len(left & right)
        >= threshold_pct * (len(left) + len(right) - len(left & right))
    ]
    n_links = Counter(doc_id for edge in edges for doc_id in edge)
    component_ids = reference_connected_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            n_links[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def make_near_duplicate_texts(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    shared_prefix = prose(rng, 60)
    for n_words in (3, 5, 9, 20, 60, 150, 400):
        original = prose(rng, n_words)
        variants = [
            apply_random_edits(rng, original, rng.randrange(n_words // 25 + 2))
            for _ in range(25)
        ]
        texts += [original, original.upper(), *variants]
    texts += [f"{shared_prefix}\n{prose(rng, rng.randrange(30))}" for _ in range(60)]
    source_words = prose(rng, 700).split()
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 600, 10)
    ]
    texts += [
        long_text := prose(rng, 60_000),
        apply_random_edits(rng, long_text, 500),
        *(prose(rng, 80) for _ in range(30)),
    ]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    ("n", "percent", "block_elements"), [(5, 75, 1_000_000), (2, 40, 1500)]
)
def test_link_counts_and_components_match_brute_force(
    spark, n, percent, block_elements
):
    texts = make_near_duplicate_texts(n)
    docs_df = with_conflicting_columns(
        table(spark, texts.items(), "doc_id long, text string"),
        "node fingerprint copies size kept",
    )
    result_df = jaccard_join(
        docs_df, n=n, threshold=percent / 100, block_elements=block_elements
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_jaccard_clusters(
        texts, n, percent
    )


def test_threshold_is_inclusive_and_ids_are_deduplicated(spark):
    words = [f"w{i}" for i in range(20)]
    long_text, medium_text, short_text = (
        " ".join(words[: n_shingles + 4]) for n_shingles in (16, 12, 11)
    )
    rows = [
        (1, long_text),
        (1, long_text),
        (2, medium_text),
        (2, "a b c d e f g h i j"),
        (3, short_text),
        (None, long_text),
    ]
    result_df = jaccard_join(
        table(spark, rows, "key long, body string"), id_col="key", text_col="body"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 16, 1, 1, True),
        (2, 12, 1, 2, False),
        (3, 11, 1, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_long_shuffled_path_forms_single_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges_df = table(
        spark,
        [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])],
        "node long, anchor long",
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (node, 0) for node in range(1, 60)
    ]


small_sets = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@given(small_sets, small_sets, st.integers(1, 10))
@settings(deadline=None, database=None)
def test_trie_similarity_search_matches_brute_force(stored, probes, tenths):
    def to_arrays(sets):
        return [np.array(sorted(elements)) for elements, _ in sets], np.array(
            [len(elements) + n_unshared for elements, n_unshared in sets]
        )

    results = SetTrie(*to_arrays(stored)).similar(
        *to_arrays(probes), Fraction(tenths, 10)
    )
    assert sorted((row, probe) for row, matches in results for probe in matches) == [
        (row, probe)
        for row, (left, n_left_unshared) in enumerate(stored)
        for probe, (right, n_right_unshared) in enumerate(probes)
        if 10 * len(left & right)
        >= tenths * (len(left | right) + n_left_unshared + n_right_unshared)
    ]
