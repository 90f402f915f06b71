"""Test embedding deduplication (grid order join) against a brute-force cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelcast.llm.embedding_dedup import (
    GridSettings,
    embedding_dedup,
    find_candidate_block_pairs,
)
from tests.llm.corpora import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("length", "noise", "settings"),
    [
        (64, 0.22, GridSettings()),
        (3, 0.03, GridSettings(threshold=0.999, block_rows=40)),
        (4, 0.05, GridSettings(threshold=0.995, n_axes=2, block_rows=1100)),
    ],
)
def test_link_counts_and_components_match_brute_force(spark, length, noise, settings):
    rng = np.random.default_rng(length)
    centroids = rng.normal(size=(400, length))[
        np.minimum(rng.integers(0, 500, 1500), 399)
    ]
    vectors = (centroids + noise * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 10, (1500, 1)
    )
    vectors = np.vstack([vectors, vectors[:50], np.tile(vectors[7], (700, 1))])
    ids = rng.permutation(2250) - 100
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= settings.threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    vectors_df = with_conflicting_columns(
        table(spark, zip(ids, vectors), VECTORS_SCHEMA),
        "vector node copies fingerprint block",
    )
    assert sorted(
        map(tuple, embedding_dedup(vectors_df, settings=settings).collect())
    ) == sorted(
        (vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1))
    )


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1, None, 0, 0, 0],
        [math.nan, 0, 0, 0, 0],
        [math.inf, 0, 0, 0, 0],
    ] * 2
    valid_vectors = [
        [1e300, 0, 0, 0, 0],
        [19, 5, 3, 2, 1],
        [19, -5, -3, -2, -1.001],
        [1.0, 0.0],
        [1e-300, -0.0],
        [1.0],
    ]
    valid_vectors += [[0.0] * 20_000 + [1.0, last] for last in (0.0, 0.1, 1.0)]
    rows = [
        *enumerate(valid_vectors),
        (1, valid_vectors[1]),
        (1, None),
        (None, valid_vectors[0]),
        *enumerate(invalid_vectors, 10),
    ]
    result = {
        row.vec_id: row[1:3]
        for row in embedding_dedup(table(spark, rows, VECTORS_SCHEMA)).collect()
    }
    expected_matches = {
        0: (1, 0),
        1: (1, 0),
        3: (1, 3),
        4: (1, 3),
        6: (1, 6),
        7: (1, 6),
    }
    assert (
        result
        == {vec_id: (0, vec_id) for vec_id, _ in rows if vec_id is not None}
        | expected_matches
    )


def test_distinguishes_vectors_orthogonal_to_principal_axes(spark):
    rng = np.random.default_rng(0)
    inliers = np.hstack([rng.normal(size=(2000, 32)), np.zeros((2000, 32))])
    angles = np.cumsum([0, math.acos(0.95 + 1e-9), math.acos(0.95 - 1e-9)])
    outliers = np.column_stack([np.zeros((3, 62)), np.cos(angles), np.sin(angles)])
    vectors_df = table(spark, enumerate(np.vstack([outliers, inliers])), VECTORS_SCHEMA)
    matched_df = embedding_dedup(
        vectors_df, settings=GridSettings(block_rows=700)
    ).where("n_links > 0")
    assert sorted(map(tuple, matched_df.collect())) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
    ]


def test_pairs_only_blocks_in_same_or_adjacent_cells(spark):
    blocks_df = spark.range(300).selectExpr("id as block", "int(id) as cell")
    expected = [
        (left, right)
        for left in range(300)
        for right in (left, left + 1)
        if right < 300
    ]
    assert (
        sorted(
            map(tuple, find_candidate_block_pairs(blocks_df, ["cell"], 300).collect())
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup(table(spark, [], VECTORS_SCHEMA)).collect() == []
