"""Test the quality classifier's holdout accuracy and the shrinkage of its site priors."""

from __future__ import annotations

import random
from statistics import fmean, pstdev

import pytest

from panelcast.llm.quality_classifier import ClassifierSettings, classify_quality
from panelcast.llm.queries import read_corpus_table
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns

DOCS = "doc_id long, text string, site string, section string"
LABELS = "doc_id long, quality int"


def classify(spark, rows, labels, **options) -> list:
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCS), "host path label good evidence kept"
    )
    scores_df = classify_quality(
        docs_df,
        table(spark, labels, LABELS),
        host_col="site",
        path_col="section",
        **options,
    )
    return scores_df.collect()


def test_holdout_accuracy_on_sample_corpus(spark, medium_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scores_df = classify_quality(
        docs_df, labels_df.where("doc_id % 3 > 0"), host_col="source", path_col="lang"
    )
    holdout_rows = scores_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").collect()
    assert (
        len(holdout_rows) > 100
        and fmean(row.kept == row.quality for row in holdout_rows) >= 0.96
    )


def test_uninformative_text_uses_site_priors_with_shrinkage_for_sparse_sites(spark):
    rng, rows, labels = random.Random(0), [], []
    positive_rates = {
        (f"host{host}", f"path{path}"): 0.9 if host % 2 else 0.1
        for host in range(8)
        for path in range(3)
    }
    positive_rates["host1", "path2"] = 0.05
    for site, positive_rate in positive_rates.items():
        for _ in range(50):
            labels.append((len(rows), int(rng.random() < positive_rate)))
            rows.append((len(rows), "the same text", *site))
    eval_sites = [
        ("host1", "path0"),
        ("host1", "path2"),
        ("host3", "new"),
        ("host0", "new"),
        ("new", "path0"),
    ]
    rows += [(-1 - i, "the same text", *site) for i, site in enumerate(eval_sites)]
    scored_rows = classify(
        spark, rows, labels, settings=ClassifierSettings(max_training_rows=300)
    )
    scores = {
        (row.host, row.path): row.quality_score for row in scored_rows if row.doc_id < 0
    }
    assert [scores[site] for site in eval_sites] == pytest.approx(
        [0.9, 0.1, 0.9, 0.1, 0.47], abs=0.1
    )


def test_text_determines_predictions_when_sites_are_uninformative(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(rng.random() < 0.7)) for doc_id in range(1500)]
    rows = [
        (
            doc_id,
            prose(rng, 40) + " spam" * (1 - label),
            f"host{doc_id % 50}",
            f"path{doc_id % 7}",
        )
        for doc_id, label in labels
    ]
    scored_rows = classify(spark, rows, labels[:1000])
    assert pstdev(row.site_prior for row in scored_rows) < 0.04
    assert (
        fmean(
            row.kept == labels[row.doc_id][1]
            for row in scored_rows
            if row.doc_id >= 1000
        )
        >= 0.98
    )


def test_scores_all_edge_case_rows_and_defaults_to_half_without_labels(spark):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(0), 100_000)]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    rows += [(None, "x", "a", None), rows[3]]
    unlabelled = classify(spark, rows, [(1, None), (None, 1)])
    assert [(row.quality_score, row.kept) for row in unlabelled] == [(0.5, True)] * len(
        rows
    )
    labelled = classify(spark, rows, [(0, 0), (1, 0), (1, 1), (5, 1), (10, 1), (99, 1)])
    assert len(labelled) == len(rows) and all(
        0 <= row.quality_score <= 1 for row in labelled
    )


def test_empty_input_returns_no_rows(spark):
    assert classify(spark, [], []) == []
