"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with a site prior.

The rate of good documents under a path is modelled as drawn around its host's rate, and each host's rate around
the corpus rate. Prior strength is estimated from the data at both levels, so sparse sites shrink toward the parent
level, and the site has no effect when sites do not differ. Each document gets a leave-one-out prior, which is
updated with the text classifier's evidence using Bayes' rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.metrics import total
from panelcast.llm.arrays import to_binary_array, flatten_string_bytes
from panelcast.llm.text_classifier import (
    N_FEATURES,
    TextClassifier,
    extract_text_features,
)
from panelcast.llm.texts import (
    Columns,
    select_id_and_text,
    deduplicate_labels,
    map_texts,
    text_or_empty,
)
from panelcast.runtime import broadcast_if_small, checkpoint_dataframe

MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6
"""Bounds on prior strength, as a pseudo-count of documents."""


@dataclass(frozen=True)
class ClassifierSettings:
    """Quality classifier settings. Documents with a posterior of at least ``min_quality`` are kept.

    The text classifier is trained on at most ``max_training_rows`` labelled documents, sampled using ``seed``. Only
    their features (2 kB each) are collected to the driver. The priors use all documents and labels.
    """

    min_quality: float = 0.5
    max_training_rows: int = 10_000
    seed: int = 42


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host_col: str,
    path_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``host``, ``path``, three quality probabilities and ``kept``.

    ``text_score`` uses only the full text, ``site_prior`` uses the other documents under the same path and host,
    and ``quality_score`` combines both. ``path_col`` identifies any section within a host, such as a URL's first
    directory. ``labels`` marks a subset of ids as 1 (good) or 0 (bad).

    A null text, host or path is treated as an empty string. Null labels are ignored, and an id with multiple labels
    takes the minimum. Text contributes no evidence unless both classes are labelled, and with no labels every score
    is 0.5. The threshold is inclusive. Rows with null or duplicate ids are counted and scored individually. Empty
    input returns an empty DataFrame.
    """
    site_cols = (
        text_or_empty(host_col).alias("host"),
        text_or_empty(path_col).alias("path"),
    )
    texts = select_id_and_text(docs, id_col, text_col, *site_cols)
    doc_labels = deduplicate_labels(labels, id_col, label_col)
    doc_labels = checkpoint_dataframe(doc_labels.join(texts, "doc_id", "left_semi"))
    classifier = _fit_text_classifier(texts, doc_labels, settings)
    (base_rate,) = doc_labels.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()

    def score_batch(batch: pa.RecordBatch) -> Columns:
        passthrough_cols = {name: batch[name] for name in ("doc_id", "host", "path")}
        return passthrough_cols | {"evidence": classifier.evidence(batch["text"])}

    text_score = _posterior(F.lit(base_rate), F.col("evidence"))
    scored_docs = checkpoint_dataframe(
        map_texts(
            texts, score_batch, "doc_id long, host string, path string, evidence double"
        )
        .join(doc_labels, "doc_id", "left")
        .withColumns(
            {"text_score": text_score, "good": F.coalesce("label", text_score)}
        )
    )
    quality_score = _posterior(F.col("site_prior"), F.col("evidence"))
    return with_site_priors(scored_docs).select(
        "doc_id",
        "host",
        "path",
        "text_score",
        "site_prior",
        quality_score.alias("quality_score"),
        (quality_score >= settings.min_quality).alias("kept"),
    )


def _posterior(prior: Column, evidence: Column) -> Column:
    return 1 / (1 + (1 - prior) / prior * F.exp(-evidence))


def _fit_text_classifier(
    texts: DataFrame, doc_labels: DataFrame, settings: ClassifierSettings
) -> TextClassifier:
    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = to_binary_array(
            extract_text_features(batch["text"]).ravel(),
            np.arange(len(batch) + 1) * N_FEATURES,
        )
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "features": features,
        }

    sampled_labels = checkpoint_dataframe(
        doc_labels.orderBy(F.xxhash64(F.lit(settings.seed), "doc_id")).limit(
            settings.max_training_rows
        )
    )
    sampled_texts = texts.join(broadcast_if_small(sampled_labels), "doc_id")
    featurized = map_texts(
        sampled_texts, featurize_batch, "doc_id long, label int, features binary"
    )
    train_table = (
        featurized.groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        flatten_string_bytes(train_table["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, N_FEATURES)
    )
    return TextClassifier.fit(features, train_table["label"].to_numpy())


def _estimate_prior_strength(
    ss_between: float, ss_expected: float, effective_n: float, base_rate: float
) -> float:
    """Estimate Beta prior strength from the between-group sum of squares in excess of that expected by chance."""
    variance = (ss_between - ss_expected) / effective_n if effective_n > 1e-6 else 0
    strength = (
        base_rate * (1 - base_rate) / variance - 1 if variance > 0 else MAX_STRENGTH
    )
    return min(max(strength, MIN_STRENGTH), MAX_STRENGTH)


def _estimate_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the overall rate of good documents and the host and path prior strengths using nested ANOVA."""
    host_n = F.col("host_n")
    host_good = F.col("host_good")
    terms = {
        "n_docs": host_n,
        "n_good": host_good,
        "n_hosts": F.lit(1),
        "n_paths": "n_paths",
        "doc_squares": "doc_squares",
        "path_squares": "path_squares",
        "host_squares": host_good**2 / host_n,
        "path_sizes": F.col("size_squares") / host_n,
        "all_path_sizes": "size_squares",
        "host_sizes": host_n**2,
    }
    sums = host_stats.agg(
        *(total(term).alias(name) for name, term in terms.items())
    ).first()
    n_docs = sums.n_docs
    n_hosts = sums.n_hosts
    n_paths = sums.n_paths
    base_rate = (sums.n_good + 1) / (n_docs + 2)
    if not n_docs:
        return base_rate, MAX_STRENGTH, MAX_STRENGTH
    residual_var = (
        (sums.doc_squares - sums.path_squares) / (n_docs - n_paths)
        if n_docs > n_paths
        else base_rate * (1 - base_rate)
    )
    ss_paths = sums.path_squares - sums.host_squares
    ss_hosts = sums.host_squares - sums.n_good**2 / n_docs
    path_strength = _estimate_prior_strength(
        ss_paths,
        (n_paths - n_hosts) * residual_var,
        n_docs - sums.path_sizes,
        base_rate,
    )
    path_contribution = (
        (sums.path_sizes - sums.all_path_sizes / n_docs)
        * base_rate
        * (1 - base_rate)
        / (path_strength + 1)
    )
    ss_expected = (n_hosts - 1) * residual_var + path_contribution
    return (
        base_rate,
        _estimate_prior_strength(
            ss_hosts, ss_expected, n_docs - sums.host_sizes / n_docs, base_rate
        ),
        path_strength,
    )


def with_site_priors(docs: DataFrame) -> DataFrame:
    """Add ``site_prior`` to a materialized DataFrame with ``host``, ``path`` and ``good`` (a label or probability).

    To avoid double counting, the host posterior excludes the current path and the path posterior excludes the
    current document.
    """
    path_stats = checkpoint_dataframe(
        docs.groupBy("host", "path").agg(
            F.count("*").alias("path_n"),
            F.sum("good").alias("path_good"),
            F.sum(F.col("good") ** 2).alias("doc_squares"),
        )
    )
    path_n = F.col("path_n")
    path_good = F.col("path_good")
    host_stats = checkpoint_dataframe(
        path_stats.groupBy("host").agg(
            F.sum(path_n).alias("host_n"),
            F.sum(path_good).alias("host_good"),
            F.count("*").alias("n_paths"),
            F.sum("doc_squares").alias("doc_squares"),
            F.sum(path_good**2 / path_n).alias("path_squares"),
            F.sum(path_n**2).alias("size_squares"),
        )
    )
    base_rate, host_strength, path_strength = _estimate_priors(host_stats)
    host_rate = (F.col("host_good") - path_good + host_strength * base_rate) / (
        F.col("host_n") - path_n + host_strength
    )
    site_stats = path_stats.join(host_stats, "host").select(
        "host", "path", path_n, path_good, host_rate.alias("host_share")
    )
    site_prior = (path_good - F.col("good") + path_strength * F.col("host_share")) / (
        path_n - 1 + path_strength
    )
    clipped_prior = F.least(F.greatest(site_prior, F.lit(1e-9)), F.lit(1 - 1e-9))
    joined = docs.join(
        broadcast_if_small(checkpoint_dataframe(site_stats)), ["host", "path"]
    )
    return joined.select(*docs.columns, clipped_prior.alias("site_prior"))
