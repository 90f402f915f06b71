"""Logistic regression on document-level text statistics and hashed word frequencies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import flatten_string_bytes, hash_columns, sum_by_key
from panelcast.llm.texts import WordBatch

WORD_BUCKETS = 512

# Each class contributes one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>",
    b".,;:",
    b"!?",
    b"\n",
]
N_FEATURES = len(BYTE_CLASSES) + 5 + WORD_BUCKETS

_CLASS_OF_BYTE = np.array(
    [[byte in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)],
    np.float32,
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``N_FEATURES`` per text. Frequencies are square-root transformed to stabilise variance."""
    data, offsets = flatten_string_bytes(texts)
    byte_counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    words = WordBatch(pc.ascii_lower(texts))
    n_texts = len(texts)
    n_bytes = np.diff(offsets).clip(1)
    n_words = np.diff(words.bounds).clip(1)

    def distinct_ngram_ratio(n: int) -> np.ndarray:
        """Return the ratio of distinct to total word n-grams for each text, with add-one smoothing."""
        ngram_starts = np.flatnonzero(
            np.arange(len(words.starts)) + n <= words.bounds[1:][words.text_numbers]
        )
        text_ids = words.text_numbers[ngram_starts]
        unique_indices, _ = sum_by_key(
            hash_columns([words.window_hashes(n)[ngram_starts], text_ids])
        )
        return (np.bincount(text_ids[unique_indices], minlength=n_texts) + 1) / (
            np.bincount(text_ids, minlength=n_texts) + 1
        )

    buckets = (words.vocabulary_hashes % WORD_BUCKETS).astype(np.int64)[words.codes]
    word_counts = np.bincount(
        words.text_numbers * WORD_BUCKETS + buckets, minlength=n_texts * WORD_BUCKETS
    )
    return np.column_stack(
        [
            np.sqrt(byte_counts @ _CLASS_OF_BYTE / n_bytes[:, None]),
            np.log(n_words),
            1 / np.sqrt(n_words),
            np.log(n_bytes / n_words),
            distinct_ngram_ratio(1),
            distinct_ngram_ratio(3),
            np.sqrt(word_counts.reshape(n_texts, -1) / n_words[:, None]),
        ]
    ).astype(np.float32)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class TextClassifier:
    """Linear model that maps text features to the log-likelihood ratio of label 1 to label 0."""

    weights: np.ndarray
    intercept: float

    def evidence(self, texts: pa.Array) -> np.ndarray:
        return extract_text_features(texts) @ self.weights + self.intercept

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, word_penalty: float = 100.0
    ) -> TextClassifier:
        """Fit with Newton's method on standardised features. Return an all-zero model if either class is missing.

        The L2 penalty is ``word_penalty`` for the many word features and 1 for the few text statistics.
        """
        if len(set(labels)) < 2:
            return cls(np.zeros(N_FEATURES), 0.0)
        mean = features.mean(axis=0, dtype=float)
        std = features.std(axis=0, dtype=float).clip(0.01)
        design_matrix = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        penalties = np.concatenate(
            [
                np.ones(N_FEATURES - WORD_BUCKETS),
                np.full(WORD_BUCKETS, word_penalty),
                [1e-6],
            ]
        )

        def loss(weights: np.ndarray) -> float:
            return (
                np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ weights)).sum()
                + penalties @ weights**2 / 2
            )

        weights = np.zeros(N_FEATURES + 1)
        for _ in range(50):
            probabilities = logistic(design_matrix @ weights)
            weighted_design = (
                design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            gradient = (probabilities - labels) @ design_matrix + penalties * weights
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalties), gradient
            )
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-6:
                break
        raw_weights = weights[:-1] / std
        prior_log_odds = np.log(labels.mean() / (1 - labels.mean()))
        return cls(
            raw_weights, float(weights[-1] - mean @ raw_weights - prior_log_odds)
        )
