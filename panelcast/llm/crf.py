"""A linear-chain conditional random field (Lafferty et al., 2001) with batched training and decoding."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import distinct, offsets_to_segment_ids

WINDOW = (-2, -1, 0, 1, 2)
"""Context window: the relative positions whose features contribute to a token's label."""


class TokenSequences(NamedTuple):
    """Flattened sequences delimited by the offsets in ``bounds``. Tokens of one type share a row of ``features``."""

    features: np.ndarray
    types: np.ndarray
    bounds: np.ndarray

    def neighbours(self) -> list[np.ndarray]:
        """Return the token types at each ``WINDOW`` offset, padded with ``len(features)`` past sequence boundaries."""
        radius = max(WINDOW)
        positions = np.arange(len(self.types)) + radius * (
            offsets_to_segment_ids(self.bounds) + 1
        )
        padded = np.full(
            len(self.types) + radius * len(self.bounds), len(self.features), np.int32
        )
        padded[positions] = self.types
        return [padded[positions + offset] for offset in WINDOW]


def _timestep_indices(starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep ``t``, the index of token ``t`` in every sequence that has one, longest first."""
    order = np.argsort(starts - stops, kind="stable")
    starts, lengths = starts[order], (stops - starts)[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [
        starts[:batch_size] + timestep
        for timestep, batch_size in enumerate(batch_sizes)
    ]


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Decode the best label path from emission ``scores`` for each sequence delimited by ``starts`` and ``stops``."""
    best_scores = scores.astype(float)
    backpointers = np.zeros(scores.shape, np.int16)
    timesteps = _timestep_indices(starts, stops)[1:]
    for positions in timesteps:
        path_scores = best_scores[positions - 1, :, None] + transitions
        backpointers[positions] = path_scores.argmax(axis=1)
        best_scores[positions] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for positions in reversed(timesteps):
        labels[positions - 1] = backpointers[positions, labels[positions]]
    return labels


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with ``weights[window position, feature, label]`` and ``transitions[from, to]``. Label 0 is background."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray, neighbours: list[np.ndarray]) -> np.ndarray:
        """Return each token's emission score per label, relative to the background label."""
        relative_weights = (self.weights - self.weights[:, :, :1]).astype(np.float32)
        type_scores = np.pad(features @ relative_weights, [(0, 0), (0, 1), (0, 0)])
        scores = type_scores[0].take(neighbours[0], axis=0)
        for table, types in zip(type_scores[1:], neighbours[1:]):
            scores += table.take(types, axis=0)
        return scores

    def decode(self, sequences: TokenSequences) -> np.ndarray:
        """Return the most probable labels for each sequence using exact decoding.

        A token must be background if no pair of neighbouring labels could offset any other label's lower emission
        score. The best path labels all such tokens as background, so Viterbi runs only on the spans between them.
        """
        scores = self.scores(sequences.features, sequences.neighbours())
        trans = self.transitions
        max_transition_gain = (trans - trans[:, :1]).max(axis=0) + (
            trans - trans[:1]
        ).max(axis=1)
        candidates = distinct(
            np.flatnonzero(scores > -max_transition_gain) // len(trans)
        )
        is_bos = np.isin(candidates, sequences.bounds)
        is_eos = np.isin(candidates + 1, sequences.bounds)
        span_start = is_bos | (np.diff(candidates, prepend=-2) > 1)
        span_end = is_eos | (np.diff(candidates, append=len(scores) + 1) > 1)
        scores = (
            scores[candidates]
            + np.outer(span_start & ~is_bos, trans[0])
            + np.outer(span_end & ~is_eos, trans[:, 0])
        )
        labels = np.zeros(len(sequences.types), np.int64)
        labels[candidates] = viterbi(
            scores, trans, np.flatnonzero(span_start), np.flatnonzero(span_end) + 1
        )
        return labels


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""

    def normalize_rows(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    potentials = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    exp_transitions = np.exp(transitions)
    alpha = normalize_rows(potentials)
    beta = np.ones(potentials.shape)
    expected_counts = np.zeros(exp_transitions.shape)
    for positions in timesteps[1:]:
        alpha[positions] = normalize_rows(
            alpha[positions - 1] @ exp_transitions * potentials[positions]
        )
    for positions in reversed(timesteps[1:]):
        weighted_beta = potentials[positions] * beta[positions]
        prev_alpha = alpha[positions - 1]
        unscaled_beta = weighted_beta @ exp_transitions.T
        normalizer = (prev_alpha * unscaled_beta).sum(axis=1, keepdims=True)
        beta[positions - 1] = unscaled_beta / normalizer
        expected_counts += prev_alpha.T @ (weighted_beta / normalizer) * exp_transitions
    return alpha * beta, expected_counts


def fit_crf(
    sequences: TokenSequences,
    labels: np.ndarray,
    n_labels: int,
    l2_penalty: float = 0.02,
    n_steps: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with full-batch Adam."""
    features = sequences.features
    neighbours = sequences.neighbours()
    timesteps = _timestep_indices(sequences.bounds[:-1], sequences.bounds[1:])
    observed_counts = np.zeros((n_labels, n_labels))
    for prev_positions, positions in pairwise(timesteps):
        np.add.at(
            observed_counts,
            (labels[prev_positions[: len(positions)]], labels[positions]),
            1,
        )
    flat_indices = [
        (types[:, None] * n_labels + np.arange(n_labels)).ravel()
        for types in neighbours
    ]
    model = LinearChainCRF(
        np.zeros((len(WINDOW), features.shape[1], n_labels)),
        np.zeros((n_labels, n_labels)),
    )
    moments = [
        np.zeros((2, *param.shape)) for param in (model.weights, model.transitions)
    ]
    for step in range(1, n_steps + 1):
        errors, expected_counts = _forward_backward(
            model.scores(features, neighbours), model.transitions, timesteps
        )
        errors[np.arange(len(labels)), labels] -= 1
        type_grad = np.stack(
            [
                np.bincount(idx, errors.ravel(), (len(features) + 1) * n_labels)
                for idx in flat_indices
            ]
        )
        weight_grad = features.T @ type_grad.reshape(len(WINDOW), -1, n_labels)[
            :, :-1
        ].astype(np.float32)
        grads = weight_grad, expected_counts - observed_counts
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            (model.weights, model.transitions), grads, moments
        ):
            grad = grad + l2_penalty * param
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.1 * (grad**2 - exp_avg_sq)
            param -= (
                0.4
                * (1 - step / (n_steps + 1))
                * exp_avg
                / (np.sqrt(exp_avg_sq * (1 - 0.9**step)) + 1e-8)
            )
    return model
