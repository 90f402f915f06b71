"""A trie over sorted sets for batched Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from panelcast.llm.arrays import distinct, find_run_starts

MAX_BITMAP_BITS = 2**28


def is_similar(overlap, total_size, threshold: Fraction):
    """Check whether two sets meet the Jaccard ``threshold``, given their overlap and the sum of their sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _to_bitmap(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert ascending ``ranks`` to a sparse bitmap: 64-bit word indices and the bitmask for each word."""
    starts = find_run_starts(ranks >> 6)
    return ranks[starts] >> 6, np.bitwise_or.reduceat(
        np.uint64(1) << (ranks & 63).astype(np.uint64), starts
    )


class _ProbeIndex:
    """Bitmap index of the elements of a trie's ``alphabet`` that each probe set contains."""

    def __init__(self, sets: Sequence[np.ndarray], alphabet: np.ndarray):
        elements = np.concatenate(sets)
        ranks = np.minimum(np.searchsorted(alphabet, elements), len(alphabet) - 1)
        self.n_words = len(alphabet) // 64 + 1
        self.origins = np.arange(len(sets) + 1) * self.n_words * 64
        self.held = (np.repeat(self.origins[:-1], list(map(len, sets))) + ranks)[
            alphabet[ranks] == elements
        ]
        self.ends = np.searchsorted(self.held, self.origins[1:])
        self.bitmap = np.zeros(len(sets) * self.n_words, np.uint64)
        words, masks = _to_bitmap(self.held)
        self.bitmap[words] = masks

    def count_among(self, probe_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        words, masks = _to_bitmap(ranks)
        return np.bitwise_count(
            self.bitmap[probe_ids[:, None] * self.n_words + words] & masks
        ).sum(axis=1, dtype=np.int64)

    def count_after(self, probe_ids: np.ndarray, rank: int) -> np.ndarray:
        return self.ends[probe_ids] - np.searchsorted(
            self.held, self.origins[probe_ids] + rank, side="right"
        )


class SetTrie:
    """A path-compressed trie of non-empty sets, each given as an ascending array.

    ``sizes`` may exceed the array lengths to account for omitted elements that are known to have no match. Sets are
    stored in lexicographic order, so each subtree is a contiguous range of sets and its path is their common prefix.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self.alphabet = distinct(np.concatenate(sets))
        paths = [np.searchsorted(self.alphabet, elements) for elements in sets]
        self.order = sorted(
            range(len(sets)), key=lambda row: paths[row].astype(">u4").tobytes()
        )
        self.paths = [paths[row] for row in self.order]
        self.sizes = sizes[self.order]
        self.lengths = np.array(list(map(len, self.paths)))
        self.shared_with_next = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self.paths)]
        )

    def similar(
        self, probe_sets: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, indices of similar ``probe_sets``). Each similar pair appears exactly once."""
        batch_size = max(1, MAX_BITMAP_BITS // len(self.alphabet))
        for start in range(0, len(probe_sets), batch_size):
            probes = _ProbeIndex(probe_sets[start : start + batch_size], self.alphabet)
            for stored_index, matches in self._descend(
                probes, sizes[start : start + batch_size], threshold
            ):
                yield stored_index, start + matches

    def _descend(
        self, probes: _ProbeIndex, sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse depth-first, counting overlap once per edge and pruning probes that cannot reach ``threshold``."""
        stack = [
            (
                0,
                len(self.paths),
                0,
                np.arange(len(sizes)),
                np.zeros(len(sizes), np.int64),
            )
        ]
        while stack:
            start, stop, parent_depth, candidates, overlap = stack.pop()
            path = self.paths[start]
            prefix_lengths = self.shared_with_next[start : stop - 1]
            depth = int(prefix_lengths.min(initial=len(path)))
            overlap = overlap + probes.count_among(candidates, path[parent_depth:depth])
            max_remaining = self.lengths[start:stop].max() - depth
            if max_remaining and depth:
                max_remaining = np.minimum(
                    max_remaining, probes.count_after(candidates, path[depth - 1])
                )
            can_match = is_similar(
                overlap + max_remaining,
                sizes[candidates] + self.sizes[start:stop].min(),
                threshold,
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
            if not len(candidates):
                continue
            if stop - start == 1:
                yield self.order[start], candidates
            else:
                children = pairwise(
                    [
                        start,
                        *(start + 1 + np.flatnonzero(prefix_lengths == depth)),
                        stop,
                    ]
                )
                stack.extend((*child, depth, candidates, overlap) for child in children)
