"""Batch tokenization that exactly matches ``tokenizers`` output and caches token ids for repeated words."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelcast.llm.arrays import to_binary_array, flatten_string_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 32 * 2**20
FRAGMENTS_PER_CALL = 4096

# The second-to-last byte of every multi-byte UTF-8 whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def read_tokenizer(path: str | None) -> str:
    """Read a tokenizer's JSON definition, by default from ``TOKENIZER_DIR``, to ship to executors with the job."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are before a space or line feed not preceded by whitespace, and between an ASCII letter and "." or ",".
    """
    previous, current = data[1:-1], data[2:]
    after_non_space = (previous > 0x20) & (
        (previous < 0x80) | ~np.isin(data[:-2], _UNICODE_SPACE_BYTES, kind="sort")
    )
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[2:-1] = after_non_space & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    split_mask[2:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    return split_mask


class Encoder:
    """Batch encoder that caches token ids per fragment for standard byte-level tokenizers, and per text otherwise."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.may_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["rstrip"]
                or token["single_word"]
                or set(token["content"]) & set(" \n.,")
                for token in config["added_tokens"]
            )
        )
        self.remembered = self._encode_each(pa.array([], pa.large_binary()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offsets. No special tokens are added."""
        data, text_offsets = flatten_string_bytes(texts)
        split_mask = (
            _find_safe_split_points(data)
            if self.may_cut
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        fragment_offsets = np.flatnonzero(split_mask)
        fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
        ids = self._recall(fragments.dictionary).take(fragments.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(fragment_offsets, text_offsets)],
        )

    def _encode_each(self, fragments: pa.Array) -> pa.RecordBatch:
        texts = [
            fragment.decode(errors="replace")
            for fragment in fragments.to_numpy(zero_copy_only=False)
        ]
        batches = (
            texts[start : start + FRAGMENTS_PER_CALL]
            for start in range(0, len(texts), FRAGMENTS_PER_CALL)
        )
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [encoding.ids for batch in batches for encoding in encode(batch)]
        return pa.record_batch(
            {"fragment": fragments, "ids": pa.array(ids, pa.large_list(pa.uint32()))}
        )

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Look up the token ids of the distinct ``fragments``, encoding and caching any cache misses."""
        fragment_indices = (
            pc.index_in(self.remembered["fragment"], fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.remembered) + np.arange(len(misses))
        self.remembered = pa.concat_batches(
            [self.remembered, self._encode_each(fragments.take(misses))]
        )
        ids = self.remembered["ids"].take(cache_indices)
        # Evict the newest entries first, since frequent fragments tend to be cached early.
        while self.remembered.nbytes > MAX_CACHE_BYTES:
            self.remembered = self.remembered[: len(self.remembered) * 3 // 4]
        return ids


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, job: uuid.UUID) -> Encoder:
    # Limit each worker to the single core that Spark allocated to its task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def make_encoder_factory(path: str | None) -> Callable[[], Encoder]:
    """Return a factory for the per-worker encoder. Its cache is shared only between tasks of this job."""
    return partial(_get_cached_encoder, read_tokenizer(path), uuid.uuid4())
