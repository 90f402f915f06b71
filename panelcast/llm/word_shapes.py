"""Word-level features for the PII tagger: word shapes and cue words that indicate personal data."""

from __future__ import annotations

import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import to_binary_array, flatten_string_bytes
from panelcast.llm.texts import WordBatch

# Context words that often appear next to PII, grouped by category.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau madame monsieur señor señora",
    "street": "street road avenue lane boulevard drive",
    "credential": "password passwd pwd secret token api_key apikey access_key bearer",
    "phone": "phone tel telephone mobile fax call",
    "account": "card visa iban account ssn",
    "at": "[at] (at) {at}",
    "dot": "[dot] (dot) {dot}",
}
# API key prefixes used by common services.
KEY_PREFIXES = ["AKIA", "AIza", "ghp_", "sk_live_", "xoxb-"]
SURROUNDING_PUNCTUATION = "\"'`.,;:!?<>#*$%&|"
"""Leading and trailing punctuation to strip from a word."""

_CUE_WORDS, _CUE_OF_WORD = zip(
    *(
        (word, cue)
        for cue, words in enumerate(CUES.values(), 1)
        for word in words.split()
    )
)
_CUE_NAMES = ["none", *CUES, "key"]
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[0x80:] = ord("u")
_SHAPE_OF_BYTE[[*string.ascii_lowercase.encode()]] = ord("x")
_SHAPE_OF_BYTE[[*string.ascii_uppercase.encode()]] = ord("X")
_SHAPE_OF_BYTE[[*string.digits.encode()]] = ord("9")

MAX_CACHED_SHAPE_LENGTH = 64


def _shape_features(shape: str, cue: str) -> tuple[str, ...]:
    """Extract features from a word shape, which encodes letters as x or X, digits as 9 and non-ASCII bytes as u."""
    is_all_caps = "x" not in shape and shape.count("X") > 1
    stripped = re.sub(
        "uu?", "X" if is_all_caps else "x", shape.strip(SURROUNDING_PUNCTUATION)
    )
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    digit_pattern = re.sub(
        "9+", lambda match: str(len(match[0])), re.sub("[xX]+", "x", stripped)
    )
    char_classes = "".join(char_class for char_class in "xX9" if char_class in stripped)
    transition_bucket = min(len(re.findall("9[xX]|[xX]9", short_shape)).bit_length(), 3)
    return (
        "any",
        f"classes {char_classes}",
        f"runs {short_shape if len(short_shape) <= 5 else 'many'}",
        f"digits {digit_pattern if len(short_shape) <= 9 and transition_bucket <= 1 and len(stripped) <= 24 else 'mixed'}",
        f"length {char_classes} {min(len(stripped) // 4, 6)}",
        f"mixing {transition_bucket}",
        f"ending {shape[-1] if shape[-1] in '.,:' else 'other'}",
        f"opening {shape[0] in SURROUNDING_PUNCTUATION}",
        f"cue {cue} {'=' in stripped.strip('=')}",
    )


_cached_shape_features = lru_cache(2**16)(_shape_features)


def emphasis(feature: str) -> float:
    """Return the value of an active feature. The single cue feature is upweighted to offset the many shape features."""
    return 3.0 if feature.startswith("cue") else 1.0


def extract_word_types(words: WordBatch) -> tuple[list[tuple[str, ...]], np.ndarray]:
    """Return the distinct feature tuples in ``words`` and each word's index into that list."""
    data, offsets = flatten_string_bytes(words.vocabulary)
    shapes = to_binary_array(_SHAPE_OF_BYTE[data], offsets).dictionary_encode()
    keys = pc.list_element(
        pc.split_pattern(words.vocabulary.view(pa.large_string()), "=", max_splits=1), 0
    )
    cue_word_indices = pc.index_in(
        pc.ascii_lower(pc.ascii_trim(keys, SURROUNDING_PUNCTUATION)),
        pa.array(_CUE_WORDS, pa.large_string()),
    )
    cue_ids = np.array([*_CUE_OF_WORD, 0])[cue_word_indices.fill_null(-1).to_numpy()]
    for prefix in KEY_PREFIXES:
        cue_ids[
            pc.starts_with(words.vocabulary, prefix).to_numpy(zero_copy_only=False)
        ] = _CUE_NAMES.index("key")
    pairs, word_to_pair = np.unique(
        shapes.indices.to_numpy() * len(_CUE_NAMES) + cue_ids, return_inverse=True
    )
    type_ids: dict[tuple[str, ...], int] = {}
    pair_to_type = np.zeros(len(pairs), np.int32)
    for pair_index, shape in enumerate(
        shapes.dictionary.take(pairs // len(_CUE_NAMES)).to_numpy(zero_copy_only=False)
    ):
        extract_features = (
            _cached_shape_features
            if len(shape) <= MAX_CACHED_SHAPE_LENGTH
            else _shape_features
        )
        features = extract_features(
            shape.decode(), _CUE_NAMES[pairs[pair_index] % len(_CUE_NAMES)]
        )
        pair_to_type[pair_index] = type_ids.setdefault(features, len(type_ids))
    return list(type_ids), pair_to_type[word_to_pair][words.codes]
