"""PII detection and redaction using validated regex matches, plus a conditional random field (CRF) for the rest."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelcast.llm.arrays import distinct, find_run_starts
from panelcast.llm.crf import LinearChainCRF, TokenSequences, fit_crf
from panelcast.llm.texts import (
    SMALL_BATCH_BYTES,
    Batches,
    Columns,
    WordBatch,
    select_id_and_text,
    map_batches,
    map_texts,
    slice_by_bytes,
    text_or_empty,
)
from panelcast.llm.word_shapes import (
    SURROUNDING_PUNCTUATION,
    emphasis,
    extract_word_types,
)

SPANS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


def _extract_digits(match: bytes) -> list[int]:
    return [byte - ord("0") for byte in match.translate(None, b" +().-")]


def _is_ip_address(match: bytes) -> bool:
    return all(
        len(octet.lstrip(b"0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(b".")
    )


def _is_card_number(match: bytes) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


_EMAIL_LOCAL_CHARS = rb"[A-Za-z0-9._%+-]"

# Regex and match validator for each PII kind. The lookbehinds do not affect the results: they only prevent the
# search from retrying at every character of a long run that has already failed to match.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[bytes], bool]]] = {
    "email": (
        regex.compile(
            rb"(?:\G|(?<!%s))%s++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
            % (_EMAIL_LOCAL_CHARS, _EMAIL_LOCAL_CHARS)
        ),
        bool,
    ),
    "ip": (
        regex.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
        _is_ip_address,
    ),
    "card": (regex.compile(rb"[0-9](?:[ -]?[0-9]++)++"), _is_card_number),
    "phone": (
        regex.compile(rb"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}


class Span(NamedTuple):
    """A PII span in one text of a batch. ``start`` and ``end`` (exclusive) are byte offsets into the batch."""

    text_number: int
    start: int
    end: int
    kind: str
    by_pattern: bool


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger and its feature name-to-index mapping. Label ``i >= 1`` corresponds to ``kinds[i - 1]``."""

    kinds: list[str]
    feature_numbers: dict[str, int]
    model: LinearChainCRF | None = None

    def sequences(self, words: WordBatch) -> TokenSequences:
        feature_lists, type_ids = extract_word_types(words)
        features = np.zeros((len(feature_lists), len(self.feature_numbers)), np.float32)
        for row, names in zip(features, feature_lists):
            row[
                [
                    self.feature_numbers[name]
                    for name in names
                    if name in self.feature_numbers
                ]
            ] = 1
        return TokenSequences(
            features * np.array([*map(emphasis, self.feature_numbers)], np.float32),
            type_ids,
            words.bounds,
        )


def _byte_to_char_offsets(
    words: WordBatch, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within a batch to character offsets within each text."""
    continuations = np.flatnonzero((words.data & 0xC0) == 0x80)
    text_starts = words.byte_bounds[text_indices]
    return (
        byte_offsets
        - text_starts
        - (
            np.searchsorted(continuations, byte_offsets)
            - np.searchsorted(continuations, text_starts)
        )
    )


def fit_tagger(examples: DataFrame, *, max_bytes: int = 8 * 2**20) -> Tagger:
    """Train a tagger on a small DataFrame of ``text`` and labelled ``spans``.

    Each span has a ``kind`` and ``start`` and ``end`` character offsets. Words that overlap a span are labelled
    with its kind. The examples are collected to the driver; raises ``ValueError`` if the texts exceed ``max_bytes``.

    Null texts and span lists are treated as empty, and spans with a null field are ignored. A tagger trained on no
    examples detects nothing.
    """
    valid_spans = F.filter(
        "spans", lambda span: span["kind"].isNotNull() & (span["start"] < span["end"])
    )
    examples = examples.select(
        text_or_empty("text").alias("text"),
        F.coalesce(valid_spans, F.array()).alias("spans"),
    )
    if (examples.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) > max_bytes:
        raise ValueError(
            f"The labelled texts take more than {max_bytes} bytes. Sample them, or raise max_bytes."
        )
    return _train_tagger(sorted(examples.collect()))


def _train_tagger(rows: list[Row]) -> Tagger:
    words = WordBatch(pa.array([row.text for row in rows], pa.string()))
    starts, ends = (
        _byte_to_char_offsets(words, words.text_numbers, offsets)
        for offsets in (words.starts, words.ends)
    )
    kinds = sorted({span.kind for row in rows for span in row.spans})
    labels = np.zeros(len(starts), np.int64)
    for row, word_slice in zip(rows, map(slice, words.bounds, words.bounds[1:])):
        for span in row.spans:
            labels[word_slice][
                (starts[word_slice] < span.end) & (ends[word_slice] > span.start)
            ] = 1 + kinds.index(span.kind)
    feature_names = sorted(
        {name for features in extract_word_types(words)[0] for name in features}
    )
    tagger = Tagger(kinds, {name: idx for idx, name in enumerate(feature_names)})
    return replace(
        tagger, model=fit_crf(tagger.sequences(words), labels, 1 + len(kinds))
    )


def _find_pattern_spans(words: WordBatch) -> Iterator[Span]:
    """Yield validated regex matches, scanning only texts that contain a character the pattern requires."""
    is_digit = (words.data >= ord("0")) & (words.data <= ord("9"))
    prefilter_masks = {
        "email": words.data == ord("@"),
        "ip": is_digit,
        "card": is_digit,
        "phone": words.data == ord("+"),
    }
    for kind, (pattern, is_valid) in PATTERNS.items():
        candidate_indices = (
            np.searchsorted(
                words.byte_bounds, np.flatnonzero(prefilter_masks[kind]), side="right"
            )
            - 1
        )
        for text_idx in distinct(candidate_indices).tolist():
            text_start, text_end = words.byte_bounds[text_idx : text_idx + 2].tolist()
            for match in pattern.finditer(words.data[text_start:text_end].tobytes()):
                if is_valid(match[0]):
                    yield Span(
                        text_idx,
                        text_start + match.start(),
                        text_start + match.end(),
                        kind,
                        True,
                    )


def _find_spans(tagger: Tagger, words: WordBatch) -> list[Span]:
    """Return regex spans plus CRF spans, which are runs of same-label words that overlap no regex span."""
    spans = list(_find_pattern_spans(words))
    labels = tagger.model.decode(tagger.sequences(words))
    for span in spans:
        labels[
            np.searchsorted(words.ends, span.start, side="right") : np.searchsorted(
                words.starts, span.end
            )
        ] = 0
    run_offsets = np.append(
        find_run_starts(labels + words.text_numbers * (len(tagger.kinds) + 1)),
        len(labels),
    )
    for run in np.flatnonzero(labels[run_offsets[:-1]]):
        first_word = run_offsets[run]
        start = int(words.starts[run_offsets[run]])
        text = (
            words.data[start : words.ends[run_offsets[run + 1] - 1]]
            .tobytes()
            .rstrip(SURROUNDING_PUNCTUATION.encode())
        )
        if stripped := text.lstrip(SURROUNDING_PUNCTUATION.encode()):
            end = start + len(text)
            kind = tagger.kinds[labels[first_word] - 1]
            spans.append(
                Span(
                    int(words.text_numbers[first_word]),
                    end - len(stripped),
                    end,
                    kind,
                    False,
                )
            )
    return sorted(spans)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Detect PII in the full text of each row, returning ``doc_id`` and ``spans``.

    Each span has a ``kind``, ``start``, ``end`` and ``by_pattern``. Offsets are in code points, ``end`` is
    exclusive, and spans are sorted by offset. Each regex finds its leftmost non-overlapping matches and drops those
    that fail validation; matches of different kinds may overlap. The tagger only adds spans outside these matches.

    Null or empty text has no spans. Null and duplicate ids are passed through. Empty input returns an empty
    DataFrame.
    """

    def detect_pii(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(batch["text"])
        spans_by_text = [[] for _ in range(len(batch))]
        spans = _find_spans(tagger, words)
        positions = np.array([span[:3] for span in spans], np.int64).reshape(-1, 3)
        for span, (start, end) in zip(
            spans,
            _byte_to_char_offsets(words, positions[:, :1], positions[:, 1:]).tolist(),
        ):
            spans_by_text[span.text_number].append(
                (span.kind, start, end, span.by_pattern)
            )
        return {"doc_id": batch["doc_id"], "spans": spans_by_text}

    return map_texts(
        select_id_and_text(docs, id_col, text_col),
        detect_pii,
        SPANS_SCHEMA,
        SMALL_BATCH_BYTES,
    )


def _redact_texts(tagger: Tagger, texts: pa.Array) -> pa.Array:
    words = WordBatch(texts.fill_null(""))
    chunks_by_text = {}
    cursor = 0
    for span in _find_spans(tagger, words):
        if span.start >= cursor:
            chunk_start = max(cursor, words.byte_bounds[span.text_number])
            chunks = chunks_by_text.setdefault(span.text_number, [b""])
            chunks[-1:] = (
                words.data[chunk_start : span.start],
                f"[{span.kind.upper()}]".encode(),
                b"",
            )
        cursor = max(cursor, span.end)
        chunks_by_text[span.text_number][-1] = words.data[
            cursor : words.byte_bounds[span.text_number + 1]
        ]
    redacted = pa.array(
        [
            b"".join(chunks).decode(errors="replace")
            for chunks in chunks_by_text.values()
        ],
        texts.type,
    )
    indices = np.arange(len(texts))
    indices[list(chunks_by_text)] = len(texts) + np.arange(len(chunks_by_text))
    return pa.concat_arrays([texts, redacted]).take(indices)


def redact(docs: DataFrame, tagger: Tagger, *, text_col: str = "text") -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Null texts stay null, and all rows
    and other columns are preserved.
    """
    docs = docs.withColumn(text_col, F.col(text_col).cast("string"))
    col_idx = docs.columns.index(text_col)

    def redact_batches(batches: Batches) -> Batches:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch[col_idx], SMALL_BATCH_BYTES)
        ):
            yield batch.set_column(
                col_idx, batch.field(col_idx), _redact_texts(tagger, batch[col_idx])
            )

    renamed = docs.toDF(*(f"column_{idx}" for idx in range(len(docs.columns))))
    return map_batches(renamed, redact_batches, renamed.schema).toDF(*docs.columns)
