"""Tests for word tokenization and text batching."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa

from panelcast.llm.texts import BATCH_BYTES, WordBatch, map_batches
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words


def test_word_batch_splits_on_ascii_whitespace_and_text_boundaries():
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    batch = WordBatch(pa.array(["skipped", *texts])[1:])
    words = [word.decode() for word in batch.vocabulary.take(batch.codes).to_pylist()]
    assert [words[start:stop] for start, stop in pairwise(batch.bounds)] == [
        split_words(text) for text in texts
    ]


def test_map_batches_limits_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "repeat('word ', 1000) AS text"
    )
    batch_sizes = [
        row.n_bytes
        for row in map_batches(texts_df, get_batch_sizes, "n_bytes long").collect()
    ]
    assert len(batch_sizes) == 4 and max(batch_sizes) < 1.01 * BATCH_BYTES
