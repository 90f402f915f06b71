"""End-to-end pipeline tests on a corpus with injected quality issues. Email addresses and credentials are fake."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelcast.llm.tokenizing import read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    table,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, rows, labels) -> str:
    with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "kept spans"
    ).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    clean_texts = [
        prose(rng, 20_000 if i == 299 else rng.randrange(100, 200), 10**5)
        for i in range(300)
    ]
    pii_texts = [
        f"{prose(rng, 80, 10**5)} ann@post.test password=3fa85c91d20b7e64aa end"
        for _ in range(20)
    ]
    duplicate_texts = [
        *clean_texts[:10],
        *(apply_random_edits(rng, text, 1) for text in clean_texts[10:20]),
    ]
    low_quality_texts = [
        *(prose(rng, 100, 10**5).replace(" ", "### ") for _ in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    texts = [*clean_texts, *pii_texts, *duplicate_texts, *low_quality_texts]
    sources = [None, "src0", "src0", "src19"]
    rows = [
        (doc_id, text, None if doc_id == 5 else "en", sources[doc_id % 4], None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 340)) for doc_id in range(len(rows))]
    data_dir = write_corpus(spark, tmp_path, [*rows, (None, *rows[0][1:])], labels)

    chunks = (
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/run")
        .orderBy("doc_id", "start")
        .collect()
    )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/run/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    filtered, deduplicated, redacted, mixed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    assert sorted(filtered) == list(range(340))
    assert sorted(deduplicated) == sorted(redacted) == list(range(320))
    assert [redacted[doc_id].text for doc_id in range(300)] == clean_texts
    assert all(
        redacted[doc_id].text.endswith(" [EMAIL] [SECRET] end")
        for doc_id in range(300, 320)
    )
    assert all(row.n_chars == len(row.text) for row in redacted.values())
    assert 0 < len(mixed) < len(redacted) and all(
        row == redacted[doc_id] for doc_id, row in mixed.items()
    )
    tokenizer = Tokenizer.from_str(read_tokenizer(None))
    token_ids = [
        [*tokenizer.encode(mixed[doc_id].text, add_special_tokens=False).ids, 1]
        for doc_id in sorted(mixed)
    ]
    assert np.array_equal(
        np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4"),
        np.concatenate(token_ids),
    )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/run").count() == len(
        chunks
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
