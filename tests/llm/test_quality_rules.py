"""Check quality rule counts against a Python reference and the risk guarantee against exact binomial sums."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import functions as F

from panelcast.llm.quality_rules import RiskLimits, allowed_failures, quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_text_with_symbols(rng: random.Random, symbol_rate: float) -> str:
    words = prose(rng, rng.randrange(60, 200), 10**5).split()
    return " ".join(word + "##" * (rng.random() < symbol_rate) for word in words)


def test_counts_match_python_reference_and_only_fixed_rules_apply_without_labels(spark):
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b",
        "a\na\n a\n\n \n \na\r\na",
        "<#*$%&|> [x]",
    ]
    texts += [
        " ".join(unique_words[:n_unique] + unique_words[:n_repeated])
        for n_unique, n_repeated in [(49, 0), (50, 0), (75, 25), (74, 25)]
    ]
    texts += [prose(rng, 100_000)]
    texts += [
        "".join(rng.choices("ab  \n\t#", k=rng.randrange(300))) for _ in range(60)
    ]
    rows = [
        (doc_id, text, [None, "en"][doc_id % 2]) for doc_id, text in enumerate(texts)
    ]
    rows += [(None, "no id", "en"), rows[3]]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCS), "words n_words kept label stratum quality"
    )
    actual = Counter(
        row[:8]
        for row in quality_rules(
            docs_df, table(spark, [(1, None), (None, 1)], LABELS)
        ).collect()
    )
    assert actual == Counter(
        (doc_id, *(counts := plain_counts(text)), not counts[-1])
        for doc_id, text, _ in rows
    )


def test_allowed_failures_match_exact_binomial_tail(spark):
    def exact_allowed_failures(n: int) -> int:
        tails = accumulate(
            Fraction(math.comb(n, k) * 19 ** (n - k), 20**n) for k in range(n // 20 + 1)
        )
        return sum(tail <= Fraction(1, 100) for tail in tails) - 1

    sample_sizes = [0, 1, 89, 90, 129, 130, 500, 4000]
    actual_df = table(spark, zip(sample_sizes), "n long").select(
        "n", allowed_failures(F.col("n"), 0.05, 0.01)
    )
    assert dict(actual_df.collect()) == {
        n: exact_allowed_failures(n) for n in sample_sizes
    }
    (large_sample_limit,) = (
        spark.range(10**6, 10**6 + 1)
        .select(allowed_failures(F.col("id"), 0.05, 0.01))
        .first()
    )
    assert abs(large_sample_limit - (50_000 - 2.326 * math.sqrt(47_500))) < 3


def test_per_stratum_thresholds_keep_good_symbol_heavy_documents(spark):
    rng = random.Random(1)
    rows = []
    quality_by_id = {}
    doc_specs = [
        ("prose", 1, 0.0, 0.02, 800),
        ("prose", 0, 0.2, 1.0, 800),
        ("code", 1, 0.0, 0.5, 800),
        ("rare", 0, 0.9, 1.0, 20),
    ]
    for lang, quality, min_rate, max_rate, n_docs in doc_specs:
        for _ in range(n_docs):
            quality_by_id[len(rows)] = quality
            rows.append(
                (
                    len(rows),
                    make_text_with_symbols(rng, rng.uniform(min_rate, max_rate)),
                    lang,
                )
            )
    labels_df = table(
        spark, [item for item in quality_by_id.items() if item[0] % 2], LABELS
    )
    verdicts = quality_rules(
        table(spark, rows, DOCS), labels_df, limits=RiskLimits(false_rejection=0.05)
    ).collect()
    unlabelled_counts = Counter(
        (row.stratum, quality_by_id[row.doc_id], row.kept)
        for row in verdicts
        if row.doc_id % 2 == 0
    )
    assert (
        unlabelled_counts["prose", 1, False] == 0
        and unlabelled_counts["prose", 0, False] >= 390
    )
    assert 0 < unlabelled_counts["code", 1, False] <= 0.05 * 400
    assert unlabelled_counts["rare", 0, True] == 10


def test_empty_input_returns_no_rows(spark):
    assert (
        quality_rules(table(spark, [], DOCS), table(spark, [], LABELS)).collect() == []
    )
