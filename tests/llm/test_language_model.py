"""Test the Kneser-Ney language model against a pure-Python reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from panelcast.llm.language_model import LanguageModel, fit_language_model
from panelcast.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    prose,
    table,
    with_conflicting_columns,
)

BEGIN, END = " begin", " end"


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter()
            for higher_order_ngram, count in self.counts[n + 1].items():
                self.counts[n][higher_order_ngram[1:]] += (
                    count if higher_order_ngram[1] == BEGIN else 1
                )
        self.discounts = {
            n: self.estimate_discounts(Counter(counts.values()))
            for n, counts in self.counts.items()
        }
        self.total = Counter()
        self.spare = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.spare[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def estimate_discounts(count_of_counts: Counter) -> list[float]:
        if all(count_of_counts[count] for count in (1, 2, 3, 4)):
            ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                count
                - (count + 1)
                * ratio
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [BEGIN] * (self.order - 1) + split_lowercase_words(text) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.total[ngram[:-1]]:
            return lower_order_prob
        discount = self.discounts[len(ngram)][min(count, 3)]
        return (
            count - discount + self.spare[ngram[:-1]] * lower_order_prob
        ) / self.total[ngram[:-1]]

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(200), 300) for _ in range(100)),
        prose(rng, 30_000),
    ]
    train_texts += train_texts[5:30]
    eval_texts = [
        *train_texts[:20],
        *(prose(rng, 80, 5000) for _ in range(20)),
        prose(rng, 30_000),
    ]
    model = fit_language_model(documents(spark, train_texts), order=order)
    rows = sorted(
        model.score(
            with_conflicting_columns(
                documents(spark, eval_texts), "score n_tokens bucket"
            )
        ).collect()
    )
    reference = ReferenceLanguageModel(train_texts, order)
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(text) for text in eval_texts], rel=1e-10
    )
    assert [row.perplexity for row in rows] == pytest.approx(
        [10 ** (-row.score / row.n_tokens) for row in rows]
    )


def test_reference_probabilities_sum_to_one_per_context():
    rng = random.Random(0)
    model = ReferenceLanguageModel([prose(rng, 100, 60) for _ in range(30)], 3)
    tokens = [*(token for (token,) in model.counts[1]), "unknown"]
    for context in [
        (BEGIN, BEGIN),
        (BEGIN, "lo"),
        ("lo", "mi"),
        ("unknown", "lo"),
        ("lo", "unknown"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_saved_model_scores_null_and_duplicate_ids_and_is_not_overwritten(
    spark, tmp_path
):
    path = str(tmp_path / "a model")
    model = fit_language_model(documents(spark, ["a b", "a c"]), path=path)
    assert LanguageModel.load(spark, path) == model
    rows = model.score(
        table(
            spark, [(None, "A z"), (7, "a z"), (7, "a z")], "doc_id long, text string"
        )
    ).collect()
    assert [(row.doc_id, row.n_tokens, row.n_known) for row in rows] == [
        (None, 3, 2),
        (7, 3, 2),
        (7, 3, 2),
    ]
    assert len({row.score for row in rows}) == 1
    with pytest.raises(FileExistsError):
        fit_language_model(documents(spark, ["other"]), path=path)


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    model = fit_language_model(documents(spark, []))
    assert [tuple(row) for row in model.score(documents(spark, ["a b"])).collect()] == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(documents(spark, [])).collect() == []


def test_job_counts_all_training_tokens_and_beats_unigram_baseline_on_holdout(
    spark, medium_dir
):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    tokens = {doc["doc_id"]: [*split_lowercase_words(doc["text"]), END] for doc in docs}
    holdout_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_counts = Counter(
        token for doc_id in tokens.keys() - holdout_ids for token in tokens[doc_id]
    )
    n_train_tokens = train_counts.total()
    rows = language_model_scores(spark, medium_dir).collect()
    assert len(rows) == len(docs)
    for row in rows:
        token_counts = [train_counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in holdout_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            n_train_tokens,
        )
        laplace_probs = [
            (count + 1) / (n_train_tokens + len(train_counts) + 1)
            for count in token_counts
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, laplace_probs)))
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
