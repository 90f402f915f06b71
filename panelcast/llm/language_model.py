"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

Texts are tokenized into ASCII-lowercased words plus an EOS token. Spark counts the highest-order n-grams. Each bucket
is written as a sorted hash array and emits prefix and suffix counts for the next lower order. Every order is
partitioned by the full n-gram, so frequent words and contexts do not cause skew. The model is neither pruned nor
quantised.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelcast.llm.arrays import hash_columns, offsets_to_segment_ids, sum_by_key
from panelcast.llm.hash_arrays import ShardedCountTable
from panelcast.llm.parcels import (
    PAYLOAD_SCHEMA,
    estimate_bucket_count,
    assign_buckets,
    map_buckets,
    encode_payloads,
)
from panelcast.llm.texts import (
    Columns,
    WordBatch,
    select_id_and_text,
    map_texts,
    text_or_empty,
)
from panelcast.runtime import scratch_path
from panelcast.sources import files

EOS_HASH = np.uint64(xxh3_64_intdigest(b""))
BEGIN, UNKNOWN, FIRST_WORD = range(3)
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: the location of the count tables and their summary statistics.

    ``spectra[n]`` holds the counts of counts for order ``n`` (the number of n-grams with count 1, 2, 3 and 4), the
    number of distinct n-grams and their total count. ``spectra[0]`` holds the same for raw token counts.
    """

    location: str
    order: int
    n_shards: int
    spectra: list[list[int]] = field(default_factory=list)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        return cls(**json.loads(files.read_bytes(spark, f"{path}/model.json")))

    @property
    def vocabulary_size(self) -> int:
        return self.spectra[0][4]

    @property
    def train_tokens(self) -> int:
        return self.spectra[0][5]

    def table(self, n: int) -> ShardedCountTable:
        """Return the count table for order ``n``, or the raw token counts if ``n`` is 0.

        Lower orders store continuation counts, i.e. the number of distinct preceding tokens. They also store four
        context statistics: the total count of the n-gram's extensions, and how many have count 1, 2 and 3 or more.
        """
        return ShardedCountTable(
            f"{self.location}/{n}", self.n_shards, 1 if n in (0, self.order) else 5
        )

    def discounts(self, n: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+, falling back to half of each if data is too sparse."""
        freqs = np.array(self.spectra[n][:4], float)
        counts = np.arange(4.0)
        if freqs.all():
            estimates = (
                counts[1:]
                - (counts[1:] + 1)
                * freqs[0]
                / (freqs[0] + 2 * freqs[1])
                * freqs[1:]
                / freqs[:-1]
            )
            if (estimates > 0).all():
                return np.append(0, estimates)
        return counts / 2

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the full text, and ``base_score`` is the same under an add-one smoothed
        unigram model. All out-of-vocabulary words share one probability. A null text is treated as empty, so it has
        only the EOS token. Null and duplicate ids are passed through unchanged.
        """
        scores = map_texts(
            select_id_and_text(docs, id_col, text_col),
            partial(_score_batch, self),
            SCORES_SCHEMA,
        )
        return scores.withColumn(
            "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
        )


def fit_language_model(
    docs: DataFrame, *, text_col: str = "text", order: int = 2, path: str | None = None
) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens in the full texts and save the model to the directory ``path``.

    ``path`` must be accessible to all executors and defaults to the shared scratch directory. Each additional order
    uses up to ten bytes of storage per training token. Null texts are treated as empty, and rows are not
    deduplicated. A model fitted on empty input has only the unknown token and scores every text as 0.
    """
    if order < 1:
        raise ValueError("The order must be positive.")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty(text_col).alias("text"))
    path = files.qualify_path(spark, path or scratch_path(spark, "language-model"))
    if files.exists(spark, f"{path}/model.json"):
        raise FileExistsError(f"{path} already holds a model.")
    model = LanguageModel(
        f"{path}/arrays-{uuid.uuid4().hex[:12]}", order, estimate_bucket_count(texts)
    )

    token_counts = map_texts(texts, partial(_count_tokens, model), PAYLOAD_SCHEMA)
    map_buckets(
        token_counts,
        model.n_shards,
        2,
        partial(_write_token_shard, model),
        PAYLOAD_SCHEMA,
    ).count()
    payloads = map_texts(
        texts, partial(_count_highest_order_ngrams, model), PAYLOAD_SCHEMA
    )
    for n in range(order, 0, -1):
        n_columns = n + model.table(n).n_counts
        payloads = map_buckets(
            payloads,
            model.n_shards,
            n_columns,
            partial(_write_ngram_shard, model, n),
            PAYLOAD_SCHEMA,
        )
    payloads.count()

    model = replace(model, spectra=_collect_counts_of_counts(spark, model))
    files.write_bytes(spark, f"{path}/model.json", json.dumps(asdict(model)).encode())
    return model


class _TokenBatch:
    """Flattened token ``ids`` of a batch, each text left-padded with ``BEGIN``. ``places`` indexes the real tokens."""

    def __init__(self, model: LanguageModel, texts: pa.Array):
        words = WordBatch(pc.ascii_lower(texts))
        vocab_ids, (counts,) = model.table(0).find(
            np.append(words.vocabulary_hashes, EOS_HASH)
        )
        codes = np.insert(words.codes, words.bounds[1:], len(vocab_ids) - 1)
        self.plain_counts = counts[codes]
        self.text_numbers = offsets_to_segment_ids(
            words.bounds + np.arange(len(words.bounds))
        )
        self.places = np.arange(len(codes)) + (self.text_numbers + 1) * (
            model.order - 1
        )
        self.ids = np.full(self.places[-1] + 1, BEGIN)
        self.ids[self.places] = np.where(
            vocab_ids < 0, UNKNOWN, FIRST_WORD + vocab_ids
        )[codes]


def _empty_payloads() -> Columns:
    return {"bucket": [], "widths": [], "content": []}


def _count_tokens(model: LanguageModel, batch: pa.RecordBatch) -> Columns:
    words = WordBatch(pc.ascii_lower(batch["text"]))
    hashes = np.append(words.vocabulary_hashes, EOS_HASH)
    counts = np.append(np.bincount(words.codes), len(batch))
    return encode_payloads(assign_buckets(hashes, model.n_shards), [hashes, counts])


def _write_token_shard(
    model: LanguageModel, shard: int, records: np.ndarray
) -> Columns:
    hashes = records[0].view(np.uint64)
    indices, counts = sum_by_key(hashes, records[1:])
    model.table(0).write_shard(shard, hashes[indices], counts)
    return _empty_payloads()


def _aggregate_ngram_counts(
    model: LanguageModel, ngrams: np.ndarray, counts: np.ndarray | None
) -> Columns:
    keys = hash_columns(ngrams)
    indices, sums = sum_by_key(keys, counts)
    return encode_payloads(
        assign_buckets(keys[indices], model.n_shards),
        [*ngrams[:, indices], *np.atleast_2d(sums)],
    )


def _count_highest_order_ngrams(model: LanguageModel, batch: pa.RecordBatch) -> Columns:
    tokens = _TokenBatch(model, batch["text"])
    return _aggregate_ngram_counts(
        model, tokens.ids[tokens.places + np.arange(1 - model.order, 1)[:, None]], None
    )


def _write_ngram_shard(
    model: LanguageModel, n: int, shard: int, records: np.ndarray
) -> Columns:
    """Write one shard of n-gram counts and emit its partial counts for the next lower order."""
    keys = hash_columns(records[:n])
    indices, sums = sum_by_key(keys, records[n:])
    model.table(n).write_shard(shard, keys[indices], sums)
    if n == 1:
        return _empty_payloads()
    ngrams, counts = records[:n, indices], sums[0]
    lower_order_counts = np.zeros((5, 2, len(counts)), np.int64)
    # No other token can precede BEGIN, so a suffix that starts with it keeps its raw count.
    lower_order_counts[0, 0] = np.where(ngrams[1] == BEGIN, counts, 1)
    lower_order_counts[1:, 1] = counts, counts == 1, counts == 2, counts > 2
    return _aggregate_ngram_counts(
        model, np.hstack([ngrams[1:], ngrams[:-1]]), lower_order_counts.reshape(5, -1)
    )


def _collect_counts_of_counts(
    spark: SparkSession, model: LanguageModel
) -> list[list[int]]:
    stat_cols = ["once", "twice", "three_times", "four_times", "different", "total"]

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for n in range(model.order + 1):
                shard = model.table(n).shard(shard_id)
                counts = shard.counts[0][shard.codes]
                stats = [
                    *((counts == k).sum() for k in range(1, 5)),
                    (counts > 0).sum(),
                    counts.sum(),
                ]
                yield pa.record_batch(
                    [[n], *([value] for value in stats)], ["n", *stat_cols]
                )

    shard_stats = spark.range(model.n_shards).mapInArrow(
        summarize_shards, ", ".join(f"{c} long" for c in ["n", *stat_cols])
    )
    return [
        list(row[1:])
        for row in sorted(shard_stats.groupBy("n").sum(*stat_cols).collect())
    ]


def _score_batch(model: LanguageModel, batch: pa.RecordBatch) -> Columns:
    tokens = _TokenBatch(model, batch["text"])
    n_once, n_twice, _, _, n_distinct, total = model.spectra[1]
    context_total = total
    backoff_mass = model.discounts(1) @ [
        0,
        n_once,
        n_twice,
        n_distinct - n_once - n_twice,
    ]
    probability = np.full(len(tokens.places), 1 / (model.vocabulary_size + 1))
    for n in range(1, model.order + 1):
        ngram_hashes = hash_columns(
            np.roll(tokens.ids, lag) for lag in reversed(range(n))
        )
        keys, codes = np.unique(ngram_hashes, return_inverse=True)
        _, counts = model.table(n).find(keys)
        discounted = (counts[0] - model.discounts(n)[np.minimum(counts[0], 3)])[
            codes[tokens.places]
        ]
        np.divide(
            discounted + backoff_mass * probability,
            context_total,
            out=probability,
            where=context_total > 0,
        )
        if n < model.order:
            contexts = codes[tokens.places - 1]
            context_total = counts[1][contexts]
            backoff_mass = (model.discounts(n + 1)[1:] @ counts[2:])[contexts]
    base_probability = (tokens.plain_counts + 1) / (
        model.train_tokens + model.vocabulary_size + 1
    )
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.bincount(tokens.text_numbers),
        "n_known": np.bincount(
            tokens.text_numbers[tokens.plain_counts > 0], minlength=len(batch)
        ),
        "base_score": np.bincount(tokens.text_numbers, np.log10(base_probability)),
        "score": np.bincount(tokens.text_numbers, np.log10(probability)),
    }
