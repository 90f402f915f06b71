"""Exact token statistics from a single pass over a corpus: a token length histogram with suffix sums."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.prefix_sums import with_prefix_sums
from panelcast.llm.texts import Columns, map_texts, text_or_empty
from panelcast.llm.tokenizing import make_encoder_factory
from panelcast.runtime import checkpoint_dataframe


def length_histogram(
    docs: DataFrame,
    *,
    text_col: str = "text",
    group_col: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per distinct document ``length`` in tokens, and per ``group`` if ``group_col`` is given.

    ``n_docs`` counts the documents of that length. ``docs_at_least`` and ``tokens_at_least`` cover documents of that
    length or longer, and ``total_docs`` and ``total_tokens`` cover all lengths. ``quantile`` is the fraction of
    documents of that length or shorter, and ``truncated_tokens`` is the token count after truncating to that length.

    Null and empty texts have length 0. Duplicate rows are each counted, and null is treated as a separate group.
    Empty input returns an empty DataFrame.
    """
    get_encoder = make_encoder_factory(tokenizer_path)
    group_cols = ["group"] if group_col else []

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        _, offsets = get_encoder().encode(batch["text"])
        return {"group": batch["group"], "length": np.diff(offsets)}

    group = F.col(group_col) if group_col else F.lit(None)
    texts = docs.select(
        group.cast("string").alias("group"), text_or_empty(text_col).alias("text")
    )
    lengths = map_texts(texts, count_tokens, "group string, length long")
    counts = checkpoint_dataframe(
        lengths.groupBy(*group_cols, "length").agg(F.count("*").alias("n_docs"))
    )
    length, n_docs = F.col("length"), F.col("n_docs")
    docs_at_least = F.col("docs_total") - F.col("docs_before")
    return with_prefix_sums(
        counts, group_cols, ["length"], {"docs": n_docs, "tokens": n_docs * length}
    ).select(
        *group_cols,
        length,
        n_docs,
        docs_at_least.alias("docs_at_least"),
        (F.col("tokens_total") - F.col("tokens_before")).alias("tokens_at_least"),
        ((F.col("docs_before") + n_docs) / F.col("docs_total")).alias("quantile"),
        (F.col("tokens_before") + length * docs_at_least).alias("truncated_tokens"),
        F.col("docs_total").alias("total_docs"),
        F.col("tokens_total").alias("total_tokens"),
    )


def _group_columns(histogram: DataFrame) -> list[str]:
    return [name for name in histogram.columns if name == "group"]


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut`` (documents truncated), ``tokens_lost`` and ``tokens_kept`` for each context ``limit``."""
    limit = F.col("limit")
    is_truncated = F.col("length") > limit
    docs_over_limit = F.max(F.when(is_truncated, F.col("docs_at_least")).otherwise(0))
    tokens_before_truncation = F.max(
        F.when(is_truncated, F.col("tokens_at_least")).otherwise(0)
    )
    tokens_lost = tokens_before_truncation - limit * docs_over_limit
    histogram_by_limit = histogram.withColumn(
        "limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    return histogram_by_limit.groupBy(*_group_columns(histogram), "limit").agg(
        docs_over_limit.alias("docs_cut"),
        tokens_lost.alias("tokens_lost"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each quantile (``share``), return the smallest ``length`` whose cumulative document fraction reaches it."""
    decimal_quantiles = F.lit([Decimal(str(quantile)) for quantile in quantiles]).cast(
        "array<decimal(13,12)>"
    )
    cumulative_docs = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    return (
        histogram.withColumn("share", F.explode(decimal_quantiles))
        .where(cumulative_docs >= F.col("share") * F.col("total_docs"))
        .groupBy(
            *_group_columns(histogram), F.col("share").cast("double").alias("share")
        )
        .agg(F.min("length").alias("length"))
    )
