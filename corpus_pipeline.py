"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output, and the data directory. Its result is written to Parquet
and read back, so an interrupted run loses at most one stage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.jaccard_join import jaccard_join
from panelcast.llm.mixing import mix_sources
from panelcast.llm.packing import pack_documents
from panelcast.llm.personal_data import fit_tagger, redact
from panelcast.llm.personal_data_examples import create_synthetic_examples
from panelcast.llm.quality_rules import quality_rules
from panelcast.llm.queries import DEFAULT_MIXTURE, read_corpus_table, with_checksums
from panelcast.llm.texts import select_documents
from panelcast.runtime import scratch_path
from panelcast.sources import files
from panelcast.sources.tables import write_table

SINGLE_EPOCH_MIXTURE = replace(DEFAULT_MIXTURE, max_epochs=1, corpus_share=0.8)
"""Upsampling would reintroduce duplicates, so the mixture is somewhat smaller than the corpus instead."""


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with no text or id."""
    return select_documents(
        docs,
        quality_rules(docs, read_corpus_table(spark, sf_dir, "labels")).where("kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of exact and near duplicates. All rows with that id are retained."""
    return select_documents(docs, jaccard_join(docs).where("kept"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. No rows are dropped."""
    return redact(docs, fit_tagger(create_synthetic_examples(spark))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the mixture weights. A null language or source forms its own group."""
    return select_documents(docs, mix_sources(docs, SINGLE_EPOCH_MIXTURE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows into chunks of 2,048-token sequences, with their ids. ``assemble_sequences`` concatenates them."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the final stage's result.

    Stage tables are written under ``output``, which defaults to a new path in the shared scratch directory.
    Rerunning with the same ``output`` resumes after the last completed stage. Empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output = output or scratch_path(spark, "corpus")
    resuming = True
    for name, stage in STAGES:
        path = f"{output}/{name}"
        resuming = resuming and files.exists(spark, f"{path}/_SUCCESS")
        docs = (
            spark.read.parquet(path)
            if resuming
            else write_table(stage(spark, docs, sf_dir), path)
        )
    return docs
