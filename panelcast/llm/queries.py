"""Corpus jobs. Each runs one operator with its default settings on a full table from the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.embedding_dedup import embedding_dedup
from panelcast.llm.jaccard_join import jaccard_join
from panelcast.llm.language_model import fit_language_model
from panelcast.llm.mixing import MixtureConfig, mix_sources
from panelcast.llm.packing import pack_documents
from panelcast.llm.personal_data import PATTERNS, find_personal_data, fit_tagger
from panelcast.llm.personal_data_examples import create_synthetic_examples
from panelcast.llm.quality_classifier import classify_quality
from panelcast.llm.quality_rules import quality_rules, rule_ratio, compute_text_stats
from panelcast.llm.texts import text_or_empty
from panelcast.llm.token_counts import length_histogram
from panelcast.llm.url_filter import HOST_AND_PATH_PATTERN, filter_urls
from panelcast.runtime import checkpoint_dataframe
from panelcast.sources.tables import table_path

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

MARKUP_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
"""Matches the HTML markup and boilerplate to strip when extracting a page's visible text."""

MAX_PAGE_SYMBOLS = 50
"""Symbol ratio, in thousandths, above which a page is labelled low quality."""

# Hostname keywords that indicate gambling, adult content, drug sales, or advertising and spam.
BLOCKED_HOST_WORDS = [
    "bets",
    "betting",
    "casino",
    "poker",
    "adult",
    "escort",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "adserver",
    "spam",
]

DEFAULT_MIXTURE = MixtureConfig(
    domain_of={
        f"src{number}": "reference" if number < 18 else "books"
        for number in range(14, 20)
    },
    domain_weights={"web": 5, "reference": 3, "books": 2},
    language_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    max_epochs=3,
)
"""Default data mixture. It matches the corpus size and upweights curated sources and lower-resource languages."""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word 5-gram sets have a Jaccard similarity of at least 0.75."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Kneser-Ney model, holding out one seventh of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = fit_language_model(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed chunk."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each chunk."""
    return with_checksums(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    ).drop("ids")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the totals that result from using each length as the context limit."""
    return length_histogram(read_corpus_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so the source is used as the host and the language as the path."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels, host_col="source", path_col="lang")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: regex match counts by kind, a hash of those spans, and all regex and tagger spans."""
    tagger = fit_tagger(create_synthetic_examples(spark))
    kinds = [*PATTERNS, *(kind for kind in tagger.kinds if kind not in PATTERNS)]

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        spans_by_kind = F.concat(*(filter_by_kind(spans, kind) for kind in kinds))
        entries = F.transform(
            spans_by_kind,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    regex_spans = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), tagger
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(regex_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(serialize_spans(regex_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return embedding_dedup(read_corpus_table(spark, data_dir, "embeddings"))


def label_pages(pages: DataFrame) -> DataFrame:
    """Assign a heuristic ``quality`` label to each fetched page of an unlabelled crawl.

    The label is 0 if the visible text is too short, too repetitive or has too many symbols, or if the hostname
    contains one of ``BLOCKED_HOST_WORDS``.
    """
    host_words = F.split(
        F.lower(F.regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, 1)),
        "[^a-z]+",
    )
    texts = pages.dropna(subset="html").select(
        "page_id",
        F.arrays_overlap(host_words, F.lit(BLOCKED_HOST_WORDS)).alias("is_unwanted"),
        F.regexp_replace("html", MARKUP_PATTERN, " ").alias("text"),
    )
    is_low_quality = (
        F.col("base_failed")
        | (rule_ratio("symbols") > MAX_PAGE_SYMBOLS)
        | F.col("is_unwanted")
    )
    return checkpoint_dataframe(
        compute_text_stats(texts).select(
            "page_id", (~is_low_quality).cast("int").alias("quality")
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its template's rate of low-quality pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, label_pages(pages), URL_RULES)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample from all documents according to ``DEFAULT_MIXTURE``."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), DEFAULT_MIXTURE)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all documents against quality rules whose thresholds are certified per language."""
    return quality_rules(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
