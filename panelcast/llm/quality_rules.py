"""Rule-based quality filters with cutoffs calibrated to bound the false rejection rate.

Calibration follows Learn then Test (Angelopoulos et al., 2021). A training split of the labelled documents selects
an initial cutoff for each rule. These cutoffs are relaxed over a series of strictness levels (the ``rung`` column)
until they reject nothing. The holdout split certifies the strictest level for each stratum with an exact binomial
test. Levels use fixed-sequence testing, which needs no multiple-testing correction, and a Bonferroni correction is
applied across strata.

Uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.texts import WORD_PATTERN, select_id_and_text, deduplicate_labels
from panelcast.runtime import broadcast_if_small, checkpoint_dataframe

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
"""The (numerator, denominator) columns of the ratio that each rule limits."""

MIN_GAIN = 3
"""A cutoff must reject at least this many more bad labelled documents than good ones. Smaller gains may be noise."""

RATIO_SCALE = 1000
"""Ratios are quantized to thousandths, with as many strictness levels. This bounds every window partition's size."""


@dataclass(frozen=True)
class RiskLimits:
    """Calibration targets: with probability ``confidence``, no stratum exceeds the ``false_rejection`` rate.

    The bound covers good documents rejected by the calibrated rules, among those that pass the two fixed rules.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_percent: int = 70
    seed: int = 42


def _duplicate_elements(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose ``key`` occurs more than once. ``key`` must be their leading sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return (key(value) == key(F.get(sorted_values, index - 1))) | (
                key(value) == key(F.get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    # Bind the sorted array to a lambda argument so it is sorted once per row rather than once per element.
    return F.transform(F.array(F.sort_array(values)), keep_duplicates)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Integers sort much faster than strings, so each trigram's hash and position are first packed into one integer.
    Only the few candidates with matching hashes are then compared as text.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_trigram(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), 32).bitwiseOR(pos)

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("text"), pos.alias("place")
        )

    packed_trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram)
    candidates = F.transform(
        _duplicate_elements(packed_trigrams, lambda packed: F.shiftright(packed, 32)),
        unpack_trigram,
    )
    repeat_starts = _duplicate_elements(
        candidates, lambda candidate: candidate["text"]
    )["place"]
    covered_positions = F.flatten(
        F.transform(repeat_starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def compute_text_stats(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with ``COUNT_COLUMNS``, ``n_lines``, ``n_capitals`` and ``base_failed``."""
    words, lines = F.col("words"), F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .drop("text", "words", "lines")
    )


def rule_ratio(rule: str) -> Column:
    """Return the ratio that ``rule`` limits, in thousandths, rounded up."""
    numerator, denominator = RULES[rule]
    return F.ceil(RATIO_SCALE * F.col(numerator) / F.greatest(denominator, F.lit(1)))


def _find_best_cutoffs(histogram: DataFrame, *group_cols: str) -> DataFrame:
    """Return one column per rule with the cutoff that maximizes gain (bad minus good documents rejected).

    Candidate cutoffs are the midpoints between adjacent observed ratios.
    """
    ratio_window = Window.partitionBy(*group_cols, "rule").orderBy(F.desc("share"))
    candidates = (
        histogram.groupBy(*group_cols, "rule", "share")
        .agg(F.sum("gain").alias("gain"))
        .select(
            *group_cols,
            "rule",
            F.sum("gain").over(ratio_window).alias("gain"),
            F.floor((F.col("share") + F.lead("share").over(ratio_window)) / 2).alias(
                "cutoff"
            ),
        )
    )
    best_cutoffs = (
        F.max(F.when(F.col("rule") == rule, F.struct("gain", "cutoff")))[
            "cutoff"
        ].alias(rule)
        for rule in RULES
    )
    return (
        candidates.dropna()
        .where(F.col("gain") >= MIN_GAIN)
        .groupBy(*group_cols)
        .agg(*best_cutoffs)
    )


def _fit_strictness_levels(labelled: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit cutoffs and return a transform that adds ``rung``, the strictest level each document passes.

    Level 0 uses the stratum's best cutoffs, falling back to the pooled cutoffs where its own labels yield none. The
    last level accepts every document.
    """
    ratios = labelled.select(
        "stratum", "label", *(rule_ratio(rule).alias(rule) for rule in RULES)
    )
    histogram = checkpoint_dataframe(
        ratios.unpivot(["stratum", "label"], None, "rule", "share")
        .groupBy("stratum", "rule", "share")
        .agg(F.sum(1 - 2 * F.col("label")).alias("gain"))
    )
    pooled_cutoffs = _find_best_cutoffs(histogram).first()
    stratum_cutoffs = broadcast_if_small(
        checkpoint_dataframe(_find_best_cutoffs(histogram, "stratum"))
    )

    def compute_rule_level(rule: str) -> Column:
        cutoff = F.coalesce(rule, F.lit(pooled_cutoffs[rule]))
        return F.ceil(
            RATIO_SCALE * (rule_ratio(rule) - cutoff) / (RATIO_SCALE - cutoff)
        )

    level = F.greatest(F.lit(0), *map(compute_rule_level, RULES))
    return (
        lambda df: df.join(stratum_cutoffs, "stratum", "left")
        .withColumn("rung", level)
        .drop(*RULES)
    )


def allowed_failures(n: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(n, rate) <= k) <= alpha, or -1 if none. Terms are summed in log space."""

    def make_state(log_term: Column, log_tail: Column, allowed: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            log_tail.alias("log_tail"),
            allowed.cast("long").alias("allowed"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        log_term = acc["log_term"] + F.log((n - k) / (k + 1) * (rate / (1 - rate)))
        allowed = F.when(acc["log_tail"] <= math.log(alpha), k).otherwise(
            acc["allowed"]
        )
        return make_state(
            log_term,
            acc["log_tail"] + F.log1p(F.exp(log_term - acc["log_tail"])),
            allowed,
        )

    log_p_zero = n * math.log1p(-rate)
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(n * rate)),
        make_state(log_p_zero, log_p_zero, F.lit(-1)),
        update_state,
    )["allowed"]


def _calibrate_strictness(good_holdout: DataFrame, limits: RiskLimits) -> DataFrame:
    """Return ``certified_rung`` per ``stratum``: the strictest level meeting ``limits`` on good holdout documents."""
    histogram = checkpoint_dataframe(good_holdout.groupBy("stratum", "rung").count())
    alpha = (1 - limits.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )
    max_rejections = (
        histogram.groupBy("stratum")
        .agg(F.sum("count").alias("n_good"))
        .select(
            "stratum",
            allowed_failures(F.col("n_good"), limits.false_rejection, alpha).alias(
                "allowed"
            ),
        )
    )
    n_rejected = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(F.desc("rung"))
    ) - F.col("count")
    passing_levels = (
        histogram.join(max_rejections, "stratum")
        .withColumn("rejected", n_rejected)
        .where("rejected <= allowed")
    )
    return checkpoint_dataframe(
        passing_levels.groupBy("stratum").agg(F.min("rung").alias("certified_rung"))
    )


def quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
    limits: RiskLimits = RiskLimits(),
) -> DataFrame:
    """Calibrate the quality rules and apply them to the full text of each row.

    Returns ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``stratum``, ``rung`` and ``certified_rung``.
    ``base_failed`` flags documents with fewer than 50 words, or more than half their words in repeated trigrams.
    Any other document is ``kept`` unless its ``rung`` exceeds its stratum's ``certified_rung``. ``labels`` marks a
    subset of ids as 1 (good) or 0 (bad). Strata with too few labels to certify a level use only the fixed rules.

    Null text has no words and is rejected. A null stratum is treated as an empty string. Null labels are ignored,
    and an id with multiple labels takes the minimum. Rows with null or duplicate ids are evaluated individually. A
    document exactly at a cutoff is kept. Empty input returns an empty DataFrame.
    """
    if not (0 < limits.false_rejection < 1 and 0.5 < limits.confidence < 1):
        raise ValueError(
            "The false rejection rate must lie between 0 and 1, and the confidence between 0.5 and 1."
        )
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum")
    text_stats = checkpoint_dataframe(
        compute_text_stats(select_id_and_text(docs, id_col, text_col, stratum))
    )
    # Duplicate texts are not independent observations, so deduplicate rows with identical counts.
    doc_labels = deduplicate_labels(labels, id_col, label_col)
    labelled = checkpoint_dataframe(
        text_stats.where(~F.col("base_failed"))
        .join(doc_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    is_holdout = (
        F.pmod(F.xxhash64(F.lit(limits.seed), *COUNT_COLUMNS), F.lit(100))
        < limits.holdout_percent
    )
    with_level = _fit_strictness_levels(labelled.where(~is_holdout))
    certified_levels = _calibrate_strictness(
        with_level(labelled.where(is_holdout & (F.col("label") == 1))), limits
    )
    scored_docs = with_level(text_stats).join(
        broadcast_if_small(certified_levels), "stratum", "left"
    )
    passes_rules = ~F.col("base_failed") & (
        F.col("rung") <= F.coalesce("certified_rung", F.lit(RATIO_SCALE))
    )
    return scored_docs.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        "stratum",
        "rung",
        "certified_rung",
    )
