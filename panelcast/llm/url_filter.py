"""URL filtering based on static rules and a tree of path templates learned per host.

Numbers and long identifiers in a path are first replaced with ``*``. A top-down pass then masks segments with low
support in their branch. A bottom-up pass merges branches that differ in one segment, unless their labels differ
significantly. A template is blocked when its smoothed bad-label rate is high.

Each step is an aggregation and a join over the distinct path shapes, so even large hosts are distributed across tasks.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import deduplicate_labels, text_or_empty
from panelcast.runtime import broadcast_if_small, checkpoint_dataframe

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
DYNAMIC_SEGMENT_PATTERN = "[0-9a-fA-F-]{16,}|[0-9]+"
COUNT_COLUMNS = ["n_urls", "n_labelled", "n_bad"]


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and scoring URL templates.

    A segment stays literal if at least ``min_support`` URLs share the path prefix ending in it. Segments beyond
    ``max_depth`` collapse into one wildcard. A branch is not merged if its bad-label rate is at least ``min_z``
    standard errors from that of its siblings. The rate is smoothed towards the host's rate with ``prior_labels``
    pseudo-counts, and the host's rate is smoothed towards the global rate in the same way. A template is blocked if
    its smoothed rate is at least ``min_purity``.
    """

    min_support: int = 5
    max_depth: int = 6
    min_z: float = 2.58
    prior_labels: float = 4.0
    min_purity: float = 0.7


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str] | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    label_col: str = "quality",
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its ``bad_share`` for each row.

    ``rules`` maps a host and path prefix, such as ``example.net/en/``, to ``allow`` or ``block``. A rule matches URLs
    with that path prefix on the host or any subdomain. The longest match takes precedence, and ties go to the rule
    that sorts last. If no rule matches, the template determines the verdict. ``labels`` marks a subset of ids as good
    (1) or bad (0). To classify URLs that were never fetched, pass them in unlabelled.

    A URL that is null or lacks ``://`` has an empty host and path. There is no URL length limit. Null labels are
    ignored, and an id with multiple labels takes the minimum. If there are no labels, no template is blocked. Rows
    with null or duplicate ids are each counted and classified. Empty input returns an empty DataFrame.
    """
    rules = dict(rules or {})
    if not all(
        "/" in rule and verdict in ("allow", "block") for rule, verdict in rules.items()
    ):
        raise ValueError(
            "A rule is a host and a path that starts with a slash, and its verdict is allow or block."
        )
    host, path = (
        F.regexp_extract(text_or_empty(url_col), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    urls = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        host.alias("host"),
        path.alias("path"),
    )
    urls = urls.withColumn("shape", _url_shape(settings.max_depth))
    page_labels = checkpoint_dataframe(
        deduplicate_labels(labels, id_col, label_col).withColumnRenamed(
            "doc_id", "page_id"
        )
    )
    shapes = (
        urls.join(page_labels, "page_id", "left")
        .groupBy("shape")
        .agg(
            F.count("*").alias("n_urls"),
            F.count("label").alias("n_labelled"),
            F.count_if(F.col("label") == 0).alias("n_bad"),
        )
    )
    templates = broadcast_if_small(learn_templates(shapes, settings))
    scored_urls = urls.join(templates, "shape").withColumn(
        "rule", _longest_matching_rule(rules)
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == "block"]
    is_template_blocked = F.col("bad_share") >= settings.min_purity
    is_blocked = F.when(F.col("rule").isNull(), is_template_blocked).otherwise(
        F.col("rule").isin(block_rules)
    )
    verdict = F.when(is_blocked, "block").otherwise("allow").alias("verdict")
    return scored_urls.select(
        "page_id", "host", "path", "rule", verdict, "template", "bad_share"
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, _, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(f"/{path}")
        return F.when(is_match, rule)

    rules_by_priority = sorted(rules, key=lambda rule: (len(rule), rule), reverse=True)
    return F.coalesce(*map(match_rule, rules_by_priority), F.lit(None).cast("string"))


def _url_shape(max_depth: int) -> Column:
    """Concatenate host and path, replacing numbers, long ids and segments beyond ``max_depth`` with wildcards."""
    prefix = F.substring_index("path", "/", max_depth + 1)
    suffix = F.when(prefix != F.col("path"), "/**").otherwise("")
    return F.concat(
        "host", F.regexp_replace(prefix, DYNAMIC_SEGMENT_PATTERN, "*"), suffix
    )


def _mask_segment(depth: int) -> Column:
    """Replace the ``template`` segment at ``depth``, if there is one, with a wildcard."""
    return F.regexp_replace("template", rf"\A((?:[^/]*/){{{depth}}})[^/]*", "$1*")


def _sum_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))


def _mask_rare_segments(shapes: DataFrame, depth: int, min_support: int) -> DataFrame:
    """Replace segments at ``depth`` with a wildcard if their branch has fewer than ``min_support`` URLs."""
    branch = F.substring_index("template", "/", depth + 1)
    support = checkpoint_dataframe(
        shapes.groupBy(branch.alias("branch")).agg(F.sum("n_urls").alias("support"))
    )
    template = F.when(F.col("support") >= min_support, F.col("template")).otherwise(
        _mask_segment(depth)
    )
    joined = shapes.withColumn("branch", branch).join(support, "branch")
    return checkpoint_dataframe(
        joined.select("shape", template.alias("template"), *COUNT_COLUMNS)
    )


def _merge_templates(shapes: DataFrame, depth: int, min_z: float) -> DataFrame:
    """Merge templates that differ only at ``depth``, except those whose two-proportion z-test is significant."""
    templates = _sum_counts(shapes, "template").withColumn(
        "family", _mask_segment(depth)
    )
    families = checkpoint_dataframe(
        _sum_counts(templates, "family").toDF(
            "family", "family_urls", "family_labelled", "family_bad"
        )
    )
    n = F.col("n_labelled")
    pooled_rate = F.try_divide("family_bad", "family_labelled")
    variance = (
        n * pooled_rate * (1 - pooled_rate) * (1 - F.try_divide(n, "family_labelled"))
    )
    is_significant = (variance > 0) & (
        F.abs(F.col("n_bad") - n * pooled_rate) >= min_z * F.sqrt(variance)
    )
    has_siblings = F.col("n_urls") < F.col("family_urls")
    mergeable = templates.join(families, "family").where(
        has_siblings & ~is_significant.eqNullSafe(True)
    )
    joined = shapes.join(mergeable.select("template", "family"), "template", "left")
    return checkpoint_dataframe(
        joined.select(
            "shape", F.coalesce("family", "template").alias("template"), *COUNT_COLUMNS
        )
    )


def learn_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Learn the ``template`` and its smoothed ``bad_share`` for each ``shape`` from the shapes' ``COUNT_COLUMNS``."""
    shapes = checkpoint_dataframe(shapes.withColumn("template", F.col("shape")))
    max_observed_depth, global_rate = shapes.agg(
        F.max(F.regexp_count("shape", F.lit("/"))),
        F.try_divide(F.sum("n_bad"), F.sum("n_labelled")),
    ).first()
    depths = range(1, min(max_observed_depth or 0, settings.max_depth) + 1)
    for depth in depths:
        shapes = _mask_rare_segments(shapes, depth, settings.min_support)
    for depth in reversed(depths):
        shapes = _merge_templates(shapes, depth, settings.min_z)

    def smooth_rate(n_bad: Column, n_labelled: Column, prior: Column) -> Column:
        return (n_bad + settings.prior_labels * prior) / (
            n_labelled + settings.prior_labels
        )

    templates = _sum_counts(shapes, "template").withColumn(
        "host", F.substring_index("template", "/", 1)
    )
    hosts = checkpoint_dataframe(
        _sum_counts(templates, "host").toDF(
            "host", "host_urls", "host_labelled", "host_bad"
        )
    )
    # Exclude a template's own labels from its prior to avoid double counting.
    n_bad = F.col("n_bad")
    n_labelled = F.col("n_labelled")
    host_prior = smooth_rate(
        F.col("host_bad") - n_bad,
        F.col("host_labelled") - n_labelled,
        F.lit(global_rate or 0.0),
    )
    bad_share = smooth_rate(n_bad, n_labelled, host_prior).alias("bad_share")
    scored_templates = templates.join(hosts, "host").select("template", bad_share)
    return checkpoint_dataframe(
        shapes.join(scored_templates, "template").select(
            "shape", "template", "bad_share"
        )
    )
