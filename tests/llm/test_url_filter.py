"""Tests for URL rules and path templates. All sites and URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from panelcast.llm.queries import URL_RULES, label_pages, url_verdicts
from panelcast.llm.url_filter import TemplateSettings, filter_urls
from tests.llm.corpora import prose, table, with_conflicting_columns

PAGES = "page_id long, url string"
LABELS = "page_id long, quality int"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en" + "/x" * 50_000
    cases = [
        (
            "https://A.Example.NET/en/1?u=http://b.org/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/#/en/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("://net/", "net", "/", "net/", "block"),
        ("http://example.net:80/de/", "example.net:80", "/de/", None, "allow"),
        ("ftp://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = with_conflicting_columns(
        table(spark, [(page_id, case[0]) for page_id, case in rows], PAGES),
        "host path shape label template",
    )
    result_df = filter_urls(
        pages_df,
        table(spark, [(1, None)], LABELS),
        URL_RULES,
        settings=TemplateSettings(max_depth=2),
    )
    assert Counter(row[:5] for row in result_df.collect()) == Counter(
        (page_id, *case[1:]) for page_id, case in rows
    )


def test_templates_generalise_merge_and_reject_by_purity(spark):
    rng = random.Random(0)
    sections = [
        ("shop.test/en/item/{number}.html", 0.1, 100, "shop.test/*/*/*.html", "allow"),
        ("shop.test/de/item/{number}.html", 0.1, 100, "shop.test/*/*/*.html", "allow"),
        ("shop.test/en/help/{number}.html", 0.1, 100, "shop.test/*/*/*.html", "allow"),
        ("shop.test/de/help/{number}.html", 0.1, 100, "shop.test/*/*/*.html", "allow"),
        ("blog.test/tag/{slug}", 1.0, 60, "blog.test/tag/*", "block"),
        ("blog.test/post/{slug}", 0.0, 60, "blog.test/post/*", "allow"),
        ("forum.test/{slug}/print", 1.0, 40, "forum.test/*/print", "block"),
        ("forum.test/{slug}/view", 0.0, 40, "forum.test/*/view", "allow"),
        ("tiny.test/{slug}", 1.0, 2, "tiny.test/*", "allow"),
    ]
    urls, labels, expected = [], [], []
    for pattern, bad_fraction, n_pages, *outcome in sections:
        for i in range(n_pages):
            if i < n_pages / 2:
                labels.append((len(urls), int(i >= bad_fraction * n_pages / 2)))
            urls.append(
                "https://"
                + pattern.format(number=i, slug="".join(rng.choices("ghijklmnop", k=9)))
            )
            expected.append(tuple(outcome))
    result_df = filter_urls(
        table(spark, enumerate(urls), PAGES), table(spark, labels, LABELS)
    )
    assert [
        (row.template, row.verdict) for row in sorted(result_df.collect())
    ] == expected


def test_label_pages_uses_visible_text_and_host(spark):
    text = prose(random.Random(0), 100, 10**5)
    bodies = [
        f"<p>{text}</p>",
        f"<script>{text}</script><!-- {text} --><p>short</p>",
        text.replace(" ", " $$ "),
        None,
    ]
    rows = [(page_id, None, body) for page_id, body in enumerate(bodies)]
    rows += [(4, "https://Poker-24.test/", text), (5, "https://roads.test/poker", text)]
    labels_df = label_pages(table(spark, rows, "page_id long, url string, html string"))
    assert dict(labels_df.collect()) == {0: 1, 1: 0, 2: 0, 4: 0, 5: 1}


def test_url_verdicts_covers_every_page(spark, small_dir):
    urls = {
        page["page_id"]: page["url"]
        for page in pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    }
    rows = url_verdicts(spark, small_dir).collect()
    expected = {page_id: re.split("://|[?#]", url)[1] for page_id, url in urls.items()}
    assert {row.page_id: row.host + row.path for row in rows} == expected
    assert all(row.verdict == URL_RULES[row.rule] for row in rows if row.rule)


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            table(spark, [], PAGES), table(spark, [], LABELS), URL_RULES
        ).collect()
        == []
    )
