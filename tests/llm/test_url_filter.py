from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from shelfcast.llm.queries import URL_RULES
from shelfcast.llm.url_filter import TreeSettings, classify_urls
from tests.llm.corpora import collect_in_order, with_conflicting_columns


def pages(spark, urls, bad_flags=None):
    bad_flags = pa.array(bad_flags or [None] * len(urls), pa.bool_())
    row_ids = pa.array(range(len(urls)), pa.int64())
    return spark.createDataFrame(
        pa.table({"n": row_ids, "url": pa.array(urls, pa.string()), "bad": bad_flags})
    )


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    long_path = "/a1" * 50_000
    cases = [
        (
            "https://WWW.Example.ORG/es/Page?x=/y#z",
            "www.example.org",
            "/es/Page",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://org/", "org", "/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://É.com/DE/\n://b.org/", "É.com", "/DE/\n://b.org/", None, "allow"),
        ("://telecom/de/", "telecom", "/de/", None, "allow"),
        (f"http://b.com/de{long_path}", "b.com", f"/de{long_path}", "com/de/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [case[0] for case in cases]), "host", "verdict", "template"
    )
    rows = collect_in_order(
        classify_urls(pages_df, URL_RULES, settings=TreeSettings(max_depth=1))
    )
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in rows
    ] == cases


def test_templates_generalize_merge_and_block_per_host(spark):
    slugs = [first + second for first in "abcde" for second in "klmnop"]
    labeled_urls = {
        f"http://shop.test/{segment}/{slug}": True
        for segment in ("tag", "search")
        for slug in slugs
    }
    labeled_urls |= {
        f"http://shop.test/{segment}/{n}": False
        for segment in ("news", "help")
        for n in range(30)
    }
    labeled_urls |= {
        f"http://mixed.test/{segment}/{n}": n % 2 == 0
        for segment in ("left", "right")
        for n in range(10)
    }
    labeled_urls |= {"http://lone.test/tag/x": True}
    expected = {
        "http://shop.test/tag/unseen": ("/tag/*", "block"),
        "http://shop.test/news/987": ("/news/{n}", "allow"),
        "http://shop.test/about": ("/*", "allow"),
        "http://shop.test/": ("/", "allow"),
        "http://mixed.test/left/55": ("/*/{n}", "allow"),
        "http://lone.test/tag/y": ("/*/*", "allow"),
        "http://other.test/tag/ak": ("/*/*", "allow"),
    }
    pages_df = pages(
        spark,
        [*labeled_urls, *expected],
        [*labeled_urls.values(), *[None] * len(expected)],
    )
    classified_df = classify_urls(pages_df, bad=F.col("bad")).filter(F.isnull("bad"))
    assert {
        row.url: (row.template, row.verdict) for row in classified_df.collect()
    } == expected


def test_tree_uses_rule_verdicts_as_training_labels(spark):
    urls = [
        *(f"http://spam.com/de/{n}" for n in range(20)),
        "http://spam.com/it/1",
        "http://fine.com/it/1",
    ]
    classified_df = classify_urls(pages(spark, urls), URL_RULES).filter(
        F.isnull("rule")
    )
    assert dict(classified_df.select("host", "verdict").collect()) == {
        "spam.com": "block",
        "fine.com": "allow",
    }


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), URL_RULES).count() == 0
