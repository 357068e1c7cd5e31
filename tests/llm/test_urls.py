"""All URLs and lists here are made up for the tests."""

from __future__ import annotations

import re

from siltline.llm.bloom import BloomKeySet
from siltline.llm.urls import (
    UrlRule,
    filter_allowed_pages,
    canonical_url,
    classify_urls,
)
from siltline.sources.records import from_records
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_rows, get_executed_plan

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("block", "com", "/de/"),
]


def test_canonical_url_normalizes_url_variants(make):
    cases = {
        "HTTP://user:pw@WWW.Example.NET.:80/a/./b/../c//?utm_source=x&z=1&a=2#top": "example.net/a/c?a=2&z=1",
        "https://example.net": "example.net/",
        "https://example.net:8080/../%7euser/%2f%c3%a9%zz%?": "example.net:8080/~user/%2F%C3%A9%zz%",
        "https://wwwexample.net/A#b?c": "wwwexample.net/A",
        "example.net/a": None,
        "file:///a": None,
        None: None,
    }
    assert (
        dict(
            to_sorted_rows(
                make("url string", *zip(cases)).select("url", canonical_url("url"))
            )
        )
        == cases
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(either_spark):
    long_path = "/" + "x/" * 20_000
    cases = {
        None: ("", "", None, "allow", False),
        "": ("", "", None, "allow", False),
        "bad.example.net/page": ("", "", None, "allow", False),
        "https://Bad.Example.net/page/?gclid=1": (
            "bad.example.net",
            "/page/",
            None,
            "block",
            True,
        ),
        "https://bad.example.net/page2": (
            "bad.example.net",
            "/page2",
            None,
            "allow",
            False,
        ),
        "http://a.example.org/listed": (
            "a.example.org",
            "/listed",
            "org/",
            "allow",
            True,
        ),
        "http://example.org/en/17?to=http://x.com/": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
            False,
        ),
        "http://myexample.org/en/17": (
            "myexample.org",
            "/en/17",
            "org/",
            "allow",
            False,
        ),
        "http://example.org#/": ("example.org", "", None, "allow", False),
        "http://ÉX.COM/de/\n": ("Éx.com", "/de/\n", "com/de/", "block", False),
        "http://telecom/de/": ("telecom", "/de/", None, "allow", False),
        f"://x.com{long_path}": ("x.com", long_path, None, "allow", False),
    }
    urls = [*cases, *["https://Bad.Example.net/page/?gclid=1"] * 50]
    pages_df = with_conflicting_columns(
        from_records(either_spark, enumerate(urls), "page_id int, url string")
    )
    blocklist_urls = [
        None,
        "",
        *["http://www.bad.example.net/page"] * 2,
        "https://a.example.org/listed",
    ]
    blocklist_df = from_records(either_spark, zip(blocklist_urls), "url string")

    classified_df = classify_urls(
        pages_df.withColumn("Host", pages_df["page_id"]), blocklist_df, RULES
    )
    assert classified_df.columns == [
        *pages_df.columns,
        "host",
        "path",
        "rule",
        "verdict",
        "listed",
    ]
    assert to_sorted_rows(
        classified_df.select("page_id", *classified_df.columns[-5:])
    ) == [(page_id, *cases[url]) for page_id, url in enumerate(urls)]
    assert not re.search(
        "Python|Arrow|SortMergeJoin|NestedLoop", get_executed_plan(classified_df)
    )


def test_filter_preserves_allowed_pages_and_handles_empty_inputs(make):
    pages_df = with_conflicting_columns(
        make("url string, verdict int", ("http://a/", 1), ("http://b/", 2))
    )
    assert_same_rows(
        filter_allowed_pages(pages_df, make("url string", ("https://a",))),
        pages_df.filter("verdict = 2"),
    )
    assert_same_rows(filter_allowed_pages(pages_df, make("url string")), pages_df)
    assert classify_urls(make("url string"), pages_df).isEmpty()


def test_bloom_filter_has_few_false_positives_and_join_removes_them(spark):
    keys_df, probes_df = (
        spark.range(count).selectExpr("string(id) AS key") for count in (5_000, 105_000)
    )
    assert 5_000 < BloomKeySet(keys_df).possible_hits(probes_df).count() < 5_500
    saturated_filter = BloomKeySet(keys_df, most_blocks=16)
    assert saturated_filter.possible_hits(probes_df).count() > 50_000
    marked_df = saturated_filter.mark(probes_df).selectExpr(
        "listed", "bigint(key) < 5000 AS expected"
    )
    assert to_sorted_rows(marked_df.groupBy("listed", "expected").count()) == [
        (False, False, 100_000),
        (True, True, 5_000),
    ]
