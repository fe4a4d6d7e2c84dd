"""Tests for URL rules, canonicalization and the Bloom filter, using synthetic URLs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted_rows
from wardstar.llm.url_filter import (
    Rule,
    canonical_url,
    classify_urls,
    with_possible_hits,
)

RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "org", "/a"),
    Rule("block", "org", "/a"),
]


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).select(
        "id", F.format_string("http://h.test/%d", "id").alias("url")
    )


def test_longest_matching_rule_applies_with_blocklist_fallback(spark):
    expected = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://org/about": ("org", "/about", "org/a", "block"),
        "https://WWW.spam.test/buy/?utm_source=a": (
            "www.spam.test",
            "/buy/",
            None,
            "block",
        ),
        "http://spam.test/buy?page=2": ("spam.test", "/buy", None, "allow"),
        "://É.test/a\nb?to=http://net/": ("É.test", "/a\nb", None, "allow"),
        "http://h.test/"
        + "p" * 100_000: ("h.test", "/" + "p" * 100_000, None, "allow"),
        "spam.test/buy": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_urls_df(
        spark, [None, "", "http://a.example.net/en/1?x", *["http://spam.test/buy"] * 2]
    )
    conflicting_cols = dict.fromkeys(
        ["canonical", "block", "salt", "verdict"], F.lit("own")
    )
    rows = classify_urls(
        make_urls_df(spark, [*expected] * 2).withColumns(conflicting_cols),
        blocklist_df,
        RULES,
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert [row.canonical for row in rows] == ["own"] * 2 * len(expected)


def test_equivalent_urls_have_same_canonical_form(spark):
    url_variants = [
        "http://shop.test/a/b?x=1&y=2",
        "HTTPS://me@WWW.Shop.Test.:443//a//b/?y=2&utm_medium=mail&&x=1&gclid#top",
    ]
    canonical_df = make_urls_df(spark, url_variants).select(canonical_url(F.col("url")))
    assert collect_sorted_rows(canonical_df) == [("shop.test/a/b?x=1&y=2",)] * 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = make_numbered_urls_df(spark, 60_000).withColumnRenamed("url", "canonical")
    hits_df = with_possible_hits(urls_df, urls_df.filter("id < 10000"), 16).filter(
        "possible_hit"
    )
    assert hits_df.filter("id < 10000").count() == 10_000
    assert hits_df.count() < 10_200


@pytest.mark.parametrize("bits", [1, 16], ids=["overfull filter", "ordinary filter"])
def test_exact_join_removes_false_positives(as_if_large, bits):
    pages_df = make_numbered_urls_df(as_if_large, 6_000)
    blocklist_df = make_numbered_urls_df(as_if_large, 0, 9_000, 3)
    classified_df = classify_urls(pages_df, blocklist_df, bits_per_url=bits)
    assert collect_sorted_rows(classified_df, "id", "listed") == [
        (n, n % 3 == 0) for n in range(6_000)
    ]
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)
    assert not re.search("Python|Arrow|Cartesian", get_physical_plan(classified_df))


def test_empty_tables(spark):
    empty_df = make_urls_df(spark, [])
    single_url_df = make_urls_df(spark, ["http://h.test/"])
    assert classify_urls(empty_df, single_url_df, RULES).collect() == []
    assert collect_sorted_rows(classify_urls(single_url_df, empty_df), "verdict") == [
        ("allow",)
    ]
