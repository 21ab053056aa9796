"""Test URL allow/block classification. All URLs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from orelens.llm.bloom import BlockedBloomFilter
from orelens.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import table

RULES = [
    UrlRule(BLOCK, "test", "/"),
    UrlRule(ALLOW, "good.test", "/en/"),
    UrlRule(ALLOW, "tie.example", "/"),
    UrlRule(BLOCK, "tie.example", "/"),
]


def create_pages_df(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id long, url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        "https://A.Good.TEST/en/X?q#f": (
            "a.good.test",
            "/en/X",
            "good.test/en/",
            ALLOW,
        ),
        "https://notgood.test/en/": ("notgood.test", "/en/", "test/", BLOCK),
        "https://good.test/EN/": ("good.test", "/EN/", "test/", BLOCK),
        "https://good.test?x=/en/": ("good.test", "", None, ALLOW),
        "http://test:80/": ("test:80", "/", None, ALLOW),
        "http://tie.example/": ("tie.example", "/", "tie.example/", BLOCK),
        "http://É.example/a\nb://c": ("É.example", "/a\nb://c", None, ALLOW),
        "http://www.spam.example/1/#top": ("www.spam.example", "/1/", None, BLOCK),
        "http://spam.example"
        + "/1" * 99_999: ("spam.example", "/1" * 99_999, None, ALLOW),
        "good.test/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = create_pages_df(
        spark, ["https://spam.example/1", "https://a.good.test/en/X?q", "", None] * 2
    )
    pages_df = create_pages_df(spark, cases).selectExpr(
        "*", "1 AS host", "2 AS listed", "3 AS block"
    )
    classified_df = classify_urls(pages_df.union(pages_df), blocklist_df, RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(classified_df, [*cases.values()] * 2)


def test_equivalent_urls_share_a_canonical_url(spark):
    equivalent_urls = [
        "http://shop.example/a?x=1&y=2",
        "HTTPS://me@WWW.Shop.example:443//a/?y=2&x=1#top",
    ]
    equivalent_urls.append("http://shop.example./a/index.html?utm_source=z&x=1&&y=2")
    distinct_urls = [
        "http://shop.example/A?x=1&y=2",
        "http://shop.example:81/a",
        "http://s/a?refs",
    ]
    result = (
        create_pages_df(spark, equivalent_urls + distinct_urls)
        .select(canonical_url(F.col("url")))
        .collect()
    )
    assert [f"http://{url}" for (url,) in result] == equivalent_urls[
        :1
    ] * 3 + distinct_urls


@pytest.mark.parametrize("huge", [False, True], ids=["broadcast list", "shuffled list"])
def test_exact_join_removes_bloom_filter_false_positives(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    path_ids = [*range(3_000), *[0] * 1_500]
    pages_df = create_pages_df(
        spark, [f"http://site.example/{path_id}" for path_id in path_ids]
    )
    classified_df = classify_urls(
        pages_df, pages_df.where("page_id % 3 = 0"), bits_per_url=1
    )
    verdicts = [row.verdict for row in sorted(classified_df.collect())]
    assert verdicts == [ALLOW if path_id % 3 else BLOCK for path_id in path_ids]
    assert not re.search("Python|Arrow|Pandas", get_query_plan(classified_df))
    assert "HashJoin" in get_query_plan(classified_df)


def test_bloom_filter_error_rates_and_size_limit(spark):
    keys_df = spark.range(20_000)
    marked_df = BlockedBloomFilter(keys_df).mark(
        spark.range(120_000), F.col("id"), "passes"
    )
    pass_rates = dict(
        marked_df.groupBy(F.col("id") < 20_000)
        .agg(F.avg(F.expr("int(passes)")))
        .collect()
    )
    assert pass_rates[True] == 1
    assert pass_rates[False] < 0.003
    assert BlockedBloomFilter(keys_df, max_bytes=640).block_count == 10


def test_empty_tables(spark):
    pages_df = create_pages_df(spark, ["http://a.example/"])
    empty_df = create_pages_df(spark, [])
    assert classify_urls(empty_df, pages_df, RULES).isEmpty()
    assert classify_urls(pages_df, empty_df).first().verdict == ALLOW
