import posixpath
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from riskweave.llm.bloom import BlockedBloomFilter
from riskweave.llm.urls import UrlRule, canonical_url, classify_urls
from tests.compare import evaluate
from tests.llm.corpora import to_multiset, physical_plan, table

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    UrlRule("allow", "test", "/"),
    UrlRule("block", "shop.test", "/en/"),
    UrlRule("allow", "www.shop.test", "/en/"),
]


def make_url_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def test_uses_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        "http://A.Shop.TEST/en/1?x#y": (
            "a.shop.test",
            "/en/1",
            "shop.test/en/",
            "block",
        ),
        "http://m.www.shop.test/en/": (
            "m.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            "allow",
        ),
        "http://myshop.test/en/": ("myshop.test", "/en/", "test/", "allow"),
        "http://shop.test/EN/": ("shop.test", "/EN/", "test/", "allow"),
        "http://shop.test?/en/": ("shop.test", "", None, "allow"),
        "https://www.bad.example/a/?utm_source=x": (
            "www.bad.example",
            "/a/",
            None,
            "block",
        ),
        "http://bad.example/a?page=2": ("bad.example", "/a", None, "allow"),
        "x://É.example/r://s\nt": ("É.example", "/r://s\nt", None, "allow"),
        "bad.example/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_url_df(
        spark, ["http://bad.example/a"] * 2 + ["http://myshop.test/en/", "", None]
    )
    result_df = classify_urls(
        table(spark, [(None, url) for url in cases] * 2, PAGE_SCHEMA),
        blocklist_df,
        RULES,
    )
    assert to_multiset(result_df, "host", "path", "rule", "verdict") == to_multiset(
        [*cases.values()] * 2
    )
    plan = physical_plan(result_df)
    assert "ShuffledHashJoin" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_equivalent_urls_have_same_canonical_url(spark):
    equivalent_urls = [
        "http://a.test/p?x=1&y=2",
        "HTTPS://me@WWW.A.test.:443/p/?y=2&utm_medium=m&x=1&#top",
    ]
    other_urls = [
        "http://a.test:8080/P",
        "http://a.test/?referrer=1",
        "http:///p",
        "a.test",
    ]
    assert evaluate(spark, canonical_url, equivalent_urls + other_urls) == [
        *["a.test/p?x=1&y=2"] * 2,
        *("a.test:8080/P", "a.test?referrer=1", None, None),
    ]


def test_preserves_percent_encoding_only_when_decoding_changes_meaning(spark):
    cases = {
        "/%61%7e/%C3%a9?%62=%31&a=+": "/a~/é?a=+&b=1",
        "/a%2fb%3F%2561?x=%26%3d%2b": "/a%2Fb%3F%2561?x=%26%3D%2B",
        "/x/%2E%2e/a+b": "/a+b",
        "/%61%E9?%61=100%": "/%61%E9?%61=100%",
        "/%zz": "/%zz",
    }
    actual = evaluate(
        spark, canonical_url, [f"http://a.test{suffix}" for suffix in cases]
    )
    assert actual == [f"a.test{suffix}" for suffix in cases.values()]


def test_path_normalisation_matches_posix(spark):
    paths = [
        "/".join(segments) for segments in product(["a", ".b", "", ".", ".."], repeat=5)
    ]
    paths.append("a/" * 30_000 + "../" * 29_999)
    actual = evaluate(spark, canonical_url, [f"http://a.test/{path}" for path in paths])
    assert actual == [
        f"a.test{posixpath.normpath(f'/./{path}')}".rstrip("/") for path in paths
    ]


@pytest.mark.parametrize("filter_bytes", [64, 2**20])
def test_verdicts_are_exact_even_when_bloom_filter_is_saturated(spark, filter_bytes):
    urls = [f"http://a.example/{n}" for n in range(3000)] + [
        "http://a.example/" + "x" * 10**6
    ]
    pages_df = table(spark, enumerate(urls), PAGE_SCHEMA)
    result_df = classify_urls(
        pages_df, make_url_df(spark, urls[::3]), filter_bytes=filter_bytes
    )
    expected = [(n, "allow" if n % 3 else "block") for n in range(len(urls))]
    assert to_multiset(result_df, "page_id", "verdict") == to_multiset(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("value"), "id"
    )
    bloom = BlockedBloomFilter(values_df.where("id < 20000").select("value"))
    candidates_df = bloom.probe(values_df, "value", "possible").where("possible")
    assert candidates_df.where("id < 20000").count() == 20_000
    assert 0 < candidates_df.where("id >= 20000").count() < 0.003 * 180_000


def test_empty_tables(spark):
    assert classify_urls(
        table(spark, [], PAGE_SCHEMA), make_url_df(spark, ["http://a.test/"])
    ).isEmpty()
    result_df = classify_urls(
        table(spark, [(1, "http://a.test/")], PAGE_SCHEMA), make_url_df(spark, [])
    )
    assert to_multiset(result_df, "verdict") == to_multiset([("allow",)])
