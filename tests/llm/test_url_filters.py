"""URL parsing, rules and judgements on made-up addresses."""

import random

import pytest
from pyspark.sql import functions as F

from changeflow.llm import url_filters
from changeflow.llm.url_filters import Rule

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "shop.example.org", "")]


def test_hosts_paths_and_longest_rules(spark):
    urls = {
        "https://Www.Example.ORG/es/1?a=b://c/d#e": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/de/": ("example.org", "/de/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.shop.example.org?q": ("a.shop.example.org", "", "shop.example.org", "block"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://ÄB.com/\n/x#y": ("Äb.com", "/\n/x", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    model = url_filters.fit_url_filter(spark.createDataFrame([], "url string, blocked boolean"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.filter_urls(pages, RULES, model).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filters.filter_urls(pages.limit(0), [], model).count() == 0


def made_up_urls(seed, count):
    """Blocked addresses have many digits and parameters, or lie under the `win` folder of .biz hosts."""
    pick = random.Random(seed)
    for i in range(count):
        host = "".join(pick.choice("abcdeghilmnorstu") for _ in range(9))
        kind = pick.randrange(4)
        if kind == 0:
            yield f"https://{host}.net/p/{pick.randrange(10**12)}?a={pick.randrange(10**9)}&b=1&c=2", True
        elif kind == 1:
            yield f"https://{host}.biz/win/{host[:4]}", True
        else:
            yield f"https://{host}.{pick.choice(['net', 'biz'])}/{pick.choice(['news', 'about'])}/{host[:5]}", False


def test_unseen_urls_are_judged_by_their_features(spark):
    schema = "url string, blocked boolean"
    labelled = spark.createDataFrame([*made_up_urls(1, 600), (None, True), ("https://x.net/", None)], schema)
    model = url_filters.fit_url_filter(labelled)
    unseen = spark.createDataFrame([*made_up_urls(2, 400)], schema).withColumn("share", F.lit(1))
    judged = url_filters.filter_urls(unseen, [], model, keep=("blocked", "share"))
    assert judged.filter((F.col("verdict") == "block") == F.col("blocked")).count() >= 390
    long_url = spark.createDataFrame([(1, "https://a.net/" + "x1/" * 50_000)], "page_id long, url string")
    assert url_filters.filter_urls(long_url, [], model).first().block_score == pytest.approx(0.5, abs=0.5)
