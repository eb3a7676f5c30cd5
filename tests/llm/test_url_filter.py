"""Verdicts equal a scan over all rules."""

from __future__ import annotations

import random
import re

from hopscope.llm import url_filter

# Made up for the test.
URLS = [None, "", "no scheme", "://", "http://", "http://net", "http://net/", "HTTP://A.NET/x", "x://net?q=/", "a://b://net/",
        "https://example.net/en/1", "https://blog.Example.net/en/?a#b", "https://example.net/en", "https://example.com/de/",
        "https://example.com/", "https://notexample.com/de/1", "http://fr.org/fr/#x", "http://org/fr/", "http://.org/fr/a",
        "http://net:80/", "http://x.net/\ny", "http://É.net/é"]


def slow(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, listed).collect()}
    assert found == {i: slow(u, rules) for i, u in enumerate(urls)}


def test_sample_rules(spark):
    check(spark, URLS, url_filter.RULES)


def test_many_rules(spark):
    rng = random.Random(6)
    host = lambda: ".".join(rng.choice("abcdef") for _ in range(rng.randint(1, 4)))
    rules = sorted({(host(), rng.choice(["/", "/x", "/x/", ""]), rng.choice(["allow", "block"])) for _ in range(300)})
    check(spark, [f"http://{host()}/{rng.choice(['', 'x', 'x/y', 'y'])}" for _ in range(2000)], rules)


def test_empty(spark):
    check(spark, [], url_filter.RULES)
    check(spark, URLS, [])
