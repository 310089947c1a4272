"""Url parts and rules against plain Python, templates on small hosts."""

import random
import re

from marketlens.llm import url_filter


def slow_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path


def slow_rule(host, path):
    fits = [r for r in url_filter.RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_rules_and_parts(spark):
    rng = random.Random(1)
    bits = ["http://", "https://", "", "://", "www.", "Example.ORG", "shop.example.com", "badexample.org", "org", "É.com", "/", "/es/", "/en/1", "/de/", "/fr/", "?q=", "#x", "a b", "\n"]
    urls = ["".join(rng.choices(bits, k=rng.randrange(1, 7))) for _ in range(800)] + [None, "", "x://org/a://b/c"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.filter_urls(pages).collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert (row.host, row.path) == slow_parts(row.url), row
        rule = slow_rule(row.host, row.path)
        assert row.rule == (rule and rule.host + rule.path)
        assert row.verdict == rule.verdict if rule else row.verdict in ("allow", "block")


def test_templates_generalise_ids_and_block_by_purity(spark):
    rules = (url_filter.Rule("block", "bad.net", "/"), url_filter.Rule("allow", "good.net", "/"))
    urls = [f"http://bad.net/ads/{i}" for i in range(30)] + [f"http://good.net/news/{i}" for i in range(30)]
    urls += [f"http://new.net/ads/{i}" for i in range(5)] + [f"http://new.net/news/{i}" for i in range(5)] + ["http://one.net/news/7"]
    found = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls + urls[-1:]], "url string"), rules).collect()
    assert {(r.template, r.verdict) for r in found if r.host in ("new.net", "one.net")} == {("/ads/*", "block"), ("/news/*", "allow")}
    assert len(found) == len(urls) + 1


def test_empty_table(spark):
    assert url_filter.filter_urls(spark.createDataFrame([], "url string")).collect() == []
