"""URL rules by a plain reading, and templates on made-up hosts."""

from __future__ import annotations

import re

import pytest

from ferrolake.llm.url_filter import filter_urls

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def plain(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES
            if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_hosts_paths_and_rules(spark, data_root, size):
    odd = ["HTTP://A.Example.NET/en/x?y", "a://b://c/d", "x.net/en/", "http://notnet/", "http://net", "http://É.org/fr/#a",
           "http://example.com/de", "http://x.example.com/de/?q#f", "//a.net/", "", None, "http://a.net?b/c"]
    urls = spark.read.parquet(f"{data_root}/{size}/pages.parquet").select("page_id", "url").union(
        spark.createDataFrame(list(enumerate(odd, 10**6)), "page_id bigint, url string"))
    own = {r["page_id"]: r["url"] for r in urls.collect()}
    got = filter_urls(urls, RULES).collect()
    assert len(got) == urls.count()
    for row in got:
        host, path, rule, verdict = plain(own[row["page_id"]])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == (verdict or row["verdict"]) and row["verdict"] in ("allow", "block")


def test_templates_generalise_and_separate(spark):
    urls = [f"http://a.example/news/{i}" for i in range(60)] + [f"http://a.example/blog/{i}" for i in range(40)]
    urls += [f"http://a.example/deals/casino-{i}" for i in range(25)] + ["http://a.example/deals/plain"]
    urls += ["http://a.example/news/casino"] + [f"http://free-bets.example/{i}/{i}" for i in range(9)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {urls[r["page_id"]]: r for r in filter_urls(pages, ()).collect()}
    assert got["http://a.example/news/3"]["verdict"] == got["http://a.example/news/casino"]["verdict"] == "allow"
    assert got["http://a.example/deals/plain"]["template"] == "/deals/*"
    assert got["http://a.example/deals/plain"]["verdict"] == got["http://free-bets.example/3/3"]["verdict"] == "block"
    assert filter_urls(pages.limit(0), RULES).count() == 0


@pytest.mark.parametrize(("good", "bad"), [(100, 30), (30, 100)])
def test_branches_that_differ_deep_in_the_path_are_told_apart(spark, good, bad):
    urls = [f"http://a.example/a/b/c/d/docs/{i}/x" for i in range(good)]
    urls += [f"http://a.example/a/b/c/d/casino/{i}" for i in range(bad)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {(r["template"], r["verdict"]) for r in filter_urls(pages, ()).collect()}
    assert got == {("/a/b/c/d/docs/*/*", "allow"), ("/a/b/c/d/casino/*", "block")}


def test_templates_with_one_page_follow_their_host(spark):
    blocked = ["http://casino.example/", "http://bets.example", "http://one.example/pills/x", "http://mostly.example/"]
    allowed = ["http://b.example/a/b/c/ads", "http://b.example", "http://single.example/x", None, "casino"]
    others = [f"http://casino.example/{i}" for i in range(9)] + [f"http://b.example/{i}" for i in range(40)]
    others += [f"http://mostly.example/spam/{i}" for i in range(20)] + [f"http:///spam/{i}" for i in range(20)]
    urls = blocked + allowed + others
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {urls[r["page_id"]]: r["verdict"] for r in filter_urls(pages, ()).collect()}
    assert {url for url in blocked + allowed if got[url] == "block"} == set(blocked)
