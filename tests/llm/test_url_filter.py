"""URL verdicts against trying every rule on every address."""

import itertools
import re

from gruppetto.llm.url_filter import filter_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("a.example.org", "/", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("b.com", "", "block"), ("com", "/f", "block"), (None, "/", "block")]


def verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_matches_every_rule_tried(spark):
    hosts = ["example.org", "www.Example.ORG", "a.example.org", "notexample.org", "b.com", "x.b.com", "com", "É.com", "a..org", ""]
    paths = ["", "/", "/es/", "/es", "/en/12", "/fr/a/b", "/de/?q=/es/", "?x", "#/es/", "/f", "/a://b"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "no address", "://", "x" * 3000]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES + RULES[:1], "host string, path string, verdict string")
    rows = filter_urls(df, rules).collect()
    assert len(rows) == len(urls) * 2
    assert all((r.host, r.path, r.rule, r.verdict) == verdict(r.url) for r in rows)
    assert {r.verdict for r in filter_urls(df, rules.limit(0), default="block").collect()} == {"block"}
