"""URL rules against a plain loop over every rule, with odd URLs and hosts."""

import re

from voltcast.llm.url_filter import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
URLS = [
    None, "", "no scheme.com/en/", "http://", "http://COM/", "http://com", "https://example.com/en/a?x=/fr/", "https://EXAMPLE.com/en/",
    "https://www.example.com/en/a", "https://a.www.example.com/en/a", "https://blog.example.com/en/x#top", "https://badexample.com/en/",
    "http://x.net/es/1", "http://x.net/fr", "http://x.net/fr/?a://b", "http://net/de/", "http://x.org/en/", "a://b://c.com/en/", "http://x.com?y/en/",
    "http://x.com:80/", "http://.com/", "http://x..com/en/", "http://Ärger.com/\n/en/", "http://com./", "ftp://" + "a." * 60 + "net/es/" + "y" * 5000,
]


def expected(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fit)[3], max(fit)[2]) if fit else (host, path, None, default)


def test_verdicts_equal_a_loop_over_the_rules(spark):
    rows = [(i, u, "extra") for i, u in enumerate(URLS)] + [(7, URLS[7], "again")] + [(100 + i, "https://one.example.com/en/%d" % i, "hot") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, key string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted((tuple(r) for r in judge_urls(pages, rules).collect()), key=repr)
    assert got == sorted(((i, *expected(u, RULES)) for i, u, _ in rows), key=repr)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://x.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0), "block").collect()] == [(1, "x.com", "/", None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0
