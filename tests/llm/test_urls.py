"""URL filters against the same rules in plain Python."""

import re

from spraymap.llm.urls import Rule, judge_urls

RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]
URLS = [
    None, "", "no scheme.org/", "http://a.ORG", "http://a.ORG/x", "https://www.example.org/es/1", "http://example.org/en/12?x",
    "http://badexample.org/es/1", "http://x.com/fr/#a", "http://x.com/de/?b", "http://x.com/it", "http://x.net/a/?utm_source=q",
    "https://www.x.net/a#top", "https://x.net/a?id=3&ref=z", "https://x.net/a?id=4", "ftp://É.net/Ä", "http://x.net://y.org/",
    "http://x.net/a\nb", "http://?q", "://org/",
] + [f"http://h{i}.net/p" for i in range(300)]
LISTED = ["http://x.net/a/", "http://x.net/a?id=3", "http://example.org/x", None, "", "http://x.net/a"] + [
    f"https://www.h{i}.net/p/" for i in range(0, 300, 3)
]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, best.host + best.path, best.verdict
    in_list = url in URLS[11:14] or bool(re.match(r"http://h\d+\.net", url or "")) and int(host[1:-4]) % 3 == 0
    return host, path, None, "block" if in_list else "allow"


def test_rules_and_list(spark):
    pages = spark.createDataFrame([(i, u, 0, "k") for i, u in enumerate(URLS)], "page_id long, url string, block int, key string")
    listed = spark.createDataFrame([(u, 1) for u in LISTED], "url string, host int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, listed).collect()}
    assert got == {i: expected(u) for i, u in enumerate(URLS)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, RULES, none).count() == 0
    one = spark.createDataFrame([(1, "http://x.net/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(one, [], none).collect()] == ["allow"]
