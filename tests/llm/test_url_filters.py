"""All URLs here are made up for the tests."""

import re

from reelhouse.llm import url_filters
from reelhouse.llm.url_filters import SITE_RULES, UNWANTED_HOSTS, host_pattern, judge_urls

URLS = [
    None, "", "no scheme", "http://", "http://com", "http://COM/", "http://a.com/x", "https://example.com/en/1",
    "https://example.com/en", "https://example.com?q=/en/", "http://www.example.com/en/?a", "http://m.example.com/en/#t",
    "http://www.Example.com/EN/x", "http://badexample.com/en/", "http://x.net/es/", "http://x.net/est/", "http://net/fr/a",
    "http://dotcom/x", "a://b://com/", "http://spam-farm.example.org/en/", "http://spam-farm.example.com/de/",
    "http://www.casino-win.org/", "http://nospam-farm.org/", "http://é.com/é\n/", "http://a.net/fr/é?x", "http://x.org/com/net/es/",
] * 2


def reference(url):
    scheme, found, rest = (url or "").partition("://")
    host = re.match("[^/?#]*", rest)[0] if found else ""
    path = re.match("[^?#]*", rest[len(host):])[0] if found else ""
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in (*SITE_RULES, *UNWANTED_HOSTS) if re.search(r.regex, host + path)]
    best = max(fits, key=lambda r: (r.rank, r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def site_reference(host, path):
    """The longest site rule by comparing strings."""
    rules = [("com", "/"), ("example.com", "/en/"), ("www.example.com", "/en/"), ("net", "/es/"), ("net", "/fr/")]
    fits = [h + p for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, key=len, default=None)


def test_urls_match_a_plain_version(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r[0]: r for r in judge_urls(pages, (*SITE_RULES, *UNWANTED_HOSTS)).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, name, verdict = reference(url)
        assert (got[i].host, got[i].path, got[i].name, got[i].verdict) == (host, path, name, verdict), url
        assert site_reference(host, path) == (got[i].name if got[i].kind == "site" else None), url


def test_rules_without_tokens_run_on_every_url(spark):
    pages = spark.createDataFrame([(1, "http://abc.org/"), (2, "http://xabc.org/")], "page_id long, url string")
    got = judge_urls(pages, [host_pattern("ab", "block")]).select("page_id", "verdict").collect()
    assert sorted(map(tuple, got)) == [(1, "block"), (2, None)]


def test_index_takes_the_rarest_token(spark):
    tokens = spark.createDataFrame([("u1", "example"), ("u2", "example"), ("u1", "com"), ("u1", "en"), ("u3", "com"), ("u4", "com")], "target string, token string")
    rules = url_filters._table(spark, SITE_RULES[1:2])
    assert url_filters.index_rules(rules, tokens).first().token == "en"


SITES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("WWW.example.com", "/en/", "allow"), ("a-b.net", None, "block"),
         ("net", "/x(1)+[y]/z", "block"), ("é.com", "", "block")]


def test_rules_from_a_table_equal_single_ones(spark):
    odd = [(None, "/x", "block"), ("", "/x", "block")]
    got = url_filters.site_rules(spark.createDataFrame(SITES + odd, "host string, path string, verdict string")).collect()
    rules = [url_filters.site_rule(host.lower(), path or "", verdict) for host, path, verdict in SITES]
    for row, rule in zip(got, rules, strict=True):
        assert (row.name, row.kind, row.verdict, tuple(row.tokens), row["rank"]) == (
            rule.name, rule.kind, rule.verdict, rule.tokens, rule.rank)
        for url in (rule.name, f"m.{rule.name}/1", f"x{rule.name}", f"{rule.name}z"):
            assert bool(re.search(row.regex, url)) == bool(re.search(rule.regex, url)), (row.regex, url)


def test_many_thousands_of_rules(spark):
    table = spark.range(30_000).selectExpr(
        "concat('s', id, '.example.com') AS host", "concat('/p', id % 7, '/') AS path", "if(id % 2 = 0, 'block', 'allow') AS verdict"
    )
    pages = spark.range(3000).selectExpr("id AS page_id", "concat('http://m.s', id * 11, '.example.com/p', id % 7, '/x') AS url")
    got = {r.page_id: (r.name, r.verdict) for r in judge_urls(pages, url_filters.site_rules(table)).collect()}
    assert len(got) == 3000
    for i, found in got.items():
        site = i * 11
        fits = site < 30_000 and site % 7 == i % 7
        wanted = (f"s{site}.example.com/p{site % 7}/", "allow" if site % 2 else "block") if fits else (None, None)
        assert found == wanted


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), SITE_RULES).collect() == []
