"""URL rules against a plain version, and the trees on URLs they haven't seen. All URLs are made up for the test."""

import random

from usagelens.llm.urls import Rule, judge_urls

RULES = [
    Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"), Rule("net", "/fr/", "block"), Rule("biz", "/", "block"),
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:]
    path = path[: min((path.find(c) for c in "?#" if c in path), default=len(path))]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.name), default=None)


def test_rules_and_learned_verdicts(spark):
    draw = random.Random(3)
    odd = [None, "", "no scheme", "http://", "https://EXAMPLE.com", "http://xcom/", "http://a.com?x=/b", "ftp://É.net/es/#://x", "http://a.net//es/", "x\n://a.com/\ny?z"]
    hosts = ["a.com", "example.com", "WWW.example.com", "b.example.com", "c.net", "d.org"]
    urls = [f"https://{draw.choice(hosts)}/{draw.choice(['en', 'fr', 'es'])}/{draw.randrange(9999)}{draw.choice(['', '?q=1&r=2', '#a', '.html'])}" for _ in range(600)]
    spam = lambda end: f"http://win-{draw.randrange(10**9)}-now.{end}/{draw.randrange(10**9)}?a={draw.randrange(99)}&b=1&c=2"
    urls += [spam("biz") for _ in range(300)] + [spam("org") for _ in range(50)]
    rows = list(enumerate(odd + urls + urls[:5]))
    df = spark.createDataFrame([(i, u, "x", 0.5) for i, u in rows], "page_id long, url string, host string, label double")
    got = {r.page_id: r for r in judge_urls(df, RULES).collect()}
    assert len(got) == len(rows)
    for i, url in rows:
        host, path, rule = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule and rule.name)
        assert got[i].verdict == rule.verdict if rule else got[i].verdict in ("allow", "block")
    unseen = [got[i].verdict for i, url in rows if url and "-now.org/" in url]
    assert unseen.count("block") > 0.9 * len(unseen)


def test_without_labels(spark):
    df = spark.createDataFrame([(1, "http://d.org/"), (2, "http://a.com/")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in judge_urls(df, RULES).collect()} == {1: "allow", 2: "allow"}
    assert judge_urls(df.limit(0), RULES).count() == 0
