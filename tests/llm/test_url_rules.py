"""Verdicts for urls against a plain search over rules and aliases."""

import random

from sylvan.llm.url_filters import judge_pages, judge_urls

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"), ("block", "a.b.example.org", "/")]


def _plain_verdicts(urls: list, links: list) -> dict:
    def parts(url):
        host, _, path = (url or "").partition("://")[2].partition("/")
        return host.lower(), "/" + path if _ else ""

    def rule(url):
        host, path = parts(url)
        fits = [(len(h + p), a == "allow", h + p) for a, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits, default=None)

    near = {u: {u} for u in [*urls, *[u for link in links for u in link]]}
    for a, b in links:
        near[a] = near[b] = near[a] | near[b]
        for u in near[a]:
            near[u] = near[a]
    out = {}
    for url in urls:
        own = rule(url)
        named = [r for r in map(rule, near[url]) if r]
        allowed = own[1] if own else not named or any(r[1] for r in named)
        out[url] = (*parts(url), own and own[2], "allow" if allowed else "block")
    return out


def test_pages_match_a_plain_search(spark):
    # Made-up urls over a few hosts and paths, linked at random.
    rng = random.Random(6)
    hosts = ["example.net", "www.Example.net", "example.com", "xexample.com", "de.example.com", "example.org", "x.a.b.example.org", "net", "other.io", "..net"]
    urls = sorted({f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/x', '/en/', '/en/x', '/de/y/z', '/fr/', '/fr'])}" for _ in range(120)})
    links = [tuple(rng.sample(urls, 2)) for _ in range(len(urls) // 4)]
    pages = list(enumerate([*urls, None, urls[0], "no address"]))
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(RULES, "action string, host string, path string"),
                        spark.createDataFrame(links, "from_url string, to_url string"))
    expected = _plain_verdicts([u for _, u in pages], links)
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {i: expected[u] for i, u in pages}
    assert {v[3] for v in expected.values()} == {"allow", "block"}


def test_hosts_of_many_labels_and_no_rules(spark):
    urls = spark.createDataFrame([("http://" + "a." * 50_000 + "net/",), ("http://a.io/",)], "url string")
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    links = spark.createDataFrame([], "from_url string, to_url string")
    assert sorted((len(r.url), r.rule, r.verdict) for r in judge_urls(urls, rules, links).collect()) == [(12, None, "allow"), (100_011, "net/", "block")]
    assert [r.verdict for r in judge_urls(urls, rules.limit(0), links).collect()] == ["allow", "allow"]
