"""Url verdicts against trying every rule on every url."""

import random

import pytest

from building_analytics.llm import jobs, url_rules

UPPER = {c: c + 32 for c in range(65, 91)}
URLS = [
    None, "", "no scheme", "http://", "https://www.Example.ORG/es/1", "http://example.org/en/17?x=://y", "http://example.org", "ftp://a.b.com/fr/",
    "http://org/", "http://org.com/de/1#/fr/", "http://xorg/", "http://com?q=/fr/", "x://y://example.org/es/", "http://a..com/fr/é", "http://com./de/",
    "http://user@example.org:80/es/", "http://" + "a." * 300 + "com/de/" + "b" * 5000,
]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = rest[: min(rest.find(c) % (len(rest) + 1) for c in "/?#")]
    path = rest[len(host) :]
    return host.translate(UPPER), path[: min(path.find(c) % (len(path) + 1) for c in "?#")]


def judge(url, rules):
    host, path = parts(url)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("rules", [jobs.URL_RULES, []])
def test_verdicts_match_trying_all_rules(spark, rules):
    pages = spark.createDataFrame([(i // 2, u, "z", "z") for i, u in enumerate([*URLS, *URLS])], "page_id bigint, url string, key string, row string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, table).collect()
    key = lambda r: (r[0], r[1], r[2], str(r[3]), r[4])
    assert sorted(map(tuple, got), key=key) == sorted(((i // 2, *judge(u, rules)) for i, u in enumerate([*URLS, *URLS])), key=key)


def test_many_nested_rules(spark):
    rng = random.Random(3)
    name = lambda n: ".".join(rng.choice("abc") for _ in range(rng.randint(1, n)))
    path = lambda n: "/" + "".join(rng.choice("xy/") for _ in range(rng.randint(0, n)))
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((name(3), path(4)) for _ in range(300))}.values())
    urls = [f"http://{name(5)}{path(8)}" for _ in range(1500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {i: judge(u, rules) for i, u in enumerate(urls)}


def test_empty_table(spark):
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id bigint, url string"), rules).count() == 0
