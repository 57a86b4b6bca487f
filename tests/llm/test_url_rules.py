"""URL rules against a plain search through all rules."""

import random

from blotter.llm.url_rules import apply_url_rules

RULES = [
    ("net/", "block"), ("example.net/en/", "allow"), ("example.net/en/x", "block"), ("example.com/de/", "block"),
    ("org/fr/", "allow"), ("a.org/", "block"), ("a.org/", "allow"), ("b.a.org/f", "allow"), (None, "block"),
]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    path = rest[end:]
    for c in "?#":
        path = path.split(c, 1)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), path


def judged(url):
    host, path = parts(url)
    best = None
    for rule, verdict in RULES:
        if rule is None:
            continue
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            best = max(best or (0, 0, "", ""), (len(rule), len(name), rule, verdict))
    return host, path, *(best[2:] if best else (None, "allow"))


def test_rules_match_a_plain_search(spark):
    rng = random.Random(5)
    hosts = ["net", "example.net", "www.Example.NET", "notexample.net", "example.com", "m.example.com", "org", "a.org",
             "b.a.org", "c.b.a.org", "É.org", "", "example.com:80", "a..org", "net."]
    tails = ["", "/", "/en/", "/en/x?y=/fr/", "/en", "/fr/1#/de/", "/de/", "?/en/", "#top", "/f\n2"]
    urls = [f"http{rng.choice(['', 's'])}://{h}{t}" for h in hosts for t in tails]
    urls += [None, "", "no scheme/en/", "://net/", "http://x.org/://net/", urls[0], urls[0]]
    rows = [(i, u, "net/", "taken") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string, host string").repartition(5)
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in apply_url_rules(pages, rules).collect()}
    assert found == {i: judged(u) for i, u in enumerate(urls)}


def test_repeated_rows_stay_and_empty_tables_work(spark):
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    pages = spark.createDataFrame([(None, "http://a.net/")] * 3, "page_id long, url string")
    assert [tuple(r) for r in apply_url_rules(pages, rules).collect()] == [(None, "a.net", "/", "net/", "block")] * 3
    assert apply_url_rules(pages.limit(0), rules).count() == 0
    assert [r["verdict"] for r in apply_url_rules(pages, rules.limit(0), default="block").collect()] == ["block"] * 3
