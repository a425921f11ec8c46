"""Pattern rules against every rule run on every URL."""

from __future__ import annotations

import re

from marketlens.llm import urlrules


def translated(rule: str) -> str:
    """A rule as a regular expression, written out character by character."""
    start = r"[^:/?#]*://([^/?#]*[.-])?" if rule.startswith("||") else "" if rule.startswith("|") else ".*"
    body = rule.lstrip("|")
    end = "" if body.endswith("|") else ".*"
    parts = {"*": ".*", "^": r"([^a-z0-9_.%-]|\Z)"}
    return start + "".join(parts.get(c, re.escape(c)) for c in body.rstrip("|").lower()) + end


def test_patterns_match_brute_force(spark, scratch):
    own = ["@@||news.example^", "/print/*", "*shop", "swf|", "a*b^c", "||Example.com/x"]
    with open(f"{scratch}/list.txt", "w", encoding="utf-8") as file:
        file.write("\n".join(["! a comment", "", *own]))
    hosts = ["free-bets.example.com", "www.spam-farm.net", "cheap-pills.org", "adult-x.net", "m.ads-track.com", "theatre.org", "alphabets.com", "news.example", "my.example.com", "badnews.example"]
    urls = [f"http://{host}/{path}" for host in hosts for path in ("", "x", "en/12?page=2&ref=x", "cart", "casino-guide", "a1b/c", "print/1", "shop", "f.swf", "Login/", "search?q=1")]
    rules = urlrules.read_filter_list(spark, f"{scratch}/list.txt")
    assert {r["rule"]: r["verdict"] for r in rules.collect()} == {rule.removeprefix("@@"): "allow" if rule.startswith("@@") else "block" for rule in own}
    rules = rules.unionByName(spark.createDataFrame(urlrules.PATTERN_RULES, urlrules.RULE_SCHEMA))
    every = [tuple(r) for r in rules.collect()]
    found = urlrules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules.limit(0), rules)
    for row in found.collect():
        hits = [(len(rule), rule, verdict) for rule, verdict in every if re.fullmatch(translated(rule), row["url"].lower(), re.S)]
        assert (row["pattern"], row["verdict"]) == (max(hits)[1:] if hits else (None, "allow")), row["url"]
    verdicts = {r["url"]: r["verdict"] for r in found.collect()}
    assert [verdicts[f"http://{host}/en/12?page=2&ref=x"] for host in hosts] == ["block"] * 5 + ["allow"] * 5


def test_no_pages_and_no_rules(spark):
    none = spark.createDataFrame([], urlrules.RULE_SCHEMA)
    assert urlrules.judge_urls(spark.createDataFrame([], "url string"), none, none).isEmpty()
    row = urlrules.judge_urls(spark.createDataFrame([("http://a.b/c",)], "url string"), none, none).first()
    assert (row["host"], row["path"], row["verdict"]) == ("a.b", "/c", "allow")
