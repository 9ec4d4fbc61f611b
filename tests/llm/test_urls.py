"""Verdicts against trying every rule on every URL."""

from __future__ import annotations

import re

import pytest

from tallyhouse.llm.urls import CONTENT_RULES, SITE_RULES, Rule, judge_urls, read_site_rules, site_rule, word_rule
from tallyhouse.sources.tables import read_table

RULES = SITE_RULES + CONTENT_RULES
SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def plain(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def slow(url, rules=RULES):
    host, path = plain(url)
    for rule in sorted(rules, key=lambda r: (-r.rank, r.name)):
        if re.search(rule.pattern, host + path):
            return host, path, rule.name, rule.verdict
    return host, path, None, "allow"


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://a.com/x", "com/", "allow"), ("http://a.com", None, "allow"), ("http://com/", "com/", "allow"),
    ("HTTPS://WWW.Example.COM/en/1?x=/fr/", "www.example.com/en/", "allow"), ("http://m.example.com/en/1", "example.com/en/", "block"),
    ("http://example.com/EN/1", "com/", "allow"), ("http://example.com/en", "com/", "allow"), ("http://notexample.com/en/", "com/", "allow"),
    ("http://x.net/fr/9#top", "net/fr/", "block"), ("http://x.net/fr", None, "allow"), ("http://xnet/fr/", None, "allow"),
    ("http://casino-win.example.org/en/1", "casino", "block"), ("http://occasino.org/", None, "allow"),
    ("http://link-farm.org/", "link farm", "block"), ("http://farm-link.org/", None, "allow"), ("http://a.org/casino", None, "allow"),
    ("http://ads-track.example.org/en/1", "ads", "block"), ("http://free-bets.org/", "bets", "block"), ("http://cheap-pills.org/", "pills", "block"),
    ("http://click-tracking.org/", "click tracking", "block"), ("http://bug-tracker.org/", None, "allow"), ("http://alphabet.org/", None, "allow"),
    (None, None, "allow"), ("", None, "allow"), ("example.com/en/", None, "allow"), ("http://", None, "allow"), ("a://b://c.com/", None, "allow"),
    ("http://é.com\n/x y", None, "allow"),
])
def test_rules(spark, url, rule, verdict):
    assert slow(url)[2:] == (rule, verdict)


def test_index_finds_what_all_rules_find(spark, sf001):
    odd = [None, "", "http://a.com", "http://é.com\n/x", "http://x.net/fr/9", "a://b://c.com/", "http://sex.cams.porn.org/", "http://com/", "x" * 100_000]
    urls = [r.url for r in read_table(spark, sf001, "pages").collect()] + odd + odd
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, host string")
    extra = (Rule("digits", r"\d{3}$", (), "block", 5), site_rule("block", "example.org", "/de"), word_rule("block", "blog", "example"))
    for rules in (RULES, RULES + extra):
        got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules=rules).collect()}
        assert got == {i: slow(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0)).count() == 0


def test_many_rules_from_a_file(spark, tmp_path):
    lines = [f"block,site{i}.org,/a{i % 7}/" for i in range(30_000)] + ["allow,mobile.site5.org,", 'block,"x,y.org",/']
    (tmp_path / "rules.csv").write_text("\n".join(["verdict,host,path", *lines]))
    rules = read_site_rules(spark, str(tmp_path / "rules.csv"))
    assert len(rules) == len(lines)
    urls = ["http://site5.org/a5/1", "http://www.site5.org/a5/", "http://mobile.site5.org/a5/", "http://site5.org/a6/", "http://site29999.org/a4/", "http://x,y.org/", "http://site.org/"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=rules)
    assert [r.rule for r in got.orderBy("page_id").collect()] == ["site5.org/a5/", "site5.org/a5/", "mobile.site5.org/", None, "site29999.org/a4/", "x,y.org/", None]
    (tmp_path / "rules.csv").write_text("verdict,host,path\nmaybe,a.org,/")
    with pytest.raises(ValueError, match="maybe"):
        read_site_rules(spark, str(tmp_path / "rules.csv"))


def test_site_rules_are_the_agreed_ones():
    assert {r.name: r.verdict for r in SITE_RULES} == SITES
