"""URL filtering with pattern rules that are looked up by their rarest token.

A rule is a regular expression over ``host + path`` with the literal tokens
that every match contains. Each rule is filed under the one of its tokens that
is rarest among all URLs. The tokens of a URL fetch the few rules filed under
them, and only those run their expression, so cost doesn't grow with the
number of rules.

Site rules name a host and the start of a path, and the longest that fits
decides. Content rules decide where no site rule fits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
TOKEN = r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in ``host + path``; every match has all ``tokens`` as whole tokens.

    Of the rules that match, the highest ``rank`` decides, then the smallest name.
    """

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Fits the host and its subdomains where the path starts with ``path``; longer rules win."""
    # A path may go on within its last token, so that one isn't sure to stand whole in the URL.
    whole = re.findall(TOKEN, host) + re.findall(TOKEN + r"(?=[\x00-\x2f\x3a-\x60\x7b-\x7f])", path)
    return Rule(host + path, rf"^(?:[^/]*\.)?{re.escape(host + path)}", tuple(whole), verdict, 1000 + len(host + path))


def word_rule(verdict: str, *words: str) -> Rule:
    """Fits a host that has all ``words``, in this order, as whole tokens."""
    edge = r"(?:^|[^/]*[^a-z0-9/])"
    pattern = "^" + "".join(rf"{edge if i == 0 else '[^/]*[^a-z0-9/]'}{re.escape(w)}(?![a-z0-9])" for i, w in enumerate(words))
    return Rule(" ".join(words), pattern, words, verdict, len(words))


SITE_RULES = (
    site_rule(ALLOW, "com"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)

# Words in host names of sites that carry adult content, gambling, pills, spam or pirated files, or serve ads and tracking.
BLOCKED_HOST_WORDS = (
    "ads", "adserver", "adtracking", "adult", "bet", "bets", "betting", "bingo", "blackjack", "cams", "casino",
    "casinos", "cialis", "crackz", "escort", "escorts", "gambling", "hentai", "jackpot", "keygen", "lottery",
    "malware", "nude", "payday", "pharmacy", "phishing", "pills", "poker", "porn", "porno", "roulette", "sex",
    "slots", "spam", "sportsbet", "torrent", "viagra", "warez", "webcam", "xxx",
)
CONTENT_RULES = tuple(word_rule(BLOCK, w) for w in BLOCKED_HOST_WORDS) + (
    word_rule(BLOCK, "link", "farm"),
    word_rule(BLOCK, "free", "download"),
    word_rule(BLOCK, "get", "rich"),
    # Alone, "tracker" and "tracking" are as often bugs or parcels.
    word_rule(BLOCK, "ad", "server"),
    word_rule(BLOCK, "ad", "tracker"),
    word_rule(BLOCK, "ad", "tracking"),
    word_rule(BLOCK, "click", "tracker"),
    word_rule(BLOCK, "click", "tracking"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for a null or a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^[\s\S]*?://", ""))
    parts = r"^([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(rest, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, parts, 2), F.lit(""))


def read_site_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Site rules from a CSV file with a header and the columns verdict, host and path; an empty path is ``/``."""
    rows = spark.read.csv(path, header=True, schema="verdict string, host string, path string", enforceSchema=False).collect()
    unknown = {r.verdict for r in rows} - {ALLOW, BLOCK}
    if unknown:
        raise ValueError(f"no verdict: {', '.join(map(str, unknown))}")
    return [site_rule(r.verdict, r.host, r.path or "/") for r in rows]


def token_counts(urls: DataFrame, tokens: Iterable[str]) -> dict[str, int]:
    """How many times each of ``tokens`` stands in the ``place`` column; one row per given token at most."""
    found = urls.select(F.explode(F.regexp_extract_all("place", F.lit(f"({TOKEN})"))).alias("token"))
    # As large as the rule list, whatever the number of URLs.
    wanted = F.broadcast(urls.sparkSession.createDataFrame(pd.DataFrame({"token": sorted(tokens)}), "token string"))
    return {r["token"]: r["count"] for r in found.join(wanted, "token").groupBy("token").count().collect()}


def index_rules(rules: Iterable[Rule], counts: dict[str, int]) -> dict[str | None, list[Rule]]:
    """Rules by their rarest token, the best first; those without a token stand under None and always run."""
    index = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (-r.rank, r.name)):
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)].append(rule)
    return dict(index)


@lru_cache(maxsize=1 << 16)
def _compiled(pattern: str) -> re.Pattern:
    """A rule's expression, compiled in a worker when a URL first fetches the rule."""
    return re.compile(pattern)


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Iterable[Rule] = SITE_RULES + CONTENT_RULES) -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every row; ``rule`` is null and the URL allowed if none fits."""
    rules = tuple(rules)
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    tokens = {t for r in rules for t in r.tokens}
    index = index_rules(rules, token_counts(split.select(F.concat("host", "path").alias("place")), tokens) if tokens else {})
    sent = pages.sparkSession.sparkContext.broadcast(index)
    token = re.compile(TOKEN)

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found, index = [], sent.value
        for place in hosts + paths:
            keys = [None, *dict.fromkeys(token.findall(place))]
            hits = [next((r for r in index[k] if _compiled(r.pattern).search(place)), None) for k in keys if k in index]
            best = min((r for r in hits if r), key=lambda r: (-r.rank, r.name), default=None)
            found.append((best.name, best.verdict) if best else (None, ALLOW))
        return pd.DataFrame(found, columns=["rule", "verdict"])

    return split.withColumn("found", decide("host", "path")).select(id_col, "host", "path", "found.rule", "found.verdict")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page under ``root``; ``rule`` names site rules, ``content_rule`` the others."""
    judged = judge_urls(read_table(spark, root, "pages"))
    site = F.col("rule").isin(*(r.name for r in SITE_RULES))
    return judged.select(
        "page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict", F.when(~site, F.col("rule")).alias("content_rule")
    )
