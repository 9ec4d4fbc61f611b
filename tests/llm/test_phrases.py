"""Phrase scores against counting and comparing everything in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.phrases import collocations, scored


def brute_force(rows, least, kept):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        found = []
        for p, a in frequent.items():
            inside = (q for q, b in frequent.items() if b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if next(inside, None) is None:
                score, k = min((1000 * a * own[()] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:kept], 1):
            out.append((lang, rank, p.decode(), -a, left, right, own[()], -score))
    return sorted(out)


@pytest.mark.parametrize("least, kept", [(3, 10_000), (8, 25)])
def test_phrases_equal_those_of_a_full_count(spark, monkeypatch, least, kept):
    rng = random.Random(4)
    words = ["a", "b", "the", "THE", "hot dog", "new york city", "über alles", "a\x01", "b\x1f", "漢字", "x y z w v u", "one-off"]
    gaps = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "!?"]

    def text():
        return "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice([0, 3, 40])))

    rows = [(rng.choice(["en", "en", "en", "de", "", None, "und"]), text()) for _ in range(400)] + [("en", None), ("fr", "a b"), ("en", "a " * 500)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "'x' AS phrase", "'y' AS words", "2 AS part")
    # Small chunks and separate ranges, so that counts meet and phrases stand at the edges of tasks.
    monkeypatch.setattr("tallyhouse.llm.phrases.CHUNK_BYTES", 3000)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        got = sorted(map(tuple, collocations(docs, least, kept).collect()))
    finally:
        spark.conf.set(setting, "true")
    assert got == brute_force(rows, least, kept)
    assert collocations(docs.limit(0), least, kept).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    big = 9_000_000_000_000_007
    counts = [([], 7 * big), (["a"], big), (["b"], 3 * big), (["a", "b"], big - 1)]
    row = scored(spark.createDataFrame([("en", w, n) for w, n in counts], "lang string, words array<string>, n long")).first()
    assert (row.l, row.r, row.score) == (big, 3 * big, 1000 * (big - 1) * 7 * big // (big * 3 * big))
