"""Counts against a plain recount, and cutoffs against the promise they make."""

from __future__ import annotations

import re
from math import comb

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.quality import CUTOFFS, LADDER, binomial_tail, choose_cutoffs, choose_joint_cutoffs, further, judge_quality, measure

TEXTS = [
    None, "", " \n\t", "one", "a b c d e f g h a b c d e f g h", "x " * 9, "same line\nsame line\n\n \nsame line ", "#a |b| <c> 100% $$",
    "É\xa0é \x1c \x85 z", " ".join(map(str, range(40))), " ".join(map(str, [*range(20), *range(20), 7])), "w " * 50_000,
    "a\r\nb\r\na\r\nb", " ".join(["A!!"] * 3 + list("abcdefghijklmnopqrstuvw")),
]


def recount(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    covered = {j for i, w in enumerate(windows) if w in twice for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


@pytest.mark.parametrize("text", TEXTS)
def test_counts(text):
    assert measure((text or "").encode())[:5] == recount(text)


def test_binomial_tail():
    for k, n, p in [(0, 5, 0.1), (3, 40, 0.05), (7, 7, 0.5)]:
        assert binomial_tail(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))
    assert 0 < binomial_tail(10, 5000, 0.002) < 1


def test_cutoffs_need_proof():
    def counts(good, rejected):
        return {"good": good} | {f"rule_{k}": [rejected] * len(c) for k, c in enumerate(CUTOFFS.values())}

    table = pd.DataFrame([{"stratum": "few", **counts(100, 0)}, {"stratum": "many", **counts(9000, 0)}, {"stratum": "bad", **counts(9000, 90)}])
    chosen = choose_cutoffs(table)
    assert set(chosen["stratum"]) == {"many"}
    assert dict(zip(chosen["rule"], chosen["cutoff"])) == {r: c[-1] for r, c in CUTOFFS.items()}


def test_joint_cutoffs_stop_at_the_first_step_without_proof():
    free = [0] * len(LADDER)
    rows = [("few", 200, free), ("enough", 300, free), ("late", 300, [0] * 9 + [30] * (len(LADDER) - 9)), ("bad", 9000, [400] * len(LADDER))]
    chosen = choose_joint_cutoffs(pd.DataFrame(rows, columns=["stratum", "good", "joint"]))
    got = {s: dict(zip(c["rule"], c["cutoff"])) for s, c in chosen.groupby("stratum")}
    assert got == {"enough": {r: c[-1] for r, c in CUTOFFS.items()}, "late": {r: CUTOFFS[r][k] for r, k in LADDER[:9]}}


def test_each_stratum_uses_the_way_that_gets_further():
    def cutoffs(*rows):
        return pd.DataFrame([(s, "upper_share", c) for s, c in rows], columns=["stratum", "rule", "cutoff"])

    got = further(cutoffs(("a", 0.9), ("b", 0.1), ("c", 0.5)), cutoffs(("a", 0.3), ("b", 0.7), ("d", 0.2)))
    assert dict(zip(got["stratum"], got["cutoff"])) == {"a": 0.3, "b": 0.1, "c": 0.5, "d": 0.2}


def test_small_strata_have_rules_too(spark):
    clean, loud = " ".join(f"word{i}" for i in range(30)), " ".join(f"WORD{i}!!" for i in range(30))
    docs = spark.createDataFrame([(i, clean if i % 4 else loud, "abcd"[i // 4 % 4]) for i in range(1_600)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(bool(i % 4))) for i in range(1_600)], "doc_id long, quality int")
    assert all(r.kept == bool(r.doc_id % 4) for r in judge_quality(docs, labels, F.col("lang")).collect())


def test_verdicts(spark):
    clean, loud = " ".join(f"word{i}" for i in range(30)), " ".join(f"WORD{i}!!" for i in range(30))
    rows = [(i, clean if i % 4 else loud, None, "x") for i in range(24_000)] + [(-1 - i, t, "xx", "y") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    labels = spark.createDataFrame([(i, int(bool(i % 4)), 0) for i in range(24_000)] + [(1, 1, 0), (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    got = judge_quality(docs, labels, F.col("lang")).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id >= 0:
            assert r.kept == bool(r.doc_id % 4) and not r.base_failed
        else:
            n, *_, repeated = recount(TEXTS[-1 - r.doc_id])
            assert r.base_failed == (n < 20 or 100 * repeated > 30 * n) and r.kept != r.base_failed
    assert judge_quality(docs.limit(0), labels.limit(0), F.col("lang")).count() == 0
