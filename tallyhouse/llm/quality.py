"""Quality rules whose cutoffs provably reject few good texts.

Every text is measured once. A rule rejects a text whose measure exceeds a
cutoff. Labelled texts choose the cutoffs of each stratum: the strictest at
which an exact binomial test still shows that at most a given share of good
texts is rejected by all rules together. There are two ways to show it:

- Together: one ladder tightens one rule a step, and each step is tested with
  all cutoffs so far at the full share. About 250 good texts are enough for
  four strata, but a rule that good texts often break ends the ladder for all.
- Apart: each rule has its own ladder and an equal part of the share. This
  takes many more good texts, but no rule holds up another.

A ladder is tested in a fixed order that ends at the first failure, which
needs no correction of its own. The allowed error is divided among both ways
and all strata, so each stratum may use the way that gets further. A stratum
with too few labelled good texts to prove anything gets no cutoff.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import SPACES, encoded
from tallyhouse.session import checkpointed
from tallyhouse.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

# At most this share of good texts may be rejected, all rules together, with this chance of a wrong promise.
MAX_FALSE_REJECTION = 0.02
MAX_ERROR = 0.05

# Measures per word or character, each with the cutoffs that are tried, the loosest first.
CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01),
    "upper_share": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
    "exclamation_share": (0.9, 0.5, 0.3, 0.1, 0.05, 0.02),
    "duplicate_line_share": (0.8, 0.6, 0.4, 0.3, 0.2, 0.1),
    "repeated_word_share": (0.25, 0.2, 0.15, 0.1, 0.05),
}

# Steps of all rules together, as rule and place of its cutoff: first the loosest cutoff of each, and
# repetition tightened last, as good prose repeats itself more often than it shouts or is full of symbols.
REPETITION = ("duplicate_line_share", "repeated_word_share")
LADDER = sorted(((rule, k) for rule, cutoffs in CUTOFFS.items() for k in range(len(cutoffs))), key=lambda s: (s[1] > 0 and s[0] in REPETITION, s[1]))

_MULTIPLIERS = np.random.default_rng(8).integers(1, 1 << 63, WINDOW_WORDS, np.uint64) | np.uint64(1)
_UPPER = bytes(range(65, 91))


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW_WORDS`` words that the text has twice or more."""
    if len(words) <= WINDOW_WORDS:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.uint64, len(words))
    n = len(ids) - WINDOW_WORDS + 1
    if len(number) == len(words):
        return 0
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW_WORDS):
        windows += (ids[k : k + n] + np.uint64(1)) * _MULTIPLIERS[k]
    _, at, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[at] > 1)
    cover = np.zeros(len(ids) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + WINDOW_WORDS, -1)
    return int(np.count_nonzero(np.cumsum(cover[:-1])))


def measure(text: bytes) -> tuple:
    """Counts and shares of one UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()
    body = text.translate(None, SPACES)
    chars = len(body.decode("utf-8", "surrogatepass"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    repeats, duplicates = repeated_words(words), len(lines) - len(set(lines))
    upper = len(body) - len(body.translate(None, _UPPER))
    n = max(len(words), 1)
    shares = (symbols / max(chars, 1), upper / max(chars, 1), body.count(b"!!") / n, duplicates / max(len(lines), 1), repeats / n)
    return (len(words), chars, symbols, duplicates, repeats, *shares)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in CUTOFFS)])


def measures(text: Column) -> Column:
    """All counts and shares of a text as one struct; a null text has none."""

    @F.pandas_udf(MEASURES)
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in encoded(texts)], columns=[*COUNTS, *CUTOFFS])

    return judge(text)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """Chance of at most ``k`` hits in ``n`` draws of probability ``p``."""
    if k >= n:
        return 1.0
    i = np.arange(k + 1)
    logs = np.concatenate(([0.0], np.cumsum(np.log(n - i[:-1]) - np.log(i[:-1] + 1)))) + i * math.log(p) + (n - i) * math.log1p(-p)
    return float(min(1.0, np.exp(logs).sum()))


def choose_cutoffs(counts: pd.DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, max_error: float = MAX_ERROR) -> pd.DataFrame:
    """``(stratum, rule, cutoff)`` from ``(stratum, good, rule_0, rule_1, ...)``.

    Each ``rule_i`` lists how many good texts every cutoff rejects. Cutoffs are
    tried from the loosest on until the first that fails its test.
    """
    tests = max(1, len(counts)) * len(CUTOFFS)
    share = max_false_rejection / len(CUTOFFS)
    chosen: list[tuple] = []
    for row in counts.itertuples(index=False):
        for k, (rule, cutoffs) in enumerate(CUTOFFS.items()):
            passed = None
            for cutoff, rejected in zip(cutoffs, row[2 + k]):
                if binomial_tail(int(rejected), int(row.good), share) > max_error / tests:
                    break
                passed = cutoff
            if passed is not None:
                chosen.append((row.stratum, rule, passed))
    return pd.DataFrame(chosen, columns=["stratum", "rule", "cutoff"])


def choose_joint_cutoffs(counts: pd.DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, max_error: float = MAX_ERROR) -> pd.DataFrame:
    """``(stratum, rule, cutoff)`` from ``(stratum, good, joint)``.

    ``joint`` lists how many good texts are rejected by all cutoffs up to each step of ``LADDER``.
    """
    chosen: list[tuple] = []
    for row in counts.itertuples(index=False):
        passed = {}
        for (rule, k), rejected in zip(LADDER, row.joint):
            if binomial_tail(int(rejected), int(row.good), max_false_rejection) > max_error / len(counts):
                break
            passed[rule] = CUTOFFS[rule][k]
        chosen += [(row.stratum, rule, cutoff) for rule, cutoff in passed.items()]
    return pd.DataFrame(chosen, columns=["stratum", "rule", "cutoff"])


def further(together: pd.DataFrame, apart: pd.DataFrame) -> pd.DataFrame:
    """Of two choices of cutoffs, for each stratum the one with more steps behind it."""
    rows = [(way, *row) for way, chosen in enumerate((together, apart)) for row in chosen.itertuples(index=False, name=None)]
    steps: Counter = Counter()
    for way, stratum, rule, cutoff in rows:
        steps[stratum, way] += CUTOFFS[rule].index(cutoff) + 1
    best = [row for way, *row in rows if way == int(steps[row[0], 1] > steps[row[0], 0])]
    return pd.DataFrame(best, columns=["stratum", "rule", "cutoff"])


def calibrate(measured: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """Cutoffs from ``measured`` (doc_id, stratum, measures) and ``labels`` (doc_id, quality).

    All labelled texts that pass the base rules count, repeated labels once.
    What reaches the driver is one row per stratum.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    rejected = [
        F.array(*(F.count_if(F.col(rule) > c) for c in cutoffs)).alias(f"rule_{k}") for k, (rule, cutoffs) in enumerate(CUTOFFS.items())
    ]
    step = F.coalesce(*(F.when(F.col(rule) > CUTOFFS[rule][k], F.lit(i)) for i, (rule, k) in enumerate(LADDER)), F.lit(len(LADDER)))
    joint = F.array(*(F.count_if(F.col("step") <= i) for i in range(len(LADDER)))).alias("joint")
    texts = measured.where(~base_failed()).join(good, "doc_id", "left_semi").withColumn("step", step)
    counts = texts.groupBy("stratum").agg(F.count("*").alias("good"), *rejected, joint).toPandas()
    return further(choose_joint_cutoffs(counts, max_error=MAX_ERROR / 2), choose_cutoffs(counts, max_error=MAX_ERROR / 2))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: Column) -> DataFrame:
    """Per document its counts, ``base_failed``, ``kept`` and ``rejected_by``, the rules that it breaks.

    ``stratum`` is a string with few values; null is one of them.
    """
    measured = checkpointed(
        docs.select("doc_id", F.coalesce(stratum, F.lit("")).alias("stratum"), measures(F.col("text")).alias("m")).select("doc_id", "stratum", "m.*")
    )
    cutoffs = calibrate(measured, labels)
    broken = [
        F.when((F.col("stratum") == row.stratum) & (F.col(row.rule) > float(row.cutoff)), F.lit(row.rule))
        for row in cutoffs.itertuples(index=False)
    ]
    rejected = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return (
        measured.withColumn("base_failed", base_failed())
        .withColumn("rejected_by", rejected)
        .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document under ``root``, with cutoffs per language."""
    return judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), F.col("lang"))
