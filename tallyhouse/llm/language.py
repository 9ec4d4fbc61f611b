"""Language identification with one Bloom filter for all languages.

Every language has a set of n-grams that are typical of it. The filter is
bit-sliced: each of its slots holds one bit per language, so the slots that an
n-gram hashes to, and-ed together, give all languages that contain it. A text
gets a count per language, corrected for the filter's known rate of false
hits, and the highest one decides.

The filter is learned from a bounded sample of labelled texts; prediction
reads nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhouse.sources.tables import read_table

UNKNOWN = "und"
NGRAM = 4

# About this many labelled texts of each language are learned from, chosen by a hash of their id.
SAMPLE_TEXTS = 3000

# N-grams kept per language, the most frequent first.
FILTER_NGRAMS = 20_000

# A language contains an n-gram if it uses it at least this often, relative to the language that uses it most.
RELATIVE_USE = 0.3

SLOT_BITS = 18
PROBES = 3

# Texts are read in pieces of this many characters, which bounds memory; n-grams across a cut aren't counted.
PIECE = 1 << 20

# Below this share of known n-grams a text is in none of the languages.
MIN_SCORE = 0.25
SHORT = 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of a text's letters; whatever stands between words is one space."""
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(f" {text[at : at + PIECE].lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letters()[codes]
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[0] = True
        codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
        if not letter.any():
            continue
        hashes = np.zeros(max(0, len(codes) - NGRAM + 1), np.uint64)
        for k in range(NGRAM):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(hashes)]
        hashes ^= hashes >> np.uint64(29)
        yield hashes * np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class LanguageFilter:
    """Slots with one bit per language, and each language's rate of false hits."""

    languages: list[str]
    slots: np.ndarray  # (2 ** SLOT_BITS, words of 64 languages)
    false_hits: np.ndarray

    @staticmethod
    def _probes(hashes: np.ndarray) -> list[np.ndarray]:
        return [(hashes >> np.uint64(64 - SLOT_BITS * (k + 1))) & np.uint64((1 << SLOT_BITS) - 1) for k in range(PROBES)]

    @classmethod
    def of(cls, sets: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(sets)
        slots = np.zeros((1 << SLOT_BITS, len(languages) // 64 + 1), np.uint64)
        filled = []
        for k, name in enumerate(languages):
            bit = np.uint64(1 << k % 64)
            for probe in cls._probes(sets[name]):
                slots[probe, k // 64] |= bit
            filled.append(np.count_nonzero(slots[:, k // 64] & bit) / len(slots))
        return cls(languages, slots, np.array(filled) ** PROBES)

    def judge(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and the share of n-grams it knows; ``und`` for a text without letters."""
        hits, total = np.zeros(len(self.languages)), 0
        for hashes in ngrams(text or ""):
            first, *rest = self._probes(hashes)
            masks = self.slots[first]
            for probe in rest:
                masks &= self.slots[probe]
            total += len(hashes)
            for k in range(len(self.languages)):
                hits[k] += np.count_nonzero(masks[:, k // 64] & np.uint64(1 << k % 64))
        if not any(c.isalpha() for c in text or "") or not self.languages:
            return UNKNOWN, 0.0
        true = (hits - total * self.false_hits) / (1 - self.false_hits) / max(total, 1)
        best = int(np.argmax(true))
        return self.languages[best], float(np.clip(true[best], 0, 1))


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, filter_ngrams: int = FILTER_NGRAMS) -> LanguageFilter:
    """A filter from rows of ``(doc_id, text, lang)``; rows without a text or language are left out.

    N-grams are counted in the tasks that read the texts and summed by
    language; at most ``filter_ngrams`` of each language reach the driver.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.of({})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_texts / n))))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0**-53)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [h for text in texts for h in ngrams(text)]
                if found:
                    gram, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram.view(np.int64), "n": n})

    by_lang, by_gram = Window.partitionBy("lang"), Window.partitionBy("gram")
    # Both windows run over n-grams of the bounded sample.
    typical = (
        labelled.where(draw < share[F.col("lang")])
        .select("lang", "text")
        .mapInPandas(counts, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("use", F.col("n") / F.sum("n").over(by_lang))
        .withColumn("most", F.max("use").over(by_gram))
        .where(F.col("use") >= RELATIVE_USE * F.col("most"))
        .withColumn("place", F.row_number().over(by_lang.orderBy(F.desc("n"), "gram")))
        .where(F.col("place") <= filter_ngrams)
        .select("lang", "gram")
        .toPandas()
    )
    return LanguageFilter.of({lang: rows.to_numpy(np.int64).view(np.uint64) for lang, rows in typical.groupby("lang")["gram"]})


def language(model: LanguageFilter, text: Column) -> Column:
    """``struct(lang, score)`` of a text."""

    @F.pandas_udf("lang string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.judge(t) for t in texts], columns=["lang", "score"])

    return judge(text)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id, that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document under ``root``, learned from those not held out."""
    docs = read_table(spark, root, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    judged = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(model, F.col("text")).alias("l"))
    return judged.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without texts that have no letter or are in none of the labelled languages.

    A text of fewer than ``SHORT`` characters is too short to be told apart and
    stays if it has a letter. Without any labelled text there is nothing to
    judge by, and all documents stay.
    """
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs
    judged = language(model, F.col("text"))
    return docs.where((judged["lang"] != UNKNOWN) & ((judged["score"] >= min_score) | (F.length("text") < SHORT)))
