"""Training passages that contain items of a benchmark.

The items form an inverted index with BM25 weights. Every passage of every
document is a query on it. Items lie in blocks, and for each term and block
the index knows the highest weight; as in block-max WAND, a block is only
scored if the sum of these maxima over the passage's terms reaches the
threshold. All items above the threshold are retrieved, and each is verified:
the passage must hold the word shingles of both its question and its answer.
One changed word breaks five shingles, which is most of a short part. Where the
passage holds the shingles of the item as a whole, a part may therefore also be
found by its words in order.

Weights are divided by the item's own score, so 1 means that every term of the
item is in the passage, and one threshold serves long and short items.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import LOWER
from tallyhouse.sources.tables import read_table

K1, B = 1.2, 0.75
MIN_SCORE = 0.5
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8

# Items that share their most common word are neighbours and share blocks of at least 4; an index has at most this many blocks.
MAX_BLOCKS = 64

# Items in one index, about 50 MB; a larger benchmark takes several, each checked against all documents.
INDEX_ITEMS = 20_000

# Words of a text that are looked at together, which bounds memory on very long texts.
WORDS_AT_ONCE = 1 << 17

_WORDS = bytes(LOWER[b] if 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_NO_LETTERS = re.compile(r"[^\x00-\x7f\w]+")

# Characters of scripts written without spaces: Thai, Lao, Myanmar, Khmer, Tai, Javanese, Balinese, kana, Bopomofo, Yi and Han.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3040-\u312f\u31a0-\u31bf\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\ua4cf\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U00016fe0-\U00016fff\U0001aff0-\U0001b16f\U00020000-\U0003ffff]"
)


def _marks_only(run: re.Match) -> str:
    """Accents and vowel signs stay in their word, invisible joiners vanish, all else separates words."""
    kinds = ((c, unicodedata.category(c)) for c in run[0])
    return "".join(c if kind[0] == "M" else "" if kind == "Cf" and c != "\u200b" else " " for c, kind in kinds)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of letters and digits; in scripts written without spaces each character is one."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", _NO_LETTERS.sub(_marks_only, text))
    return text.encode("utf-8", "surrogatepass").translate(_WORDS).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text up to its last sentence, and that sentence.

    A single word is neither: as the last sentence it takes the one before it
    along, and where no question of two words is left, the text is both.
    """
    sentences = [s for s in re.split(r"(?<=[.?!])\s+|(?<=[。？！])", text) if words_of(s)]
    last = 2 if sentences and len(words_of(sentences[-1])) == 1 else 1
    question, answer = " ".join(sentences[:-last]), " ".join(sentences[-last:])
    return (question, answer) if len(words_of(question)) > 1 else (text, text)


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    width = min(SHINGLE_WORDS, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def overlap(part: list[bytes], passage: list[bytes], known: set[tuple[bytes, ...]]) -> float:
    """Share of a part's shingles in the passage, whose own shingles are ``known``."""
    own = shingles(part)
    if len(part) < SHINGLE_WORDS:
        known = {tuple(passage[i : i + len(part)]) for i in range(len(passage) - len(part) + 1)}
    return len(own & known) / len(own)


def word_edits(part: list[bytes], passage: list[bytes]) -> int:
    """Fewest words to add, drop or replace until ``part`` is a stretch of the passage.

    This is Myers' bit-parallel search: one integer holds a column of the table.
    """
    at: dict[bytes, int] = {}
    for i, word in enumerate(part):
        at[word] = at.get(word, 0) | 1 << i
    full, last = (1 << len(part)) - 1, 1 << len(part) - 1
    more, less, edits = full, 0, len(part)
    fewest = edits
    for word in passage:
        same = at.get(word, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | (~(across | more) & full), more & across
        edits += bool(up & last) - bool(down & last)
        fewest = min(fewest, edits)
        up, down, same = up << 1 & full, down << 1 & full, same | less
        more, less = down | (~(same | up) & full), up & same
    return fewest


def overlaps(question: list[bytes], answer: list[bytes], passage: list[bytes], known: set[tuple[bytes, ...]], enough: float) -> tuple[float, float]:
    """Shares of question and answer in the passage, whose own shingles are ``known``.

    If one is below ``enough`` but the whole item isn't, both are also measured
    by their words in order. A part of few words then includes its neighbours
    in the item, up to ``SHINGLE_WORDS``; a single word must itself be there.
    """
    shares = overlap(question, passage, known), overlap(answer, passage, known)
    if min(shares) >= enough or overlap(question + answer, passage, known) < enough:
        return shares
    beside = [question + answer[: max(0, SHINGLE_WORDS - len(question))], question[max(0, len(question) - max(0, SHINGLE_WORDS - len(answer))) :] + answer]
    in_order = [1 - word_edits(b, passage) / len(b) if len(p) > 1 else 0.0 for p, b in zip((question, answer), beside)]
    return max(shares[0], in_order[0]), max(shares[1], in_order[1])


class ItemIndex:
    """Inverted index over ``(item_id, question, answer)``; items without a word are left out."""

    def __init__(self, items: list[tuple[int, str, str]]):
        parts = [(i, words_of(q), words_of(a)) for i, q, a in items]
        used = Counter(t for _, q, a in parts for t in {*q, *a})
        self.items = sorted(((i, q, a) for i, q, a in parts if q and a), key=lambda x: max((used[t], t) for t in x[1] + x[2]))
        bags = [Counter(q if q == a else q + a) for _, q, a in self.items]
        lengths = np.array([sum(b.values()) for b in bags] or [1])
        used = Counter(t for bag in bags for t in bag)
        # Term 0 stands for every word that no item has.
        self.terms = {t: k + 1 for k, t in enumerate(sorted(used))}
        idf = {t: np.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) for t, n in used.items()}
        postings: list[list[tuple[int, float]]] = [[] for _ in range(len(used) + 1)]
        for k, bag in enumerate(bags):
            norm = K1 * (1 - B + B * lengths[k] / lengths.mean())
            weight = {t: idf[t] * n * (K1 + 1) / (n + norm) for t, n in bag.items()}
            own = sum(weight.values())
            for t, w in weight.items():
                postings[self.terms[t]].append((k, w / own))
        self.starts = np.cumsum([0, *map(len, postings)])
        self.item = np.array([k for p in postings for k, _ in p], np.int64)
        self.weight = np.array([w for p in postings for _, w in p], np.float64)
        self.block_items = max(4, -(-len(bags) // MAX_BLOCKS))
        self.block_max = np.zeros((len(postings), len(bags) // self.block_items + 1), np.float32)
        term = np.repeat(np.arange(len(postings)), np.diff(self.starts))
        np.maximum.at(self.block_max, (term, self.item // self.block_items), self.weight.astype(np.float32))
        # Every run of words as long as the longest item lies within one passage.
        self.step = max(32, int(lengths.max()))

    def retrieve(self, terms: np.ndarray, open_blocks: np.ndarray, min_score: float) -> list[tuple[int, float]]:
        """Items of the open blocks that the distinct ``terms`` of a passage score at ``min_score`` or more."""
        count = self.starts[terms + 1] - self.starts[terms]
        at = np.arange(count.sum()) + np.repeat(self.starts[terms] - np.cumsum(count) + count, count)
        at = at[open_blocks[self.item[at] // self.block_items]]
        score = np.bincount(self.item[at], self.weight[at], len(self.items))
        return [(int(k), float(score[k])) for k in np.flatnonzero(score >= min_score)]

    def candidates(self, words: list[bytes], min_score: float) -> Iterator[tuple[int, list[tuple[int, float]]]]:
        """``(first word, items)`` of each passage that some item scores on.

        A passage is two steps long and begins every step.
        """
        ids = np.array(list(map(self.terms.get, words, repeat(0))), np.int64)
        at = np.flatnonzero(ids)
        passage, ids = at // self.step, ids[at]
        size = len(self.block_max)
        keys = np.unique(np.concatenate((passage * size + ids, (passage[passage > 0] - 1) * size + ids[passage > 0])))
        if not len(keys):
            return
        passage, terms = keys // size, keys % size
        first = np.flatnonzero(np.diff(passage, prepend=-1))
        # The maxima are rounded to single precision, which the small allowance covers.
        bounds = np.add.reduceat(self.block_max[terms], first, axis=0) >= min_score - 1e-4
        last = np.append(first[1:], len(keys))
        for i in np.flatnonzero(bounds.any(axis=1)):
            items = self.retrieve(terms[first[i] : last[i]], bounds[i], min_score)
            if items:
                yield int(passage[first[i]]) * self.step, items

    def find(self, text: str | None, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP) -> list[tuple]:
        """``(item_id, score, question_overlap, answer_overlap)`` of each item in a text, by its best passage."""
        best: dict[int, tuple] = {}
        words = words_of(text)
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start : start + WORDS_AT_ONCE + self.step]
            for at, items in self.candidates(part, min_score - 1e-9):
                passage = part[at : at + 2 * self.step]
                known = shingles(passage)
                for k, score in items:
                    item, question, answer = self.items[k]
                    found = (score, *overlaps(question, answer, passage, known, min_overlap))
                    if min(found[1:]) >= min_overlap and found > best.get(item, (0.0,)):
                        best[item] = found
        return [(item, *found) for item, found in sorted(best.items(), key=lambda b: (b[0] is None, b[0]))]


def indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over ``(item_id, question, answer)``, each of at most ``INDEX_ITEMS`` items."""
    block: list[tuple[int, str, str]] = []
    for row in benchmark.select("item_id", "question", "answer").toLocalIterator():
        block.append((row.item_id, row.question or "", row.answer or ""))
        if len(block) == INDEX_ITEMS:
            yield ItemIndex(block)
            block = []
    if block:
        yield ItemIndex(block)


def with_parts(benchmark: DataFrame) -> DataFrame:
    """``(item_id, question, answer)`` from items that are one ``text``; those without a text are left out."""

    @F.pandas_udf("question string, answer string")
    def split(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([question_and_answer(t) for t in texts], columns=["question", "answer"])

    return benchmark.where("text IS NOT NULL").select("item_id", split("text").alias("parts")).select("item_id", "parts.*")


def _found(index: ItemIndex, text: Column) -> Column:
    fields = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"
    names = ("item_id", "score", "question_overlap", "answer_overlap")

    @F.pandas_udf(fields)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, f)) for f in index.find(t)] for t in texts], dtype=object)

    return find(text)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for each item found in a document."""
    out = None
    for index in indexes(benchmark):
        rows = docs.select("doc_id", F.explode(_found(index, F.col("text"))).alias("f")).select("doc_id", "f.*")
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        nothing = "CAST(NULL AS long) item_id, 0D score, 0D question_overlap, 0D answer_overlap"
        return docs.selectExpr("doc_id", *nothing.split(", ")).where("false")
    return out


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in the documents under ``root``."""
    return contaminated(read_table(spark, root, "documents"), with_parts(read_table(spark, root, "benchmark")))


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold an item of the benchmark."""
    for index in indexes(benchmark):
        docs = docs.where(F.size(_found(index, F.col("text"))) == 0)
    return docs
