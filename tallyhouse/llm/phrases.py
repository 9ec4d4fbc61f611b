"""Phrases whose words stand together more often than chance would have it.

Phrases of one to five words are counted per language; a phrase can only be
frequent if every word pair in it is, so the longer ones are counted just where
all pairs may be. The frequent phrases then form a stream that is kept in two
orders. Sorted by their words (prefix order), the phrases that a phrase begins
with are the last shorter ones before it, and one more word stands right behind
it if it has only one continuation. Sorted by their words from the last one back
(suffix order), the same holds for the phrases that it ends with. One pass over
each order merges the counts of all left parts, right parts and extensions; no
phrase is looked up.

The orders are ranges over all tasks, so no word, however common, has a task of
its own. A task starts with the counts that the one before it ended with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import LOWER
from tallyhouse.session import checkpointed
from tallyhouse.sources.tables import read_table

LONGEST = 5
LEAST_COUNT = 100
KEPT_PER_LANGUAGE = 2000

# Punctuation and line ends, which no phrase reaches across. They all become full stops, so no word can be one.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
STOP = b"."
NORMAL = bytes(ord(STOP) if b in PIECE_ENDS else LOWER[b] for b in range(256))

# Text that one task counts before it passes the counts on.
CHUNK_BYTES = 4_000_000

# Rows that are unpacked from, or packed into, a batch at once.
UNPACKED_ROWS = 256
PACKED_ROWS = 50_000

# Bits of the filter of frequent pairs: 8 MB, whatever the corpus. One that is too full lets rare pairs through, to be counted in vain.
FILTER_BITS = 26

# The seed of Spark's xxhash64, which fills the filter.
SEED = 42


class Chunk:
    """The words of some texts as numbers, with a full stop between pieces."""

    def __init__(self, texts: list[bytes]):
        text = b" . ".join([b"", *texts, b""]).translate(NORMAL)
        self.words = np.array(text.replace(STOP, b" . ").split(), object)
        self.ids, self.known = pd.factorize(self.words)
        self.inside = self.words != STOP
        self.pairs = np.flatnonzero(self.inside[:-1] & self.inside[1:])

    def longer(self, codes: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Numbers that tell apart the phrases of ``codes`` with one more word, which stands at ``last``."""
        return codes * len(self.known) + self.ids[last]

    def counts(self, codes: np.ndarray, spots: np.ndarray, length: int) -> tuple[list[bytes], np.ndarray]:
        """The phrases of ``length`` words at ``spots``, which ``codes`` tell apart, and how often each occurs."""
        _, first, n = np.unique(codes, return_index=True, return_counts=True)
        return list(map(b" ".join, zip(*(self.words[spots[first] + k] for k in range(length))))), n

    def short(self) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Counts of no words (that of all words), of single words and of pairs."""
        spots = np.flatnonzero(self.inside)
        yield [b""], np.array([len(spots)])
        yield self.counts(self.ids[spots], spots, 1)
        yield self.counts(self.longer(self.ids[self.pairs], self.pairs + 1), self.pairs, 2)

    def long(self, lang: str, frequent: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Counts of phrases of three words and more whose pairs all pass the filter ``frequent``."""
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in self.known), np.uint64, len(self.known))[self.ids]
        passes = np.ones(len(self.pairs), bool)
        for at in filter_positions(hashes[self.pairs], hashes[self.pairs + 1], np.uint64(xxhash.xxh64_intdigest(lang.encode(), SEED))):
            passes &= (frequent[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        spots = self.pairs[passes]
        pair = np.zeros(len(self.ids) + LONGEST, bool)
        pair[spots] = True
        codes = self.longer(self.ids[spots], spots + 1)
        for length in range(3, LONGEST + 1):
            more = pair[spots + length - 2]
            codes = np.unique(codes[more], return_inverse=True)[1]
            spots = spots[more]
            codes = self.longer(codes, spots + length - 1)
            yield self.counts(codes, spots, length)


def filter_positions(first: np.ndarray, second: np.ndarray, lang: np.uint64) -> list[np.ndarray]:
    """The two bits of the filter that a word pair sets, from the hashes of its words and its language."""
    mixed = first ^ (second << np.uint64(1) | second >> np.uint64(63)) ^ lang
    return [mixed & np.uint64((1 << FILTER_BITS) - 1), mixed >> np.uint64(64 - FILTER_BITS)]


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """The filter of all word pairs ``(lang, phrase)``; its size is fixed, so the driver can take it."""
    words = F.split("phrase", " ")
    first, second, lang = F.xxhash64(words[0]), F.xxhash64(words[1]), F.xxhash64("lang")
    mixed = first.bitwiseXOR(F.shiftleft(second, 1).bitwiseOR(F.shiftrightunsigned(second, 63))).bitwiseXOR(lang)
    both = F.array(mixed.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)), F.shiftrightunsigned(mixed, 64 - FILTER_BITS))
    bits = pairs.select(F.explode(both).alias("at")).groupBy(F.shiftright("at", 6).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))")).alias("bits")
    )
    found, out = bits.toPandas(), np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[found["slot"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def phrase_counts(docs: DataFrame, frequent: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, n)`` of phrases of up to two words, or of longer ones whose pairs pass ``frequent``."""

    def flushed(held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            chunk = Chunk(texts)
            for phrases, n in chunk.short() if frequent is None else chunk.long(lang, frequent):
                for i in range(0, len(n), PACKED_ROWS):
                    phrase = pa.array(phrases[i : i + PACKED_ROWS], pa.binary()).cast(pa.string())
                    own = pa.array([lang] * len(phrase), pa.string())
                    yield pa.record_batch({"lang": own, "phrase": phrase, "n": n[i : i + PACKED_ROWS].astype(np.int64)})
        held.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for part in (batch.slice(i, UNPACKED_ROWS) for batch in batches for i in range(0, batch.num_rows, UNPACKED_ROWS)):
            for lang, text in zip(part["lang"].to_pylist(), part["text"].cast(pa.binary()).to_pylist()):
                held.setdefault("und" if lang is None else lang, []).append(text or b"")
                size += len(text or b"")
                if size >= CHUNK_BYTES:
                    yield from flushed(held)
                    size = 0
        yield from flushed(held)

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``(lang, words, n)`` of all phrases that occur ``least`` times; without words, ``n`` counts the language's words."""
    enough = F.col("n") >= least
    short = checkpointed(phrase_counts(docs).where(enough))
    pairs = pair_filter(short.where(F.contains("phrase", F.lit(" "))))
    found = short.unionByName(phrase_counts(docs, pairs).where(enough))
    return found.select("lang", F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " ")).alias("words"), "n")


def _starts(stream: DataFrame) -> tuple[dict[int, list[int]], dict[int, tuple[int, int]]]:
    """What each task's part of a sorted stream needs of the others, from a few rows a part.

    The last count of every length before the part, and length and count of the first phrase behind it.
    """
    row = F.struct("lang", "key", "n")
    ends = stream.groupBy("part", F.size("key").alias("size")).agg(F.min(row).alias("first"), F.max(row).alias("last")).collect()
    parts: dict[int, list] = {}
    for r in ends:
        parts.setdefault(r.part, []).append(r)
    before, behind, counts, earlier = {}, {}, [0] * (LONGEST + 1), None
    for part, rows in sorted(parts.items()):
        before[part] = counts.copy()
        first = min(rows, key=lambda r: (r.first.lang.encode(), [w.encode() for w in r.first.key]))
        if earlier is not None:
            behind[earlier] = first.size, first.first.n
        for r in rows:
            counts[r.size] = r.last.n
        earlier = part
    return before, behind


def merged(stream: DataFrame, key: Column, parts: str, fixed: str) -> DataFrame:
    """One pass over the phrases sorted by language and ``key``.

    Adds ``parts``, the counts of the phrases that each begins with in this
    order, from no words on, and ``fixed``: whether one more word always follows.
    """
    ranged = stream.withColumn("key", key).repartitionByRange("lang", "key").sortWithinPartitions("lang", "key")
    # Bounds of ranges are sampled, so the parts are stored before anything is read from them.
    ranged = checkpointed(ranged.withColumn("part", F.spark_partition_id()))
    (before, behind), names = _starts(ranged), stream.columns

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, part = None, None, None

        def done(batch: pa.RecordBatch, begun: list[list[int]], follows: list[bool]) -> pa.RecordBatch:
            columns = [batch[c] for c in names] + [pa.array(begun, pa.list_(pa.int64())), pa.array(follows, pa.bool_())]
            return pa.record_batch(columns, names=[*names, parts, fixed])

        for batch in batches:
            if not batch.num_rows:
                continue
            sizes, n, begun = batch["key"].value_lengths().to_pylist(), batch["n"].to_pylist(), []
            if counts is None:
                part = batch["part"][0].as_py()
                counts = before[part].copy()
            for size, count in zip(sizes, n):
                begun.append(counts[:size])
                counts[size] = count
            follows = [b == a + 1 and m == k for a, b, k, m in zip(sizes, sizes[1:], n, n[1:])]
            if held:
                yield done(*held[:2], [*held[2], sizes[0] == held[3] + 1 and n[0] == held[4]])
            held = batch, begun, follows, sizes[-1], n[-1]
        if held:
            yield done(*held[:2], [*held[2], behind.get(part) == (held[3] + 1, held[4])])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.schema)
    return ranged.mapInArrow(walk, f"{fields}, {parts} array<bigint>, {fixed} boolean")


def scored(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` of phrases of two words and more that no longer one covers.

    The score is 1000 times the count over what chance would give, rounded
    down, at the cut where it is lowest. Decimals of 38 digits keep it exact.
    """
    both_ways = merged(merged(phrases, F.col("words"), "starts", "goes_on"), F.reverse("words"), "ends", "comes_from")
    number = "CAST({} AS DECIMAL(19, 0))".format
    cuts = (
        f"transform(sequence(1, size(words) - 1), k -> struct(({number('n')} * {number('starts[0]')} * 1000)"
        f" div ({number('starts[k]')} * {number('ends[size(words) - k]')}) AS score, k, starts[k] AS l, ends[size(words) - k] AS r))"
    )
    lone = both_ways.where("size(words) > 1 AND NOT goes_on AND NOT comes_from")
    return lone.withColumn("cut", F.array_min(F.expr(cuts))).select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.col("starts")[0].alias("n"), "cut.score"
    )


def collocations(docs: DataFrame, least: int = LEAST_COUNT, kept: int = KEPT_PER_LANGUAGE) -> DataFrame:
    """The ``kept`` highest-scoring phrases of each language of ``docs`` (``text, lang``), ranked from 1.

    Letters A-Z are lower-cased; a null language is ``und``, a null text empty.
    A phrase is left out if a longer one occurs as often. Equal scores are
    ordered by count, then by phrase. Repeated rows count each time.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(frequent_phrases(docs, least)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language of the documents under ``root``."""
    return collocations(read_table(spark, root, "documents"))
