"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cover the same bytes. Where tokens of both end at the same byte
a group ends, and tokens that share bytes are linked. Most groups are one token
of each with the same bytes. Such a pair is known from the first vocabulary's id
alone: an array gives the id with the same bytes in the second. In how many
documents these pairs are linked is therefore counted in vectors as long as the
vocabulary, and only the other pairs go through a shuffle. Every text is encoded
once; its pairs are stored beside its figures and read again for both passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import small
from tallyhouse.llm.vocabulary import byte_encoding, byte_tokens, piece_model, piece_tokens, vocabulary_file
from tallyhouse.session import checkpointed, work_dir
from tallyhouse.sources.tables import read_table

# Bytes of text that are aligned at once; a longer text is aligned alone.
SLICE_BYTES = 2_000_000

FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
STORED = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same array<int>, same_times array<int>, other array<bigint>, other_times array<int>"
)


def _lists(doc: np.ndarray, docs: int, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """``values``, which are in the order of their document, as one list a document."""
    offsets = np.concatenate(([0], np.cumsum(np.bincount(doc, minlength=docs))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


class Aligner:
    """Aligns byte-level BPE (a) with a piece model (b), which puts a space before each text."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.encode_a, self.encode_b = byte_encoding(vocabulary).encode_to_numpy, piece_model(model).encode
        tokens, self.pieces = byte_tokens(vocabulary), piece_tokens(model)
        self.lengths = [np.array(list(map(len, x)), np.int64) for x in (tokens, self.pieces)]
        # Of pieces with the same bytes the first in reverse order counts: single bytes stand at the front.
        ids = {piece: i for i, piece in enumerate(self.pieces) if piece}
        self.same = np.array([ids.get(token, -1) for token in tokens], np.int64)
        self.written = [f"{i}{end}" for i in range(len(tokens)) for end in ",|"]
        self.written += [f"{i}{end}" for i in range(len(self.pieces)) for end in ",;"]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Token ids of each text in both vocabularies; none where the pieces don't give back the text."""
        a, b = [], self.encode_b(texts, num_threads=1)
        for i, text in enumerate(texts):
            spaced = " " + text
            if not text or b"".join(map(self.pieces.__getitem__, b[i])) != spaced.encode():
                b[i], spaced = [], ""
            a.append(self.encode_a(spaced))
        return a, b

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``STORED`` for ``texts``."""
        docs, parts = len(texts), self.encode(texts)
        counts = [np.fromiter(map(len, side), np.int64, docs) for side in parts]
        a, b = (np.concatenate([np.empty(0, np.int64), *map(np.asarray, side)]).astype(np.int64) for side in parts)
        ends = [np.cumsum(lengths[ids]) - 1 for lengths, ids in zip(self.lengths, (a, b))]
        size = int(ends[0][-1]) + 1 if len(a) else 0
        ends_a, ends_b = np.zeros(size, bool), np.zeros(size, bool)
        ends_a[ends[0]], ends_b[ends[1]] = True, True
        closes = ends_a & ends_b

        # Between two ends that follow each other lies one token of each side: a link.
        spots = np.flatnonzero(ends_a | ends_b)
        at = (np.cumsum(ends_a) - ends_a)[spots]
        link_a, link_b = a[at], b[(np.cumsum(ends_b) - ends_b)[spots]]
        doc_of = np.repeat(np.arange(docs), counts[0])
        link_doc = doc_of[at]

        # Groups written in order: the tokens of a, then those of b.
        group = np.cumsum(closes) - closes
        group_a, group_b = group[ends[0]], group[ends[1]]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a, "left")] = 2 * a + closes[ends[0]]
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * (len(self.same) + b) + closes[ends[1]]
        stops, digests, start = np.cumsum(counts[0] + counts[1]).tolist(), [], 0
        for stop in stops:
            text = "".join(map(self.written.__getitem__, order[start:stop].tolist()))
            digests.append(hashlib.sha256(text[:-1].encode()).hexdigest() if text else "")
            start = stop

        pairs = len(self.same) * len(self.pieces)
        keys, times = np.unique((link_doc * pairs) + link_a * len(self.pieces) + link_b, return_counts=True)
        doc, pair = keys // pairs, keys % pairs
        ids = pair // len(self.pieces)
        same = self.same[ids] == pair % len(self.pieces)
        figures = [*counts, np.bincount(doc_of[closes[ends[0]]], minlength=docs), np.bincount(link_doc, minlength=docs)]
        return [
            *(pa.array(x, pa.int64()) for x in figures), pa.array(digests, pa.string()),
            _lists(doc[same], docs, ids[same], pa.int32()), _lists(doc[same], docs, times[same], pa.int32()),
            _lists(doc[~same], docs, pair[~same], pa.int64()), _lists(doc[~same], docs, times[~same], pa.int32()),
        ]


@lru_cache(maxsize=2)
def aligner(vocabulary: bytes, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``SLICE_BYTES`` of text each."""
    totals = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = totals[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(totals, done + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def aligned(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """``doc_id``, the figures of each text and its distinct linked pairs with how often each is linked.

    ``same`` holds the ids of ``vocabulary`` that are linked with the piece of
    the same bytes, ``other`` all other pairs as ``a * pieces + b``.
    """
    names = ["doc_id", *(c.split()[0] for c in STORED.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(vocabulary, model)
        for batch in batches:
            for part in _slices(batch):
                texts = [x or "" for x in part["text"].to_pylist()]
                yield pa.record_batch([part["doc_id"], *own.align(texts)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {STORED}")


def _vector(found: DataFrame, size: int) -> np.ndarray:
    """Rows of ``(id, n)``, of which a vocabulary allows no more than ``size``, as a vector."""
    out = np.zeros(size, np.int64)
    for row in found.collect():
        out[row.id] = row.n
    return out


def same_byte_counts(stored: DataFrame, size: int) -> np.ndarray:
    """In how many documents each id is linked with the piece of the same bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["same"].flatten().to_numpy(), minlength=size)
        ids = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(ids, pa.int64()), "n": total[ids]})

    partial = stored.select("same").mapInArrow(count, "id long, n long")
    return _vector(partial.groupBy("id").agg(F.sum("n").alias("n")), size)


def other_pair_counts(stored: DataFrame) -> DataFrame:
    """``(pair, n)``: in how many documents each other pair is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(batch["other"].flatten().to_numpy(), return_counts=True)
            yield pa.record_batch({"pair": pairs, "n": n.astype(np.int64)})

    return stored.select("other").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_pair_counts(stored: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Adds to each document of ``aligned``, stored, what the corpus says about its links.

    A pair counts once for every document that holds it linked. ``count_sum`` is
    the sum of these counts over the document's links, ``n_best`` the number of
    its links whose count no other pair of the same id of ``vocabulary`` exceeds.
    """
    size, pieces = len(byte_tokens(vocabulary)), len(piece_tokens(model))
    own = same_byte_counts(stored, size)
    others = checkpointed(other_pair_counts(stored).withColumn("id", F.expr(f"pair div {pieces}")))
    top = np.maximum(own, _vector(others.groupBy("id").agg(F.max("n").alias("n")), size))

    @F.pandas_udf("long")
    def highest(ids):
        return ids.map(top.__getitem__)

    @F.pandas_udf("array<bigint>")
    def regular(ids, times):
        """The number of best links and the sum of counts, for pairs of the same bytes."""
        return ids.combine(times, lambda a, n: [int(n[own[a] == top[a]].sum()), int(n.astype(np.int64) @ own[a])])

    rated = others.select("pair", "n", (F.col("n") == highest("id")).alias("best"))
    rated = small(checkpointed(rated))
    kept = ["row", "doc_id", *FIGURES, "groups_sha256", "regular"]
    links = stored.withColumn("regular", regular("same", "same_times")).select(
        *kept, F.inline_outer(F.arrays_zip(F.col("other").alias("pair"), F.col("other_times").alias("times")))
    )
    irregular = links.join(rated, "pair", "left").groupBy(*kept).agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("best"), F.sum(F.col("n") * F.col("times")).alias("total")
    )
    return irregular.select(
        "doc_id", *FIGURES, (F.col("regular")[0] + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("regular")[1] + F.coalesce("total", F.lit(0))).alias("count_sum"), "groups_sha256",
    )


def token_alignment(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """One row per document: tokens of both tokenizers, groups, links and how usual these are in the corpus.

    ``groups_sha256`` digests the groups written as ``a1,a2|b1;a3|b2``. Texts
    that are null or empty, or that the pieces don't give back byte for byte,
    have no tokens: zeros and an empty digest. Repeated rows count as documents
    of their own.
    """
    folder = work_dir(docs.sparkSession, "alignment")
    aligned(docs, vocabulary, model).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return with_pair_counts(docs.sparkSession.read.parquet(folder), vocabulary, model)


def document_alignment(
    spark: SparkSession, root: str, vocabulary: str = "byte_bpe_50k.json", model: str = "piece_bpe_32k.model", folder: str | None = None
) -> DataFrame:
    """Both tokenizers aligned over every document under ``root``; ``folder`` holds their files and defaults to ``TOKENIZER_DIR``."""
    return token_alignment(read_table(spark, root, "documents"), vocabulary_file(vocabulary, folder), vocabulary_file(model, folder))
