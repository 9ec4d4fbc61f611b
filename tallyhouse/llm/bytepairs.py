"""Byte-level BPE encoding and decoding as a reduction over a tree of text parts.

A long text is halved until its parts are short, the parts are encoded, and
neighbours are joined up the tree. Joining is associative: what it returns is
always the encoding of the joined text. Around the seam only a window is encoded
again. It grows until it begins and ends at a break, a place where the text
passes from letters to something else, from digits to something else, or from
anything to white space. No pre-token reaches across a break and none is matched
by looking across one, so tokens outside the window are those of the whole text.
Decoding concatenates the bytes of the halves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.vocabulary import byte_encoding, vocabulary_file
from tallyhouse.sources.tables import read_table

# Characters that are encoded, or tokens that are decoded, at once.
LEAF = 16_384

# Characters on each side of a seam that are searched for a break at first.
REACH = 32

# The last character before a break.
BEFORE_BREAK = regex.compile(r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\S(?=\s)")


def window(text: str, start: int, seam: int, stop: int) -> tuple[int, int]:
    """The breaks of ``text[start:stop]`` next to ``seam`` on either side, or its ends where there is none."""
    reach = REACH
    while True:
        low, high = max(start, seam - reach), min(stop, seam + reach)
        breaks = [low + m.end() for m in BEFORE_BREAK.finditer(text[low:high], overlapped=True)]
        left = max((b for b in breaks if b <= seam), default=start if low == start else None)
        right = min((b for b in breaks if b >= seam), default=stop if high == stop else None)
        if left is not None and right is not None:
            return left, right
        reach *= 4


class Codec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, vocabulary: bytes, leaf: int = LEAF):
        self.encoding = byte_encoding(vocabulary)
        self.leaf = leaf

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, stop: int) -> np.ndarray:
        if stop - start <= self.leaf:
            return self.encoding.encode_to_numpy(text[start:stop], disallowed_special=())
        seam = (start + stop) // 2
        return self.join(text, start, seam, stop, self._encode(text, start, seam), self._encode(text, seam, stop))

    def join(self, text: str, start: int, seam: int, stop: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of ``text[start:stop]`` from those of its parts before and after ``seam``."""
        low, high = window(text, start, seam, stop)
        if low == high:
            return np.concatenate((left, right))
        kept = len(left) - len(self.encoding.encode_ordinary(text[low:seam]))
        passed = len(self.encoding.encode_ordinary(text[seam:high]))
        again = self.encoding.encode_to_numpy(text[low:high], disallowed_special=())
        return np.concatenate((left[:kept], again, right[passed:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``; a KeyError names an id that the vocabulary lacks."""
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encoded_ids(text: Column, vocabulary: bytes) -> Column:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers; a null text has none."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = Codec(vocabulary)
        return pd.Series([codec.encode(x or "").astype("<u4", copy=False).tobytes() for x in texts], dtype=object)

    return encode(text)


def decoded_bytes(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that packed token ids stand for; null ids stand for none."""

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        codec = Codec(vocabulary)
        return pd.Series([codec.decode(np.frombuffer(x or b"", "<u4")) for x in packed], dtype=object)

    return decode(ids)


def round_trips(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row: its text encoded, and the ids decoded again.

    Null and empty texts have no tokens. Repeated rows give repeated results.
    """
    ids = docs.select("doc_id", encoded_ids(F.col("text"), vocabulary).alias("ids"))
    return ids.select("doc_id", "ids", decoded_bytes(F.col("ids"), vocabulary).alias("decoded")).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_round_trips(spark: SparkSession, root: str, vocabulary: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """Every document under ``root`` encoded and decoded; ``folder`` holds the vocabulary file and defaults to ``TOKENIZER_DIR``."""
    return round_trips(read_table(spark, root, "documents"), vocabulary_file(vocabulary, folder))
