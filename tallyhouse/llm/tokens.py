"""Token counts that survive edits without encoding the whole text again.

A byte-level BPE tokenizer first splits a text into pre-tokens and then encodes
each on its own, so the count of a text is the sum over its pre-tokens. A
segment tree keeps these sums: a leaf stands for some pre-tokens in a row with
their characters and tokens. An edit encodes again from the leaf just before
it until a pre-token ends where an old leaf ended; behind that point nothing
can have changed. Only the sums above the touched leaves are updated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import read_table

# How the vocabulary's tokenizer splits a text into pre-tokens.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A pre-token depends on no more than this many characters behind its end.
LOOKAHEAD = 2

LEAF_PIECES = 32
CACHED_PIECES = 250_000

# What is masked before a text is used for training, and by what.
MASKED = (
    r"(?P<EMAIL>[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+)|(?P<ADDRESS>\b\d{1,3}(?:\.\d{1,3}){3}\b)"
    r"|(?P<SECRET>\b[0-9A-Fa-f]{32,}\b)|(?P<NUMBER>\b\d(?:[ -]?\d){8,}\b)"
)

TREE = "array<struct<chars int, tokens int>>"
EDITS = "array<struct<start int, stop int, text string>>"


class PieceCounter:
    """Tokens of single pre-tokens, from a vocabulary in the format of the tiktoken library."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(SPLIT)
        self.known: dict[str, int] = {}

    def count(self, piece: str) -> int:
        found = self.known.get(piece)
        if found is None:
            if len(self.known) >= CACHED_PIECES:
                self.known.clear()
            found = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return found

    def leaves(self, text: str) -> list[tuple[int, int]]:
        """``(characters, tokens)`` of every ``LEAF_PIECES`` pre-tokens."""
        pieces = self.split.findall(text)
        counts = list(map(self.count, pieces))
        return [
            (sum(map(len, pieces[i : i + LEAF_PIECES])), sum(counts[i : i + LEAF_PIECES])) for i in range(0, len(pieces), LEAF_PIECES)
        ]


@lru_cache(maxsize=2)
def counter(vocabulary: bytes) -> PieceCounter:
    return PieceCounter(vocabulary)


class TokenTree:
    """Segment tree over the leaves of one text; ``sums[1]`` is the whole text."""

    def __init__(self, leaves: list[tuple[int, int]]):
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.leaves = len(leaves)
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        if leaves:
            self.sums[self.width : self.width + len(leaves)] = leaves
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            left = int(self.sums[node, 0])
            if position >= start + left and self.sums[node + 1, 0]:
                node, start = node + 1, start + left
        return node - self.width, start

    def replace(self, first: int, last: int, chars: int, tokens: int) -> None:
        """Let leaf ``first`` stand for what leaves ``first`` to ``last`` held, and update the sums above."""
        low, high = first + self.width, last + self.width
        self.sums[low : high + 1] = 0
        self.sums[low] = chars, tokens
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low : high + 1] = self.sums[2 * low : 2 * high + 2].reshape(-1, 2, 2).sum(axis=1)

    def __iter__(self) -> Iterator[tuple[int, int]]:
        return ((int(c), int(t)) for c, t in self.sums[self.width : self.width + self.leaves] if c)


def ordered(edits: list[tuple[int, int, str]], length: int) -> list[tuple[int, int, str]]:
    """Edits in text order, cut to the text; one that begins inside an earlier one is left out."""
    out: list[tuple[int, int, str]] = []
    for start, stop, text in sorted((max(0, min(a, length)), max(0, min(b, length)), t or "") for a, b, t in edits):
        if stop >= start and (not out or start >= out[-1][1]):
            out.append((start, stop, text))
    return out


def apply_edits(tree: TokenTree, text: str, edits: list[tuple[int, int, str]], pieces: PieceCounter) -> tuple[str, int]:
    """The edited text, and how many of its characters were encoded again; ``tree`` is brought up to date."""
    edits = ordered(edits, len(text))
    parts, at = [], 0
    for start, stop, new in edits:
        parts += [text[at:start], new]
        at = stop
    edited = "".join([*parts, text[at:]])
    if not tree.leaves:
        tree.__init__(pieces.leaves(edited))
        return edited, len(edited)
    encoded, moved, k = 0, 0, 0
    while k < len(edits):
        # The tree already has the edits before this one, which moved the rest by ``moved``.
        first, begin = tree.leaf_at(max(0, edits[k][0] + moved - LOOKAHEAD))
        last, edge = first, begin + int(tree.sums[tree.width + first, 0])
        stop, change, tokens, end = edits[k][1] + moved, len(edits[k][2]) - (edits[k][1] - edits[k][0]), 0, begin
        k += 1
        for piece in pieces.split.finditer(edited, begin):
            tokens += pieces.count(piece[0])
            end = piece.end()
            while k < len(edits) and edits[k][0] + moved < end - change + LOOKAHEAD:
                stop = edits[k][1] + moved
                change += len(edits[k][2]) - (edits[k][1] - edits[k][0])
                k += 1
            while edge < end - change and last + 1 < tree.leaves:
                last += 1
                edge += int(tree.sums[tree.width + last, 0])
            if edge == end - change >= stop:
                break
        else:
            last = tree.leaves - 1
        tree.replace(first, last, end - begin, tokens)
        encoded += end - begin
        moved += change
    return edited, encoded


def token_tree(text: Column, vocabulary: bytes) -> Column:
    """The leaves of a text's tree, to be stored beside it; a null text has none."""

    @F.pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.Series:
        pieces = counter(vocabulary)
        return pd.Series([[{"chars": c, "tokens": t} for c, t in pieces.leaves(x or "")] for x in texts], dtype=object)

    return build(text)


def edited_tree(text: Column, tree: Column, edits: Column, vocabulary: bytes) -> Column:
    """``struct(tree, chars, tokens, encoded_chars)`` after ``edits``, whose positions are those of ``text``."""

    @F.pandas_udf(f"tree {TREE}, chars long, tokens long, encoded_chars long")
    def update(texts: pd.Series, trees: pd.Series, changes: pd.Series) -> pd.DataFrame:
        pieces, out = counter(vocabulary), []
        for x, leaves, wanted in zip(texts, trees, changes):
            own = TokenTree([(n["chars"], n["tokens"]) for n in leaves])
            wanted = [] if wanted is None else [(e["start"], e["stop"], e["text"]) for e in wanted]
            encoded = apply_edits(own, x or "", wanted, pieces)[1] if wanted else 0
            out.append(([{"chars": c, "tokens": t} for c, t in own], *map(int, own.sums[1]), encoded))
        return pd.DataFrame(out, columns=["tree", "chars", "tokens", "encoded_chars"])

    return update(text, tree, edits)


def masking_edits(text: Column) -> Column:
    """Edits that replace personal data and secrets in a text by their kind in angle brackets."""

    @F.pandas_udf(EDITS)
    def find(texts: pd.Series) -> pd.Series:
        masked = regex.compile(MASKED)
        return pd.Series(
            [[{"start": m.start(), "stop": m.end(), "text": f"<{m.lastgroup}>"} for m in masked.finditer(x or "")] for x in texts], dtype=object
        )

    return find(text)


def masked_token_counts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Tokens of every document before and after masking, and how much of it was encoded again."""
    text = F.col("text")
    return (
        docs.select("doc_id", "text", token_tree(text, vocabulary).alias("tree"), masking_edits(text).alias("edits"))
        .select("doc_id", "tree", F.size("edits").alias("n_edits"), edited_tree(text, F.col("tree"), F.col("edits"), vocabulary).alias("new"))
        .select(
            "doc_id",
            F.aggregate("tree", F.lit(0).cast("long"), lambda total, leaf: total + leaf["tokens"]).alias("n_tokens"),
            "n_edits",
            F.col("new.tokens").alias("masked_tokens"),
            F.col("new.chars").alias("masked_chars"),
            "new.encoded_chars",
        )
    )


def document_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document under ``root``; ``vocabulary`` is a file that the driver reads."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return masked_token_counts(read_table(spark, root, "documents"), file.read())
