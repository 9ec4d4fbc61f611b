"""Alignment figures against comparing every pair of tokens, with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from tallyhouse.llm.alignment import token_alignment
from tallyhouse.llm.vocabulary import PLAIN_BYTES, vocabulary_file

WORDS = ["the", "tokenizer", "don't", "Straße", "naïve", "漢字", "\U0001f600", "x" * 30, "12345", "<|endoftext|>", "</s>", "...", "\n", "\t", "a\x00b", "ing"]


def tokenized(texts):
    """Per text the ``(id, start, stop)`` of both tokenizers' tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    others = [b for b in range(256) if b not in PLAIN_BYTES]
    byte_of = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + i): b for i, b in enumerate(others)}

    def spans(tokens):
        out, at = [], 0
        for i, content in tokens:
            out.append((i, at, at + len(content)))
            at += len(content)
        return out

    for text in texts:
        a = [(i, bytes(byte_of[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, two.id_to_piece(i)) for i in two.encode(text)] if text else []
        b = [(i, bytes([int(p[1:-1], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if any(b"".join(c for _, c in side) != (" " + text).encode() for side in (a, b)):
            a, b = [], []
        yield spans(a), spans(b)


def brute_force(texts):
    links, docs, counts = [], list(tokenized(texts)), Counter()
    for a, b in docs:
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        counts.update(set(links[-1]))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for (a, b), found in zip(docs, links):
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *ends], ends)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield len(a), len(b), len(groups), len(found), sum(counts[p] == best[p[0]] for p in found), sum(counts[p] for p in found), digest


def test_figures_equal_those_of_all_pairs(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice(["", " ", " "]) + w for w in rng.choices(WORDS, k=rng.choice([1, 4, 30]))) for _ in range(150)]
    texts += ["", None, "a ▁ b", "the the the", "the the the", " ", "aaa aa aaaa"]
    docs = spark.createDataFrame([(i, t, 1, 2, "z") for i, t in enumerate(texts)], "doc_id long, text string, row int, n_a int, pair string")
    vocabulary, model = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment(docs.repartition(3), vocabulary, model).collect()}
    assert got == dict(enumerate(brute_force([t or "" for t in texts])))
    assert token_alignment(docs.limit(0), vocabulary, model).count() == 0


def test_long_texts_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a long text. " * 300_000), (None, "a long text. "), (7, None)], "doc_id int, text string")
    rows = token_alignment(docs, vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")).collect()
    assert sorted(r.n_groups > 1_000_000 for r in rows) == [False, False, True]
    assert [r.groups_sha256 for r in rows if r.doc_id == 7] == [""]
