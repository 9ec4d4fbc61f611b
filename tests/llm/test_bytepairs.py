"""Encoding up a tree of text parts against encoding the whole text at once."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bytepairs import Codec, round_trips, window
from tallyhouse.llm.vocabulary import vocabulary_file

ALPHABET = [
    "a", "bc", " ", "  ", "\n", "\n\n", "'re", "'s", "'", "'l", "l", "12", "7", "é", "é", "漢字", "!", "...", "\t", "don't", " the",
    "\U0001f600", "\x1c", "\xa0", " ", "<|endoftext|>", "aaaa", "\x00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_file("byte_bpe_50k.tiktoken")


def test_parts_of_any_size_join_to_the_whole(vocabulary):
    rng = random.Random(5)
    for leaf in (1, 2, 3, 7, 50):
        codec = Codec(vocabulary, leaf)
        for _ in range(800):
            text = "".join(rng.choices(rng.sample(ALPHABET, rng.choice([1, 2, 5, len(ALPHABET)])), k=rng.choice([0, 1, 5, 40, 200])))
            ids = codec.encode(text)
            assert ids.tolist() == codec.encoding.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_any_characters(text):
    codec = Codec(vocabulary_file("byte_bpe_50k.tiktoken"), 3)
    assert codec.encode(text).tolist() == codec.encoding.encode_ordinary(text)


def test_a_seam_between_words_needs_no_window():
    text = "one two " * 100
    assert window(text, 0, 3, 800) == (3, 3)
    assert window(text, 0, 5, 800) == (3, 7)
    assert window("x" * 500, 0, 250, 500) == (0, 500)


def test_documents(spark, vocabulary):
    texts = [None, "", " ", "plain words 'll " * 60_000, "z" * 300_000, "漢字" * 20_000, "a\x00b"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] * 2 + [(None, "a", "x", "y")], "doc_id long, text string, ids string, decoded string")
    encode = Codec(vocabulary).encoding.encode_ordinary
    rows = round_trips(docs, vocabulary).collect()
    assert len(rows) == 2 * len(texts) + 1
    for r in rows:
        text = "a" if r.doc_id is None else texts[r.doc_id] or ""
        ids = np.array(encode(text), "<u4")
        want = (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == want
    assert round_trips(docs.limit(0), vocabulary).count() == 0
