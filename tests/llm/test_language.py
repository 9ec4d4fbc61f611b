"""Held-out accuracy on sample texts, and texts that no language fits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm.language import LanguageFilter, document_languages, keep_known_languages, learn, ngrams
from tallyhouse.sources.tables import read_table


def test_filter_returns_every_language_that_has_an_ngram():
    rng = np.random.default_rng(3)
    sets = {f"l{i:03}": rng.integers(1 << 63, size=500).astype(np.uint64) for i in range(70)}
    model = LanguageFilter.of(sets)
    for k, name in enumerate(model.languages):
        masks = np.bitwise_and.reduce([model.slots[p] for p in model._probes(sets[name])])
        assert (masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)).all()
    assert model.false_hits.max() < 0.01


def test_ngrams_ignore_case_and_what_is_between_words():
    one, two = (np.concatenate(list(ngrams(t))) for t in ("Der Hund, bellt!", "der 12 HUND ... bellt"))
    assert np.array_equal(one, two)
    assert not list(ngrams("123 !?")) and not list(ngrams(""))


def test_held_out_accuracy(spark, sf001):
    right = document_languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id").where("held_out")
    rate, low, high = right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert rate >= 0.98 and low >= 0 and high <= 1


def test_odd_texts(spark):
    texts = ["the cat sat on the mat with the hat"] * 40 + [None, "", "12 $$", "A.", "the mat", "жзщ шцч хъы ьэю щшц жзъ"]
    rows = [(i, t, "en" if i < 40 else None, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), 43, 44]
    unlabelled = docs.where("lang IS NULL")
    assert learn(unlabelled).languages == []
    assert learn(unlabelled).judge("some text") == ("und", 0.0)
    assert keep_known_languages(unlabelled).count() == 6
