"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import simhash as simhash_module
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.simhash import keep_one_of_each, links_within, near_duplicates, simhash


def slow_simhash(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(pairs, nodes):
    """Smallest reachable node of each node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_simhash_of_odd_texts():
    texts = ["", "   ", "One", "one two", "A b c", "a B\tc\nd e", "É é É x\xa0y z", "w " * 70_000, "x\x85y\x1cz a b c"]
    for text in texts:
        assert simhash(text.encode()) == slow_simhash(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=200)) for _ in range(12)]
    rows = [(i, rng.choice(base)) for i in range(40)]
    for i in range(40, 160):  # made-up near copies: one word in two hundred differs
        words = rng.choice(base).split()
        words[rng.randrange(200)] = "zz"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "Same words"), (203, "same WORDS"), (203, "same WORDS"), (None, "same words")]
    # A repeated row, an id with two texts, and texts without any id.
    rows += [(300, "alone in a group"), (300, "alone in a group"), (5, "another text of five"), (None, "no id here"), (None, "nor for this one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS bits", "'x' AS tile", "2 AS id")
    prints = [slow_simhash(t) for _, t in rows]
    pairs = [(a, b) for a in set(prints) for b in set(prints) if a < b and (a ^ b).bit_count() <= 3]
    group = groups(pairs, prints)
    ids = {g: min((i for (i, _), p in zip(rows, prints) if i is not None and group[p] == g), default=None) for g in group.values()}
    want = [(i, format(p, "016x"), ids[group[p]]) for (i, _), p in zip(rows, prints)]
    assert Counter(map(tuple, near_duplicates(docs).collect())) == Counter(want)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, group[slow_simhash(r.text)]) for r in kept.collect()]
    assert Counter(found) == Counter((i, g) for g, i in ids.items())


@pytest.mark.parametrize("block_rows, lane_blocks", [(simhash_module.BLOCK_ROWS, simhash_module.LANE_BLOCKS), (40, 3)])
def test_links_of_dense_and_sparse_fingerprints(spark, monkeypatch, block_rows, lane_blocks):
    monkeypatch.setattr(simhash_module, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(simhash_module, "LANE_BLOCKS", lane_blocks)
    rng = np.random.default_rng(1)
    centre = int(rng.integers(1 << 62))
    bits = {centre ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(64)} | set(rng.integers(1 << 62, size=3000).tolist())
    signed = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    links = links_within(spark.createDataFrame([(b,) for b in signed], "bits long"))
    values = np.array(signed).view(np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    want = groups(np.argwhere(np.triu(near, 1)).tolist(), range(len(signed)))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {signed[n]: signed[c] for n, c in want.items() if n != c}


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 700)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(1, 101)} | {i: 500 for i in range(501, 700)}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
