"""Flows against all possible ones, and shards read back from their files."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import min_cost_flow, reshard


def test_flow_is_cheapest():
    cost = [[0, 3, 5], [2, 0, 4], [6, 1, 0]]
    supply, room = [4, 1, 2], [2, 3, 2]
    flow = min_cost_flow(supply, room, cost)
    best = min(
        sum(cost[i][j] for i, j in zip((0, 0, 0, 0, 1, 2, 2), to))
        for to in itertools.product(range(3), repeat=7)
        if all(to.count(j) <= room[j] for j in range(3))
    )
    assert sum(cost[i][j] * n for (i, j), n in flow.items()) == best
    assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(3)] == supply
    with pytest.raises(ValueError):
        min_cost_flow([5], [4], [[0]])


def test_reshard_keeps_rows_and_evens_out(spark, tmp_path):
    rows = [(i, "x" * (i * 37 % 90), 0 if i % 3 else i % 4, "mine") for i in range(4000)]
    rows += [(None, None, 1, None), (5, None, 2, ""), (5, None, 2, ""), (4001, "é" * 50, 3, "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old int, file string")
    out = reshard(docs, F.col("old"), str(tmp_path / "out"), shards=4, blocks=64)
    got = out.collect()
    assert out.columns == ["doc_id", "text", "old", "file", "shard", "slot"]
    key = repr
    assert sorted((tuple(r[:4]) for r in got), key=key) == sorted(rows, key=key)
    size = [0] * 4
    for shard in range(4):
        mine = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        size[shard] = sum(8 + len((r.text or "").encode()) for r in mine)
    assert max(size) - min(size) < 0.03 * sum(size) / 4
    stayed = sum(8 + len((r.text or "").encode()) for r in got if r.shard == r.old)
    old = [sum(8 + len((t or "").encode()) for _, t, o, _ in rows if o == s) for s in range(4)]
    assert stayed == pytest.approx(sum(min(o, sum(size) / 4) for o in old), rel=0.03)


def test_even_shards_are_not_written(spark, tmp_path):
    docs = spark.createDataFrame([(i, "same", i % 2) for i in range(20)], "doc_id long, text string, shard int")
    out = reshard(docs, F.pmod("doc_id", F.lit(2)), str(tmp_path / "out"), shards=2)
    assert all(r.doc_id % 2 == r.shard for r in out.collect())
    assert not os.path.exists(tmp_path / "out")
    assert reshard(docs.limit(0), F.lit(0), str(tmp_path / "none")).count() == 0
