"""All stages in a row over sample documents."""

from __future__ import annotations

import os

import pytest

from corpus_pipeline import STAGES, run


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = run(spark, root)
    assert out.columns == [*docs.columns, "shard", "slot"]
    rows = out.collect()
    assert 0 < len(rows) and {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
    assert all(r.text for r in rows)
    assert sorted((r.shard, r.slot) for r in rows) == sorted({(r.shard, r.slot) for r in rows})


def test_stages_without_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, sf0001).count() == 0
