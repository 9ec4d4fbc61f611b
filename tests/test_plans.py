"""Physical plan properties that matter at scale."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F

from tallyhouse.contracts import CUSTOMERS, ORDERS
from tallyhouse.functions.parse import utc_timestamp_literal
from tallyhouse.jobs import warehouse
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_increment_filter_reaches_the_scan(spark, sf001):
    plan = _plan(warehouse.order_item_increment(spark, sf001, run_date="2024-01-08"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "load_date" in scan and "load_type" in scan


def test_fact_has_no_cartesian_or_nested_loop_join(spark, sf001):
    plan = _plan(warehouse.order_line_fact(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_current_state_combines_before_the_shuffle(spark, sf001):
    plan = _plan(warehouse.current_orders(spark, sf001))
    assert re.search(r"partial_max", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    from tallyhouse.jobs import operations

    plan = _plan(operations.batch_summary(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "validation_id" in scan and "run_id" in scan
    for unused in ("bucket_name", "error_message", "processor_version", "destination_path"):
        assert unused not in scan


def test_rows_of_one_large_file_stay_where_they_are_read(spark, sf0001, tmp_path):
    store = Store(spark, str(tmp_path))
    raw = read_table(spark, sf0001, CUSTOMERS.raw_table)
    for _ in range(2):
        assert "SortMergeJoin" not in _plan(store._fresh(raw, CUSTOMERS))
        store.load(raw, CUSTOMERS, "run")
    assert "SortMergeJoin" not in _plan(store.curated(CUSTOMERS))


def test_compaction_keeps_the_kept_rows_where_they_are(spark, sf0001, tmp_path, monkeypatch):
    store, plans = Store(spark, str(tmp_path)), []
    store.load(read_table(spark, sf0001, ORDERS.raw_table), ORDERS, "run")
    monkeypatch.setattr(Store, "rewrite", lambda self, contract, affected, change: plans.append(_plan(change(self.curated(contract)))))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store.compact(ORDERS, utc_timestamp_literal("2025-10-02"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]


def test_python_gets_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    texts = spark.range(0, 2_000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    assert max(r["size"] for r in texts.mapInPandas(sizes, "size long").collect()) < 4_000_000
