"""Writing pipelines: reruns add nothing, incremental equals full."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.contracts import ENTITIES, ORDERS
from tallyhouse.jobs import warehouse
from tallyhouse.operators.scd2 import dim_customer, dim_product
from tallyhouse.plans import warehouse as wh
from tallyhouse.plans.store import Store
from tallyhouse.session import work_dir
from tallyhouse.sources.tables import read_table
from tests.compare import rows_of_spark


def test_curate_history_twice_adds_nothing(spark, sf0001):
    from tallyhouse.contracts import ENTITIES
    from tallyhouse.plans import warehouse as wh
    from tallyhouse.plans.store import Store
    from tallyhouse.session import work_dir
    from tallyhouse.sources.tables import read_table

    raws = {n: read_table(spark, sf0001, c.raw_table) for n, c in ENTITIES.items()}
    store = Store(spark, work_dir(spark, "twice"))
    first = rows_of_spark(wh.curate_history(raws, store))
    second = rows_of_spark(wh.curate_history(raws, store))
    assert first == second
    total = sum(r[5] for r in first)
    curated = sum(store.curated(ENTITIES[n]).count() for n in ENTITIES)
    assert total == curated


def test_incremental_days_rebuild_the_history(spark, sf0001):
    from tallyhouse.contracts import ORDERS
    from tallyhouse.plans import warehouse as wh
    from tallyhouse.plans.store import Store
    from tallyhouse.session import work_dir
    from tallyhouse.sources.tables import read_table

    raw = read_table(spark, sf0001, ORDERS.raw_table)
    store = Store(spark, work_dir(spark, "days"))
    parts = [wh.incremental_load(raw.where(F.col("load_type") == "full"), ORDERS, store, None, full=True)]
    days = sorted(r[0] for r in raw.where(F.col("load_type") == "delta").select("load_date").distinct().collect())[:6]
    for day in days:
        parts.append(wh.incremental_load(raw, ORDERS, store, day))
    again = wh.incremental_load(raw, ORDERS, store, days[-1])
    assert again.count() == 0
    loaded = []
    for p in parts:
        loaded += rows_of_spark(p)
    expected = rows_of_spark(store.curated(ORDERS).select(*parts[0].columns))
    assert sorted(loaded, key=repr) == expected


def test_only_dates_with_changed_lines_are_refreshed(spark, sf0001):
    day = "2025-10-11"
    raws = {n: read_table(spark, sf0001, c.raw_table).where(F.col("load_date") <= day) for n, c in ENTITIES.items()}
    before = Store(spark, work_dir(spark, "dates"))
    old = set(rows_of_spark(wh.refresh_warehouse({n: wh.raw_for_day(r, day, before=True) for n, r in raws.items()}, before, block=False)))
    got = set(rows_of_spark(wh.refresh_revenue_dates(raws, before, day)))
    new = set(rows_of_spark(wh.refresh_warehouse(raws, Store(spark, work_dir(spark, "whole")), block=False)))
    assert got and got <= new
    assert new - old <= got
    dates = {r[0] for r in got}
    assert {r for r in old if r[0] not in dates} >= {r for r in new if r[0] not in dates}
    assert set(rows_of_spark(before.dated_model("mart_revenue").select(*wh.MART_COLUMNS))) == new
    # Only rows of changed dates were written, and none of another date.
    versions = sorted(os.listdir(before.path("model", "mart_revenue").removeprefix("file:")))
    written = spark.read.parquet(before.path("model", "mart_revenue", versions[-1]))
    assert len(versions) == 2 and set(rows_of_spark(written.select(*wh.MART_COLUMNS))) == got
    fact = Store(spark, before.root).dated_model("fact_order_lines")
    assert fact.count() == fact.select("order_item_id").distinct().count()
    assert wh.refresh_revenue_dates(raws, before, day).count() == 0


class Stopped(Exception):
    """Stands for a run that dies at a chosen point."""


def test_load_stopped_before_its_ledger_entry_is_replayed_once(spark, sf0001, monkeypatch):
    raw = read_table(spark, sf0001, ORDERS.raw_table).where("load_date < '2024-02-01'")
    store = Store(spark, work_dir(spark, "replay"))

    def stop(*args):
        raise Stopped

    with monkeypatch.context() as patch:
        # The ledger entry comes after the curated rows are written.
        patch.setattr(Store, "_commit", stop)
        with pytest.raises(Stopped):
            store.load(raw, ORDERS, "batch-7")
    store.load(raw, ORDERS, "batch-7")
    store.load(raw, ORDERS, "batch-7")
    whole = Store(spark, work_dir(spark, "whole"))
    whole.load(raw, ORDERS, "batch-7")
    columns = [*ORDERS.names, "source_file"]
    assert rows_of_spark(store.curated(ORDERS).select(*columns)) == rows_of_spark(whole.curated(ORDERS).select(*columns))
    failed, *log = sorted(spark.read.parquet(store.path("ingestion_log")).collect(), key=lambda r: r.status != "FAILED")
    assert (failed.rows_processed, failed.error_message) == (0, "Stopped: ")
    assert all(r.status == "SUCCESS" and r.bytes_processed > 0 and r.duration_seconds > 0 for r in log)
    assert {r.load_type: r.rows_processed for r in log} == {
        r.load_type: r.n for r in store.curated(ORDERS).groupBy("load_type").agg(F.count("*").alias("n")).collect()
    }


def test_delta_refresh_makes_up_for_a_stopped_run(spark, sf0001, monkeypatch):
    day = "2025-06-30"
    raws = {n: read_table(spark, sf0001, c.raw_table).where(F.col("load_date") <= day) for n, c in ENTITIES.items()}
    store = Store(spark, work_dir(spark, "stopped"))
    wh.refresh_warehouse({n: wh.raw_for_day(r, day, before=True) for n, r in raws.items()}, store, block=False)

    def stop(*args):
        raise Stopped

    for step in ("run_assertions", "cust.mart_customer_retention"):
        with monkeypatch.context() as patch:
            patch.setattr(f"tallyhouse.plans.warehouse.{step}" if "." not in step else "tallyhouse.operators.customers.mart_customer_retention", stop)
            with pytest.raises(Stopped):
                wh.delta_refresh(raws, store, day)
    resumed = rows_of_spark(wh.delta_refresh(raws, store, day))
    full = Store(spark, work_dir(spark, "full"))
    assert resumed == rows_of_spark(wh.refresh_warehouse(raws, full, block=False))
    for name in ("dim_date", "mart_customer_segments"):
        columns = full.model(name).columns
        assert rows_of_spark(store.model(name).select(*columns)) == rows_of_spark(full.model(name))

    def files():
        root = store.root.removeprefix("file:")
        return sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)

    before = files()
    assert rows_of_spark(wh.delta_refresh(raws, store, day)) == resumed
    assert files() == before
