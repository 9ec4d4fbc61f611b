"""Culling old change rows from stored history."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyhouse.contracts import ORDERS
from tallyhouse.operators.curate import cull_delta_history
from tallyhouse.plans.store import Store
from tallyhouse.session import work_dir
from tallyhouse.sources.tables import read_table
from tests.compare import rows_of_spark


def test_only_days_with_old_changes_are_written_anew(spark, sf0001):
    store = Store(spark, work_dir(spark, "cull"))
    store.load(read_table(spark, sf0001, ORDERS.raw_table), ORDERS, "all")
    before = store.curated(ORDERS).drop("_cull_id").checkpoint()

    def files():
        root = store.path("curated", "orders").removeprefix("file:")
        return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}

    for cutoff in ("2025-03-01", "2025-03-01", "2025-10-01"):
        day, old = F.to_date(F.lit(cutoff)), files()
        store.cull(ORDERS, day)
        want = cull_delta_history(before, day)
        assert rows_of_spark(store.curated(ORDERS).select(*want.columns)) == rows_of_spark(want)
        assert old <= files() and all(f.split("load_date=")[1][:10] < cutoff for f in files() - old)
