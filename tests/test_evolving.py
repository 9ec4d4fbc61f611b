"""Files that follow changing contracts, on made-up orders and customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.contracts import CONTRACT_CHANGES, CUSTOMERS, ORDERS, PRODUCTS, contract_versions
from tallyhouse.plans.evolving import load_dropped_files, replay, set_aside
from tallyhouse.plans.store import Store


def test_columns_are_followed_through_versions():
    one, two = contract_versions(ORDERS, CONTRACT_CHANGES)
    assert (one.sources["amount"], two.sources["amount"]) == ("total_amount", "amount")
    assert one.contract.names == ORDERS.names and "total_amount" not in two.contract.names
    one, two = contract_versions(CUSTOMERS, CONTRACT_CHANGES)
    assert (one.sources["preferred_language"], two.contract.names[-1]) == (None, "preferred_language")
    assert "subcategory" not in contract_versions(PRODUCTS, CONTRACT_CHANGES)[0].sources
    assert [v.number for v in contract_versions(ORDERS)] == [1]


def test_files_are_judged_by_their_day_and_loaded_in_the_newest_shape(spark, tmp_path):
    old, new = (v.contract for v in contract_versions(ORDERS, CONTRACT_CHANGES))

    def body(names, *rows):
        lines = [",".join(str(r.get(n, "")) for n in names) for r in rows]
        return "\n".join([",".join(names), *lines]).encode()

    paid = {"order_id": "o1", "total_amount": 5, "amount": 7}
    before, after = dt.datetime(2026, 2, 1, 23, 59), dt.datetime(2026, 2, 2)
    files = {  # day, content, expected version, status, amounts
        1: (before, body(old.names, *[paid] * 7, {}), 1, "loaded", 7),  # the empty line is below the gate's sample
        2: (before, body(new.names, paid), 2, "released", 1),
        3: (after, body(new.names, paid, paid), 2, "loaded", 2),
        4: (after, body(old.names, paid), None, "quarantined", None),
        5: (after, body(new.names, *[paid] * 9) + b"\n\xe9", 2, "failed", None),  # one byte of another encoding, below the gate's sample
        6: (after, body(new.names), 2, "quarantined", None),
    }
    rows = []
    for i, (day, content, *_) in files.items():
        path = f"inbox/{i}/orders_2026020{i}.csv"
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes(content)
        rows.append((i, path, path.split("/")[-1], len(content), day))
    listing = spark.createDataFrame(rows, "file_id long, path string, filename string, size_bytes long, landed_at timestamp")
    store = Store(spark, str(tmp_path))
    want = {i: (version, status, amounts) for i, (_, _, version, status, amounts) in files.items()}
    for run in ("run-1", "run-2"):
        got = load_dropped_files(listing, store, run).collect()
        assert {r.file_id: (r.contract_version, r.status, r.column_values and r.column_values["amount"]) for r in got} == want
    assert {r.file_id: (r.rows_loaded, r.rows_rejected) for r in got}[1] == (7, 1)
    amounts = store.curated(new).groupBy("load_date").agg(F.collect_list("amount").alias("a")).collect()
    assert {r.load_date.day: sorted(r.a) for r in amounts} == {1: [5.0] * 7, 2: [7.0], 3: [7.0, 7.0]}

    log = spark.read.parquet(f"{tmp_path}/logs/validation_log").where("run_id = 'run-1'").collect()
    assert sorted((r.file_id, r.validation_status) for r in log) == [
        (1, "PASS"), (2, "FAIL"), (2, "PASS"), (3, "PASS"), (4, "FAIL"), (5, "PASS"), (6, "FAIL"),
    ]
    assert spark.read.parquet(store.path("ingestion_log")).where("status = 'FAILED'").count() == 1

    # The sender's file is mended in place and tried again.
    aside = set_aside(store)
    (tmp_path / aside.first().source_file).write_bytes(body(new.names, paid))
    replay(store, aside, "run-3")
    assert {r.file_id: r.status for r in load_dropped_files(listing, store, "run-4").collect()}[5] == "loaded"
    assert set_aside(store).count() == 0
