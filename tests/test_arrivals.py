"""Values lost in typing, late parents and logged verdicts, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyhouse.contracts import ORDER_ITEMS, ORDERS
from tallyhouse.operators.curate import curate, rejected_values
from tallyhouse.operators.history import load_changes


def raw(spark, contract, rows):
    """Raw rows of ``(load_date, delta_type, {column: text})``."""
    names = contract.delta_names + ["load_type", "load_date", "source_file"]
    full = [
        {**dict.fromkeys(names), "load_date": day, "load_type": "delta" if kind else "full", "_delta_type": kind, "_batch_date": day if kind else None, "source_file": day, **values}
        for day, kind, values in rows
    ]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], ", ".join(f"`{n}` string" for n in names))


def test_rejected_values_by_day_and_column(spark):
    item = {"order_item_id": "1"}
    rows = raw(spark, ORDER_ITEMS, [
        ("2025-01-01", None, {**item, "quantity": " two ", "is_returned": "yes"}),
        ("2025-01-01", None, {**item, "quantity": "2.0", "is_returned": "TRUE"}),
        ("2025-01-01", None, {**item, "quantity": "3", "is_returned": "  "}),
        ("2025-01-08", "UPDATE", {**item, "return_date": "2025-02-30"}),
        ("2025-01-15", None, {"quantity": " "}),
    ])
    out = rejected_values(rows, ORDER_ITEMS)
    got = {(r.load_date.day, r.column_name): tuple(r)[3:] for r in out.collect()}
    assert len(got) == 2 * 6 and {r.entity_type for r in out.collect()} == {"order_items"}
    assert got[1, "quantity"] == (3, 2, pytest.approx(2 / 3), "2.0")
    assert got[1, "is_returned"] == (2, 1, 0.5, "yes")
    assert got[8, "return_date"] == (1, 1, 1.0, "2025-02-30")
    assert got[8, "quantity"] == (0, 0, None, None)


def test_what_each_load_changed(spark):
    rows = raw(spark, ORDERS, [
        ("2025-01-01", None, {"order_id": "a", "order_status": "new"}), ("2025-01-01", None, {"order_id": "b"}), ("2025-01-01", None, {"order_id": "b"}),
        ("2025-01-08", "UPDATE", {"order_id": "a", "order_status": "paid"}), ("2025-01-08", "DELETE", {"order_id": "b"}),
        ("2025-01-08", "INSERT", {"order_id": "c"}), ("2025-01-08", "DELETE", {"order_id": "never seen"}),
        ("2025-01-15", "UPDATE", {"order_id": "a", "order_status": "paid"}), ("2025-01-15", "INSERT", {"order_id": "b"}),
        ("2025-01-22", "UPDATE", {"order_id": "a", "order_status": "stale", "_batch_date": "2025-01-02"}), ("2025-01-22", "UPDATE", {}),
    ])
    got = {r.load_date.day: tuple(r)[2:] for r in load_changes(rows, curate(rows, ORDERS), ORDERS).collect()}
    # Load type, rows, then keys inserted, updated, deleted and live.
    assert got == {
        1: ("full", 3, 2, 0, 0, 2), 8: ("delta", 4, 1, 1, 1, 2), 15: ("delta", 2, 1, 0, 0, 3), 22: ("delta", 1, 0, 0, 0, 3),
    }
