"""Strict casting, current state and latest state on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.contracts import ORDERS, PRODUCTS
from tallyhouse.functions.parse import clean, parse_as
from tallyhouse.operators.curate import curate
from tallyhouse.operators.history import current_state, latest_state


def _parse(spark, values, type_name):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(parse_as(clean(F.col("v")), type_name)).collect()]


def test_bigint_accepts_sign_and_digits_only(spark):
    got = _parse(spark, ["42", " +5 ", "-3", "2.0", "ten", "", None, "99999999999999999999"], "bigint")
    assert got == [42, 5, -3, None, None, None, None, None]


def test_double_accepts_plain_decimals(spark):
    got = _parse(spark, ["2.5", "-0.75", "3", "1e5", "abc", " 7.10 "], "double")
    assert got == [2.5, -0.75, 3.0, None, None, 7.1]


def test_boolean_accepts_true_false_in_any_case(spark):
    got = _parse(spark, ["true", "FALSE", "True", "yes", "1", "N", ""], "boolean")
    assert got == [True, False, True, None, None, None, None]


def test_dates_and_timestamps(spark):
    dates = _parse(spark, ["2024-01-05", "2024-02-30", "31/12/2024", "2024-03-01T10:20:30Z", "2024-03-01T25:00:00Z"], "date")
    assert dates == [dt.date(2024, 1, 5), None, None, dt.date(2024, 3, 1), None]
    stamps = _parse(spark, ["2024-03-01T10:20:30Z", "2024-03-01", "2024-13-01", "junk"], "timestamp")
    assert stamps == [dt.datetime(2024, 3, 1, 10, 20, 30), dt.datetime(2024, 3, 1), None, None]


def _order_rows(spark, rows):
    """Made-up raw order rows: (order_id, status, delta_type, batch_date, load_date, load_type, source_file)."""
    full = []
    for oid, status, kind, bdate, ldate, ltype, src in rows:
        rec = {c: None for c in ORDERS.names}
        rec.update(order_id=oid, order_status=status, customer_id="c1")
        rec.update(_delta_type=kind, _batch_id=None if kind is None else "batch_001", _batch_date=bdate,
                   load_date=ldate, load_type=ltype, source_file=src)
        full.append(rec)
    cols = ORDERS.names + ["_delta_type", "_batch_id", "_batch_date", "load_type", "load_date", "source_file"]
    return spark.createDataFrame([[r[c] for c in cols] for r in full], ", ".join(f"{c} string" for c in cols))


def test_current_state_applies_changes_in_effective_time_order(spark):
    raw = _order_rows(spark, [
        ("o1", "pending", None, None, "2024-01-01", "full", "f0"),
        ("o1", "shipped", "UPDATE", "2024-01-08T00:00:00Z", "2024-01-08", "delta", "d1"),
        # A late file stored after a newer one: its older change must not win.
        ("o1", "stale", "update", "2024-01-07T00:00:00Z", "2024-01-22", "delta", "d3"),
        ("o2", "pending", None, None, "2024-01-01", "full", "f0"),
        ("o2", None, "DELETE", "2024-01-08T00:00:00Z", "2024-01-08", "delta", "d1"),
        ("o3", "new", "INSERT", "2024-01-08T00:00:00Z", "2024-01-08", "delta", "d1"),
        ("o3", None, "DELETE", "2024-01-15T00:00:00Z", "2024-01-15", "delta", "d2"),
        ("o3", "back", "INSERT", "2024-01-22T00:00:00Z", "2024-01-22", "delta", "d3"),
        # Same position: a DELETE sorts after the other row, so the key goes away.
        ("o4", "x", "UPDATE", "2024-01-08T00:00:00Z", "2024-01-08", "delta", "d1"),
        ("o4", None, "DELETE", "2024-01-08T00:00:00Z", "2024-01-08", "delta", "d1"),
        ("   ", "orphan", None, None, "2024-01-01", "full", "f0"),
    ])
    cur = current_state(curate(raw, ORDERS), ORDERS)
    got = {r.order_id: r.order_status for r in cur.collect()}
    assert got == {"o1": "shipped", "o3": "back"}


def test_latest_state_orders_by_arrival_and_keeps_tombstones(spark):
    rows = []
    cols = PRODUCTS.names + ["_delta_type", "_batch_id", "_batch_date", "load_type", "load_date", "source_file"]
    def row(pid, price, kind, bdate, ldate, src):
        r = {c: None for c in cols}
        r.update(product_id=pid, sku="s", unit_price=price, _delta_type=kind, _batch_date=bdate, load_date=ldate,
                 load_type="full" if kind is None else "delta", source_file=src)
        return [r[c] for c in cols]
    rows = [
        row("p1", "10", None, None, "2024-01-01", "a"),
        row("p1", "12", "UPDATE", "2023-12-01T00:00:00Z", "2024-02-01", "b"),
        row("p2", "5", None, None, "2024-01-01", "a"),
        row("p2", None, "DELETE", "2024-01-08T00:00:00Z", "2024-01-08", "c"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r.product_id: (r.unit_price, r._delta_type) for r in latest_state(curate(raw, PRODUCTS), PRODUCTS).collect()}
    assert got == {"p1": (12.0, "UPDATE"), "p2": (None, "DELETE")}
