"""Reports on why revenue changed and which files it rests on, on made-up lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.revenue import explain_change, revenue_by_source

FACT = "order_item_id string, order_id string, order_date date, region string, product_category string, line_revenue decimal(18,2)"


def day(n):
    return dt.date(2025, 12, n)


def test_change_by_orders_and_by_value(spark):
    rows = [
        ("1", "a", day(29), "uk", "toys", D("30.00")), ("2", "a", day(29), "uk", "toys", D("10.00")), ("3", "b", day(23), "uk", "toys", D("20.00")),
        ("4", "c", day(22), "uk", "toys", D("50.00")), ("5", "d", day(16), "uk", "toys", None),
        ("6", "e", day(15), "uk", "toys", D("999.00")), ("7", "f", day(30), "uk", "toys", D("999.00")), ("8", "g", None, "uk", "toys", D("999.00")),
        ("9", "h", day(28), "unknown", "toys", D("5.00")),
    ]
    got = {r.region: tuple(r)[2:] for r in explain_change(spark.createDataFrame(rows, FACT), F.lit(day(29))).collect()}
    # Two orders worth 60 after two worth 50: nothing by their number, ten by their value.
    assert got == {
        "uk": (D("60.00"), D("50.00"), D("10.00"), 2, 2, pytest.approx(0.0), pytest.approx(10.0)),
        "unknown": (D("5.00"), D("0.00"), D("5.00"), 1, 0, None, None),
    }


def test_revenue_rests_on_the_file_of_the_current_row(spark):
    history = spark.createDataFrame([("1", "old"), ("1", "new"), ("1", "new"), ("2", "new"), ("3", "old")], "order_item_id string, source_file string")
    live = spark.createDataFrame([("1", "new"), ("2", "new")], "order_item_id string, source_file string")
    fact = spark.createDataFrame([("1", "a", day(3), "uk", "toys", D("7.00"))], FACT)
    got = {r.source_file: tuple(r)[1:] for r in revenue_by_source(history, live, fact).collect()}
    assert got == {"new": (3, 2, 1, D("7.00"), day(3), day(3)), "old": (2, 0, 0, D("0.00"), None, None)}
