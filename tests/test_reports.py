"""Attributes, marts, reports and assertions on made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyhouse.contracts import ENTITIES
from tallyhouse.operators import customers as cust
from tallyhouse.operators import gate, governance
from tallyhouse.operators.curate import union_loads
from tallyhouse.operators.revenue import top_movers
from tallyhouse.operators.star import dim_date

AS_OF = dt.date(2025, 3, 31)
FACT = "customer_id string, order_id string, order_date date, line_revenue decimal(18,2)"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def at(day, hour=0, month=3):
    return dt.datetime(2025, month, day, hour)


def test_date_spine_fills_gaps_and_ignores_nulls(spark):
    dates = spark.createDataFrame([(dt.date(2024, 12, 28),), (None,), (dt.date(2025, 1, 1),)], "d date")
    assert rows(dim_date(dates)) == [
        (20241228, dt.date(2024, 12, 28), 6, 52, 12, 4, 2024, True),
        (20241229, dt.date(2024, 12, 29), 7, 52, 12, 4, 2024, True),
        (20241230, dt.date(2024, 12, 30), 1, 1, 12, 4, 2024, False),
        (20241231, dt.date(2024, 12, 31), 2, 1, 12, 4, 2024, False),
        (20250101, dt.date(2025, 1, 1), 3, 1, 1, 1, 2025, False),
    ]
    assert dim_date(dates.where("d IS NULL")).count() == 0


def test_customer_attributes_at_birthdays(spark):
    people = [
        ("a", at(31), dt.date(2000, 3, 31), " Gold "), ("b", at(1), dt.date(2000, 4, 1), None),
        ("c", None, None, "SILVER"), ("d", at(30, 23), dt.date(1960, 3, 31), "gold"),
    ]
    df = spark.createDataFrame(people, "customer_id string, registration_date timestamp, date_of_birth date, customer_tier string")
    assert rows(cust.customer_attributes(df, F.lit(AS_OF))) == [
        ("a", 0, "25_34", "gold"), ("b", 30, "under_25", None), ("c", None, None, "silver"), ("d", 1, "65_plus", "gold"),
    ]


def test_stock_flags_at_their_bounds(spark):
    df = spark.createDataFrame([("a", -1), ("b", 0), ("c", 1), ("d", 9), ("e", 10), ("f", 29), ("g", 30), ("h", None)], "product_id string, stock_quantity long")
    assert rows(cust.product_attributes(df)) == [
        ("a", -1, True, "out"), ("b", 0, True, "out"), ("c", 1, True, "low"), ("d", 9, True, "low"),
        ("e", 10, False, "medium"), ("f", 29, False, "medium"), ("g", 30, False, "high"), ("h", None, None, None),
    ]


def test_reporting_view_has_no_personal_columns(spark):
    df = spark.createDataFrame([("1", "x@example.com", "Ada", "L", "uk")], "customer_id string, email string, first_name string, last_name string, country string")
    assert cust.restrict_pii(df).columns == ["customer_id", "country"]


def test_retention_and_cohorts(spark):
    lines = [
        ("a", "1", dt.date(2025, 1, 31), D("10.00")), ("a", "2", dt.date(2025, 3, 1), D("5.50")), ("a", "3", dt.date(2025, 4, 1), D("99.00")),
        ("b", "4", dt.date(2025, 1, 1), None), ("b", "5", dt.date(2024, 12, 31), D("1.00")),
        ("c", "6", dt.date(2024, 12, 30), D("2.00")), (None, "7", dt.date(2025, 3, 1), D("3.00")), ("d", "8", None, D("4.00")),
    ]
    fact = spark.createDataFrame(lines, FACT)
    jan, december = dt.date(2025, 1, 1), dt.date(2024, 12, 1)
    assert rows(cust.mart_customer_retention(fact, F.lit(AS_OF))) == [
        ("a", dt.date(2025, 1, 31), dt.date(2025, 3, 1), jan, 2, True, True, D("15.50")),
        ("b", dt.date(2024, 12, 31), jan, december, 3, False, True, D("1.00")),
        ("c", dt.date(2024, 12, 30), dt.date(2024, 12, 30), december, 3, False, False, D("2.00")),
    ]
    assert sorted(tuple(r) for r in cust.cohort_retention(fact).collect()) == [
        (december, 0, 2, 2), (december, 1, 1, 2), (jan, 0, 1, 1), (jan, 2, 1, 1), (jan, 3, 1, 1),
    ]


def test_snapshot_and_change_rows_stack_by_name(spark):
    full = spark.createDataFrame([("1", "x")], "id string, name string")
    deltas = spark.createDataFrame([("DELETE", None, "1"), ("DELETE", None, "1")], "_delta_type string, name string, id string")
    assert rows(union_loads(full, deltas)) == [("1", "x", None), ("1", None, "DELETE"), ("1", None, "DELETE")]


def test_top_movers_break_ties_by_name(spark):
    mart = spark.createDataFrame([
        (dt.date(2025, 3, 31), "uk", "toys", D("30.00")), (dt.date(2025, 3, 25), "fr", "toys", D("10.00")),
        (dt.date(2025, 3, 24), "uk", "toys", D("20.00")), (dt.date(2025, 3, 18), "fr", "pets", D("20.00")),
        (dt.date(2025, 3, 17), "fr", "pets", D("500.00")), (dt.date(2025, 4, 1), "uk", "pets", D("500.00")),
    ], "order_date date, region string, product_category string, total_revenue decimal(18,2)")
    got = [(r["rank"], r["dimension"], r["value"], r["change"], r["change_pct"]) for r in top_movers(mart, F.lit(AS_OF), 3).orderBy("rank").collect()]
    assert got == [
        (1, "product_category", "pets", D("-20.00"), -100.0), (2, "product_category", "toys", D("20.00"), 100.0), (3, "region", "fr", D("-10.00"), -50.0),
    ]


VERDICTS = (
    "validation_id string, file_path string, filename string, entity_type string, validation_status string, validation_timestamp timestamp, "
    "failed_check string, expected_value string, actual_value string, destination_path string"
)


def verdict(key, status, when, entity="orders", path=None):
    failed = ("column_count", "10", "9") if status == "FAIL" else (None, None, None)
    return (key, path or f"inbox/{key}", f"{key}.csv", entity, status, when, *failed, f"stored/{path or key}")


def test_success_by_entity_covers_seven_days_and_counts_repeats_once(spark):
    log = spark.createDataFrame([
        verdict("a", "PASS", at(24)), verdict("b", "FAIL", at(31)), verdict("b", "FAIL", at(31)), verdict("c", "PASS", at(23, 23)),
        verdict("d", "FAIL", at(31, 1)), verdict("e", "PASS", at(30), None),
    ], VERDICTS)
    got = [tuple(r) for r in governance.validation_success_by_entity(log, F.lit(at(31))).collect()]
    assert got == [(None, 1, 1, 100.0), ("orders", 2, 1, 50.0)]


def test_latest_failures_of_both_kinds(spark):
    log = spark.createDataFrame([verdict("b", "FAIL", at(2)), verdict("a", "FAIL", at(2)), verdict("a", "FAIL", at(2)), verdict("c", "FAIL", at(1)), verdict("d", "PASS", at(3))], VERDICTS)
    failures = spark.createDataFrame([("x", "no_nulls", "orders", at(5), 7)], "assertion_id string, assertion_name string, entity_type string, execution_time timestamp, failed_row_count long")
    assert rows(governance.recent_failures(log, failures, 2)) == [
        ("assertion", 1, at(5), "x", "orders", "no_nulls", None, None, 7),
        ("gate", 1, at(2), "a", "a.csv", "column_count", "10", "9", None), ("gate", 2, at(2), "b", "b.csv", "column_count", "10", "9", None),
    ]


def test_audit_takes_the_latest_verdict_and_a_failure_on_a_tie(spark):
    log = spark.createDataFrame([
        verdict("1", "FAIL", at(1), path="p"), verdict("2", "PASS", at(2), path="p"),
        verdict("3", "PASS", at(1), path="q"), verdict("4", "FAIL", at(1), path="q"), verdict("5", "PASS", at(1), path="r"),
    ], VERDICTS)
    failures = spark.createDataFrame([("stored/p",), ("stored/p",), ("stored/q",), (None,)], "source_file string")
    got = {r.file_path: (r.outcome, r.assertion_failures) for r in governance.audit_trail(log, failures).collect()}
    assert got == {"p": ("failed_assertion", 2), "q": ("rejected", 1), "r": ("clean", 0)}


def test_batch_trend_and_alerts_at_their_limits(spark):
    batches = spark.createDataFrame([
        ("r1", at(1), 2.0, 94.9, 10), ("r2", at(1, 23), 4.0, 95.0, 20), ("r3", at(28, 23, 2), 1.0, 100.0, 1), ("r4", at(31, 1), 1.0, 100.0, 1),
    ], "batch_id string, batch_timestamp timestamp, throughput_files_per_second double, success_rate_percent double, total_files long")
    trend = governance.batch_performance_trend(batches, F.lit(at(31)))
    assert rows(trend) == [(dt.date(2025, 3, 1), 2, 3.0, pytest.approx(94.95), 30)]
    # One failure of twenty is 5%, which is still allowed; two of twenty are not.
    log = spark.createDataFrame(
        [verdict(f"{d}-{i}", "FAIL" if i < d else "PASS", at(d)) for d in (1, 2) for i in range(20)], VERDICTS)
    ops = spark.createDataFrame([("v", at(3), True), (None, at(3), False), ("v", at(4), False)], "validation_id string, occurred_at timestamp, success boolean")
    got = {(r.alert_type, r.scope): (r.rate, r.threshold) for r in governance.failure_rate_alerts(log, ops, batches).collect()}
    assert got == {
        ("validation", "2025-03-02"): (0.1, 0.05), ("routing", "2025-03-04"): (1.0, 0.05), ("storage", "2025-03-03"): (0.5, 0.05),
        ("storage", "2025-03-04"): (1.0, 0.05), ("batch", "r1"): (pytest.approx(0.949), 0.95),
    }


def test_dates_in_a_sample(spark):
    body = b"id,born,seen\n1,2025-02-29,2025-01-01T10:00:00Z\n2,2025-02-28,soon\n3,,\n"
    files = spark.createDataFrame([(1, bytearray(body), [(1, "date"), (2, "timestamp")]), (2, bytearray(b"id\n"), [])],
                                  "file_id long, head binary, date_columns array<struct<pos:int,type:string>>")
    assert rows(gate.date_sample(files)) == [(1, 4, 2, "2025-02-29", "date_format"), (2, 0, 0, None, None)]


def entity_rows(spark, name, values):
    """Typed rows of an entity with nulls in all columns that ``values`` leave out."""
    contract = ENTITIES[name]
    schema = ", ".join(f"{c} {t}" for c, t in contract.columns) + ", source_file string"
    return spark.createDataFrame([tuple(v.get(c) for c in [*contract.names, "source_file"]) for v in values], schema)
