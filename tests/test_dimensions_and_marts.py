"""Type-2 dimensions, the fact and the revenue marts: rules and invariants."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.contracts import CUSTOMERS
from tallyhouse.jobs import warehouse
from tallyhouse.jobs.common import star
from tallyhouse.operators import revenue
from tallyhouse.operators.curate import curate
from tallyhouse.operators.scd2 import dim_customer


def _customer_rows(spark, rows):
    """Made-up customer rows: (id, tier, country, city, kind, batch_date, load_date)."""
    cols = CUSTOMERS.names + ["_delta_type", "_batch_id", "_batch_date", "load_type", "load_date", "source_file"]
    out = []
    for cid, tier, country, city, kind, bdate, ldate in rows:
        r = {c: None for c in cols}
        r.update(customer_id=cid, customer_tier=tier, country=country, city=city, _delta_type=kind,
                 _batch_id=None if kind is None else "b", _batch_date=bdate, load_date=ldate,
                 load_type="full" if kind is None else "delta", source_file=f"{ldate}.csv")
        out.append([r[c] for c in cols])
    return spark.createDataFrame(out, ", ".join(f"{c} string" for c in cols))


def test_versions_open_close_and_reopen(spark):
    raw = _customer_rows(spark, [
        ("c1", "Gold ", "UK", "a", None, None, "2024-01-01"),
        ("c1", "gold", "uk", "b", "UPDATE", "2024-02-01T00:00:00Z", "2024-02-05"),
        ("c1", "silver", "uk", "c", "UPDATE", "2024-03-01T00:00:00Z", "2024-03-04"),
        ("c1", None, None, None, "DELETE", "2024-04-01T00:00:00Z", "2024-04-01"),
        ("c1", "silver", "uk", "d", "INSERT", "2024-05-01T00:00:00Z", "2024-05-06"),
    ])
    dim = dim_customer(curate(raw, CUSTOMERS)).orderBy("version").collect()
    assert [(r.version, r.customer_tier, r.city) for r in dim] == [(1, "gold", "b"), (2, "silver", "c"), (3, "silver", "d")]
    assert dim[0].valid_from == dt.datetime(1900, 1, 1)
    assert dim[0].valid_to == dt.datetime(2024, 3, 1)
    assert dim[1].valid_to == dt.datetime(2024, 4, 1)
    assert dim[2].valid_from == dt.datetime(2024, 5, 1) and dim[2].is_current
    assert len({r.customer_sk for r in dim}) == 3


def test_dimension_intervals_never_overlap(spark, sf001):
    dim = warehouse.customer_dimension(spark, sf001)
    w = Window.partitionBy("customer_id").orderBy("version")
    nxt = dim.withColumn("_next_from", F.lead("valid_from").over(w))
    bad = nxt.where(F.col("_next_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next_from"))))
    assert bad.count() == 0
    assert dim.groupBy("customer_sk").count().where("count > 1").count() == 0


def test_mart_revenue_reconciles_with_the_fact(spark, sf001):
    fact = star(spark, sf001).cache()
    mart = revenue.mart_revenue(fact)
    fact_total = fact.where(F.col("order_date").isNotNull()).agg(F.sum("line_revenue")).first()[0]
    mart_total = mart.agg(F.sum("total_revenue")).first()[0]
    assert fact_total == mart_total
    keys = mart.groupBy("order_date", "region", "product_category").count().where("count > 1").count()
    assert keys == 0


def test_week_on_week_uses_the_date_seven_days_earlier(spark):
    rows = [
        (dt.date(2024, 1, 1), "uk", "toys", decimal.Decimal("100.00")),
        (dt.date(2024, 1, 3), "uk", "toys", decimal.Decimal("50.00")),
        (dt.date(2024, 1, 8), "uk", "toys", decimal.Decimal("150.00")),
        (dt.date(2024, 1, 9), "uk", "toys", decimal.Decimal("80.00")),
        (dt.date(2024, 1, 8), "fr", "toys", decimal.Decimal("10.00")),
    ]
    daily = spark.createDataFrame(rows, "order_date date, region string, product_category string, total_revenue decimal(18,2)")
    got = {(r.order_date, r.region): (r.prior_revenue, r.wow_pct) for r in revenue.revenue_wow(daily).collect()}
    assert got[(dt.date(2024, 1, 8), "uk")] == (decimal.Decimal("100.00"), 50.0)
    assert got[(dt.date(2024, 1, 9), "uk")] == (None, None)
    assert got[(dt.date(2024, 1, 8), "fr")] == (None, None)


def test_revenue_trend_all_rows_equal_region_sums(spark, sf001):
    trend = warehouse.revenue_trends(spark, sf001)
    totals = trend.where(F.col("region") != "ALL").groupBy("grain", "period_start").agg(F.sum("revenue").alias("s"))
    alls = trend.where(F.col("region") == "ALL").select("grain", "period_start", "revenue")
    mismatched = totals.join(alls, ["grain", "period_start"], "full").where(~(F.col("s") == F.col("revenue")))
    assert mismatched.count() == 0


def test_fulfillment_performance_on_made_up_orders(spark):
    from tallyhouse.operators.customers import fulfillment_performance

    rows = [
        ("o1", dt.datetime(2024, 5, 3), "FC-1", dt.date(2024, 5, 10), dt.date(2024, 5, 12)),
        ("o2", dt.datetime(2024, 5, 20), "FC-1", dt.date(2024, 5, 25), dt.date(2024, 5, 24)),
        ("o3", dt.datetime(2024, 5, 21), "FC-1", dt.date(2024, 5, 25), None),
        ("o4", dt.datetime(2024, 6, 1), None, dt.date(2024, 6, 5), dt.date(2024, 6, 5)),
    ]
    orders = spark.createDataFrame(rows, "order_id string, order_date timestamp, fulfillment_center string, "
                                         "estimated_delivery_date date, actual_delivery_date date")
    got = {(r.fulfillment_center, r.order_month): (r.delivered_orders, r.avg_delay_days, r.late_share)
           for r in fulfillment_performance(orders).collect()}
    assert got == {("FC-1", dt.date(2024, 5, 1)): (2, 0.5, 0.5), ("unknown", dt.date(2024, 6, 1)): (1, 0.0, 0.0)}
