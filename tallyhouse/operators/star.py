"""Star schema: date spine, as-of joins and the line-grain order fact.

The as-of join is an equi join on the natural key with the validity interval
as a join condition. Versions per key are few, so the join never multiplies
rows. Adaptive execution broadcasts the dimension when it measures small at
run time and splits skewed keys (a best-selling product, a guest customer)
when it does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parse import utc_date

UNKNOWN = "unknown"


def date_id(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def dim_date(dates: DataFrame, column: str = "d") -> DataFrame:
    """One row per day from the earliest to the latest date of ``column``.

    The range is two scalars from a global aggregate (partial per task, so
    the fact is never gathered); the spine is a few thousand rows generated
    by ``sequence`` + ``explode``.
    """
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    iso_dow = ((F.dayofweek("calendar_date") + 5) % 7 + 1).cast("int")
    return days.select(
        date_id(F.col("calendar_date")).alias("date_id"),
        F.col("calendar_date"),
        iso_dow.alias("day_of_week"),
        F.weekofyear("calendar_date").cast("int").alias("week_number"),
        F.month("calendar_date").cast("int").alias("month"),
        F.quarter("calendar_date").cast("int").alias("quarter"),
        F.year("calendar_date").cast("int").alias("year"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    )


def join_as_of(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    ts: str,
    take: dict[str, str],
) -> DataFrame:
    """Left join each fact to the ``dim`` version valid at ``facts[ts]``.

    ``take`` maps dimension columns to output names. Validity is the
    half-open ``[valid_from, valid_to)``; a null ``valid_to`` is open.
    Facts with a null key or time, or no version, get nulls.
    """
    d = dim.select(
        F.col(key).alias("_dk"),
        F.col("valid_from").alias("_vf"),
        F.col("valid_to").alias("_vt"),
        *[F.col(c).alias(f"_d_{c}") for c in take],
    )
    cond = (
        (facts[key] == d["_dk"])
        & (d["_vf"] <= facts[ts])
        & (d["_vt"].isNull() | (facts[ts] < d["_vt"]))
    )
    joined = facts.join(d, cond, "left")
    return joined.select(
        *[facts[c] for c in facts.columns],
        *[F.col(f"_d_{c}").alias(out) for c, out in take.items()],
    )


def orders_with_customer(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each current order with the customer version valid when it was placed."""
    base = orders.select("order_id", "customer_id", "order_date")
    j = join_as_of(
        base, dim_customer, "customer_id", "order_date",
        {"customer_sk": "customer_sk", "customer_tier": "customer_tier", "country": "country"},
    )
    return j.select(
        "order_id", "customer_id", "order_date",
        F.coalesce("customer_sk", F.lit(UNKNOWN)).alias("customer_sk"),
        "customer_tier", "country",
    )


def order_value_band(total: Column) -> Column:
    """Order size: low under 100, medium under 500, else high."""
    return F.when(total < 100, "low").when(total < 500, "medium").when(total.isNotNull(), "high")


def fact_order_lines(
    items: DataFrame, orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """One row per current order line whose order is current."""
    o = orders.select(
        F.col("order_id").alias("_oid"),
        F.col("customer_id"),
        F.col("order_date").alias("_order_ts"),
        F.col("total_amount").alias("_total"),
    )
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price_at_purchase")
    base = lines.join(o, lines["order_id"] == o["_oid"], "inner").drop("_oid")
    with_customer = join_as_of(
        base, dim_customer, "customer_id", "_order_ts", {"customer_sk": "_csk", "country": "_country"}
    )
    with_product = join_as_of(
        with_customer, dim_product, "product_id", "_order_ts", {"product_sk": "_psk", "category": "_category"}
    )
    order_day = utc_date(F.col("_order_ts"))
    revenue = (F.col("quantity") * F.col("unit_price_at_purchase")).try_cast("decimal(18,2)")
    return with_product.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        order_day.alias("order_date"),
        date_id(order_day).alias("date_id"),
        F.coalesce("_csk", F.lit(UNKNOWN)).alias("customer_sk"),
        F.coalesce("_psk", F.lit(UNKNOWN)).alias("product_sk"),
        F.coalesce("_country", F.lit(UNKNOWN)).alias("region"),
        F.coalesce("_category", F.lit(UNKNOWN)).alias("product_category"),
        "quantity",
        "unit_price_at_purchase",
        revenue.alias("line_revenue"),
        order_value_band(F.col("_total")).alias("order_value_band"),
    )
