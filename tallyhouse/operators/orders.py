"""Checks and findings over whole current orders: their money and their baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.revenue import MONEY


def cents(amount: Column) -> Column:
    """An amount rounded half up to cents."""
    return F.round(amount, 2).try_cast(MONEY)


def reconcile_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders whose money doesn't add up, with what is wrong.

    The subtotal has to equal the sum of the order's lines, and the total the
    subtotal less the discount plus tax and shipping. A missing amount is an
    issue of its own and makes no comparison fail.
    """
    lines = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum(cents(F.col("line_total"))).alias("lines"))
    parts = {c: cents(F.col(c)) for c in ("subtotal", "discount_amount", "tax_amount", "shipping_cost", "total_amount")}
    amounts = orders.select("order_id", *[v.alias(c) for c, v in parts.items()]).join(lines.withColumn("has_lines", F.lit(True)), "order_id", "left")
    expected = F.expr("subtotal - discount_amount + tax_amount + shipping_cost").try_cast(MONEY)
    totals = amounts.select(
        "order_id", "subtotal", F.coalesce("lines", F.lit(0)).try_cast(MONEY).alias("lines_total"), "total_amount", expected.alias("expected_total"), "has_lines",
    )
    issues = F.array_compact(F.array(
        F.when(F.col("has_lines").isNull(), "no_lines"), F.when(F.col("subtotal") != F.col("lines_total"), "subtotal"),
        F.when(F.col("total_amount") != F.col("expected_total"), "total"),
        F.when(F.expr("subtotal IS NULL OR total_amount IS NULL OR expected_total IS NULL"), "missing_amount"),
    ))
    return totals.withColumn("issues", issues).where(F.size("issues") > 0).drop("has_lines")


def bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of products that share a current order, with how much more often than by chance.

    Each order names a product once, so a pair is counted once an order. Orders
    are joined with themselves by their id: a best seller adds one row to each
    of its orders and never meets all other products at once.
    """
    baskets = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    baskets = baskets.join(orders.select("order_id"), "order_id", "left_semi")
    in_orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(in_orders.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    all_orders = baskets.agg(F.count_distinct("order_id").alias("orders"))
    # One row is joined to all.
    lift = F.col("orders_together") * F.col("orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(all_orders)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )
