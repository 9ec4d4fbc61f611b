"""Jobs over the curated history, the star schema and the revenue marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contracts import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tallyhouse.jobs.common import job, curated, current, star
from tallyhouse.operators import revenue, scd2
from tallyhouse.operators.curate import curated_columns
from tallyhouse.operators.history import latest_change_rows
from tallyhouse.operators.history import latest_state as _latest_state
from tallyhouse.operators.orders import bought_together, reconcile_totals
from tallyhouse.operators.star import dim_date as _dim_date
from tallyhouse.operators.star import orders_with_customer
from tallyhouse.functions.parse import utc_date


@job
def latest_products(spark: SparkSession, root: str) -> DataFrame:
    """Newest arrived row per product, change type ignored."""
    return _latest_state(curated(spark, root, PRODUCTS), PRODUCTS)


@job
def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Live orders after applying every snapshot and change in effective-time order."""
    return current(spark, root, ORDERS)


@job
def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return scd2.dim_customer(curated(spark, root, CUSTOMERS))


@job
def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return scd2.dim_product(curated(spark, root, PRODUCTS))


@job
def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    orders = curated(spark, root, ORDERS)
    return _dim_date(orders.select(utc_date(F.col("order_date")).alias("d")))


@job
def orders_as_of_customer(spark: SparkSession, root: str) -> DataFrame:
    return orders_with_customer(current(spark, root, ORDERS), customer_dimension(spark, root))


@job
def order_line_fact(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root)


@job
def revenue_mart(spark: SparkSession, root: str) -> DataFrame:
    return revenue.mart_revenue(star(spark, root))


@job
def revenue_week_on_week(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_wow(revenue_mart(spark, root))


@job
def revenue_trends(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_trend(revenue_mart(spark, root))


@job
def revenue_top_movers(spark: SparkSession, root: str, as_of: str = "2025-12-29", k: int = 5) -> DataFrame:
    """The k largest week-on-week movers, also appended to ``ai_insights`` in the work folder."""
    from tallyhouse.session import work_dir

    movers = revenue.top_movers(revenue_mart(spark, root), F.to_date(F.lit(as_of)), k)
    folder = work_dir(spark, "insights")
    movers.write.mode("overwrite").parquet(f"{folder}/movers")
    written = spark.read.parquet(f"{folder}/movers")
    revenue.insight_rows(written).write.mode("append").parquet(f"{folder}/ai_insights")
    return written


@job
def revenue_change_explained(spark: SparkSession, root: str, as_of: str = "2025-12-29") -> DataFrame:
    """Whether last week's revenue changed by the number of orders or by their value."""
    return revenue.explain_change(star(spark, root), F.to_date(F.lit(as_of)))


@job
def revenue_sources(spark: SparkSession, root: str) -> DataFrame:
    """Today's revenue by the order item file that it rests on."""
    history = curated(spark, root, ORDER_ITEMS)
    winners = latest_change_rows(history, ORDER_ITEMS, curated_columns(ORDER_ITEMS))
    live = winners.where(~F.coalesce(F.col("_delta_type") == "DELETE", F.lit(False)))
    return revenue.revenue_by_source(history, live, star(spark, root))


@job
def order_totals_in_doubt(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose amounts don't agree with their lines or with each other."""
    return reconcile_totals(current(spark, root, ORDERS), current(spark, root, ORDER_ITEMS))


@job
def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs that share an order, for bundles and recommendations."""
    return bought_together(current(spark, root, ORDERS), current(spark, root, ORDER_ITEMS))


@job
def stacked_customer_loads(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot and change rows of customers stacked into one history."""
    from tallyhouse.contracts import CUSTOMERS, DELTA_COLUMNS
    from tallyhouse.operators.curate import union_loads
    from tallyhouse.sources.tables import read_table

    raw = read_table(spark, root, CUSTOMERS.raw_table)
    lineage = ["load_type", "load_date", "source_file"]
    full = raw.where(F.col("load_type") == "full").select(*CUSTOMERS.names, *lineage)
    deltas = raw.where(F.col("load_type") != "full").select(*CUSTOMERS.names, *[c for c, _ in DELTA_COLUMNS], *lineage)
    stacked = union_loads(full, deltas)
    return stacked.select("customer_id", "_delta_type", "_batch_id", "_batch_date", *lineage)


@job
def order_item_increment(spark: SparkSession, root: str, run_date: str = "2024-01-08", full: bool = False) -> DataFrame:
    """Raw order item rows of one delta partition, or all rows for a full refresh."""
    from tallyhouse.sources.tables import read_table

    raw = read_table(spark, root, ORDER_ITEMS.raw_table)
    if full:
        return raw
    return raw.where((F.col("load_type") == "delta") & (F.col("load_date") == run_date))


@job
def order_item_row_ids(spark: SparkSession, root: str, kind: str = "sequential") -> DataFrame:
    """Sequential (or UUID) identifiers over curated order item history."""
    from tallyhouse.operators.ranking import global_row_number

    hist = curated(spark, root, ORDER_ITEMS)
    cols = ["order_item_id", "source_file", "load_date", "quantity", "unit_price_at_purchase"]
    if kind == "uuid":
        return hist.select(F.expr("uuid()").alias("row_id"), *cols)
    rest = [c for c in ORDER_ITEMS.names if c != "order_item_id"]
    order = [F.col("load_date").asc(), F.col("source_file").asc(), F.col("order_item_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in rest
    ]
    numbered = global_row_number(hist, order, name="row_id", columns=cols)
    return numbered.select("row_id", *cols)
