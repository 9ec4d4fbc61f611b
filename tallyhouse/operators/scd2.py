"""Type-2 dimensions rebuilt from history with window functions.

Parquet has no MERGE, so a dimension is recomputed from the curated history:
a window per key in change order marks where a version starts, a running sum
numbers the versions, and a second window over the same partitioning closes
each version at the next one (or at a DELETE). Late files fall into place
because the order is by effective time, not arrival. Both windows share one
shuffle on the key; a key's versions are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.contracts import CUSTOMERS, PRODUCTS, EntityContract
from tallyhouse.functions.parse import utc_timestamp_literal
from tallyhouse.operators.history import effective_time, is_delete

# Start of the first version of every key, so that early facts still join.
OPEN_START = "1900-01-01"


def surrogate_key(key: Column, version: Column) -> Column:
    """Stable identifier of (natural key, version): same inputs, same key on every run."""
    return F.substring(F.sha2(F.concat_ws("|", key, version.cast("string")), 256), 1, 32)


def scd2(
    history: DataFrame,
    contract: EntityContract,
    tracked: dict[str, Column],
    untracked: list[str],
) -> DataFrame:
    """Versions of each key; a new one when a tracked value changes null-safely.

    ``tracked`` maps output names to normalised expressions over the history.
    Untracked columns take the last non-DELETE row of the version.
    """
    key = contract.key
    rows = history.where(F.col(key).isNotNull()).select(
        F.col(key),
        effective_time().alias("_eff"),
        is_delete().alias("_del"),
        F.col("load_date"),
        F.col("_batch_id"),
        F.col("source_file"),
        *[expr.alias(f"_t_{name}") for name, expr in tracked.items()],
        *[F.col(c) for c in contract.names if c != key],
    )
    order = [
        F.col("_eff"), F.col("load_date"), F.col("_batch_id"), F.col("source_file"), F.col("_del"),
    ] + [F.col(c) for c in contract.names if c != key]
    by_key = Window.partitionBy(key).orderBy(*order)
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    changed = F.lit(False)
    for name in tracked:
        changed = changed | ~F.col(f"_t_{name}").eqNullSafe(F.lag(f"_t_{name}").over(by_key))
    prev_del = F.lag("_del").over(by_key)
    starts = ~F.col("_del") & (prev_del.isNull() | prev_del | changed)
    numbered = rows.withColumn("_start", starts).withColumn(
        "version", F.sum(F.col("_start").cast("bigint")).over(running)
    )

    live = ~F.col("_del")
    last_live = F.max(
        F.when(live, F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in untracked]))
    )
    versions = (
        numbered.where(F.col("version") >= 1)
        .groupBy(key, "version")
        .agg(
            F.min(F.when(live, F.col("_eff"))).alias("_start_eff"),
            F.min(F.when(F.col("_del"), F.col("_eff"))).alias("_closed_at"),
            *[F.max(F.when(F.col("_start"), F.struct(F.col(f"_t_{n}").alias("v")))).getField("v").alias(n) for n in tracked],
            last_live.alias("_last"),
        )
    )
    valid_from = F.when(F.col("version") == 1, utc_timestamp_literal(OPEN_START)).otherwise(F.col("_start_eff"))
    next_from = F.lead("_start_eff").over(Window.partitionBy(key).orderBy("version"))
    return versions.select(
        F.col(key),
        F.col("version"),
        *[F.col(n) for n in tracked],
        *[F.col(f"_last.{c}").alias(c) for c in untracked],
        valid_from.alias("valid_from"),
        F.coalesce(F.col("_closed_at"), next_from).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _normalised(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def dim_customer(history: DataFrame) -> DataFrame:
    """Customer versions, tracking tier and country."""
    dim = scd2(
        history,
        CUSTOMERS,
        {"customer_tier": _normalised("customer_tier"), "country": _normalised("country")},
        ["email", "city", "account_status"],
    )
    return dim.select(
        surrogate_key(F.col("customer_id"), F.col("version")).alias("customer_sk"),
        "customer_id", "version", "customer_tier", "country", "email", "city", "account_status",
        "valid_from", "valid_to", "is_current",
    )


def stock_band(q: Column) -> Column:
    """Stock level: out at 0 or below, low under 10, medium under 30, else high."""
    return (
        F.when(q.isNull(), F.lit(None).cast("string"))
        .when(q <= 0, "out").when(q < 10, "low").when(q < 30, "medium").otherwise("high")
    )


def dim_product(history: DataFrame) -> DataFrame:
    """Product versions, tracking category and unit price."""
    dim = scd2(
        history,
        PRODUCTS,
        {"category": _normalised("category"), "unit_price": F.col("unit_price")},
        ["product_name", "subcategory", "brand", "stock_quantity"],
    )
    return dim.select(
        surrogate_key(F.col("product_id"), F.col("version")).alias("product_sk"),
        "product_id", "version", "category", "unit_price", "product_name", "subcategory", "brand",
        "stock_quantity",
        (F.col("stock_quantity") < 10).alias("is_low_stock"),
        stock_band(F.col("stock_quantity")).alias("stock_band"),
        "valid_from", "valid_to", "is_current",
    )
