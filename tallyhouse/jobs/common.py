"""Shared building blocks of the jobs: curated history, current state, star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contracts import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, EntityContract
from tallyhouse.operators.curate import curate
from tallyhouse.operators.history import current_state
from tallyhouse.operators.scd2 import dim_customer, dim_product
from tallyhouse.operators.star import fact_order_lines
from tallyhouse.sources.tables import read_table


def curated(spark: SparkSession, root: str, contract: EntityContract) -> DataFrame:
    return curate(read_table(spark, root, contract.raw_table), contract)


def current(spark: SparkSession, root: str, contract: EntityContract) -> DataFrame:
    return current_state(curated(spark, root, contract), contract)


def star(spark: SparkSession, root: str) -> DataFrame:
    """The order-line fact built from the raw tables under ``root``."""
    return fact_order_lines(
        current(spark, root, ORDER_ITEMS),
        current(spark, root, ORDERS),
        dim_customer(curated(spark, root, CUSTOMERS)),
        dim_product(curated(spark, root, PRODUCTS)),
    )


def job(fn):
    """Mark a runnable job: applies the session settings the operators rely on."""
    import functools

    from tallyhouse.session import apply_recommended_conf

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        apply_recommended_conf(spark)
        return fn(spark, root, *args, **kwargs)

    return run
