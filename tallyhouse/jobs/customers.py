"""Jobs over customers and products: attributes, retention, segments, churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contracts import CUSTOMERS, PRODUCTS
from tallyhouse.jobs.common import job, current, star
from tallyhouse.operators import customers as ops
from tallyhouse.session import checkpointed

AS_OF = "2025-12-31"


def _day(text: str):
    return F.to_date(F.lit(text))


@job
def customer_attributes(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return ops.customer_attributes(current(spark, root, CUSTOMERS), _day(as_of))


@job
def product_attributes(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_attributes(current(spark, root, PRODUCTS))


@job
def reporting_customers(spark: SparkSession, root: str) -> DataFrame:
    return ops.restrict_pii(current(spark, root, CUSTOMERS))


@job
def customer_retention(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return ops.mart_customer_retention(star(spark, root), _day(as_of))


@job
def cohorts(spark: SparkSession, root: str) -> DataFrame:
    return ops.cohort_retention(star(spark, root))


@job
def customer_segments(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return ops.mart_customer_segments(star(spark, root), _day(as_of))


@job
def segment_mix(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return ops.segment_distribution(customer_segments(spark, root, as_of), _day(as_of))


@job
def churn_risk(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return ops.churn_scores(star(spark, root), _day(as_of))


@job
def churn_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return ops.churn_scorecard(churn_risk(spark, root, as_of))


@job
def churn_watchlist(spark: SparkSession, root: str, as_of: str = AS_OF, k: int = 20) -> DataFrame:
    return ops.highest_churn_risk(churn_risk(spark, root, as_of), k)


@job
def narratives(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    fact = checkpointed(star(spark, root))
    return ops.customer_narratives(
        ops.mart_customer_segments(fact, _day(as_of)),
        ops.mart_customer_retention(fact, _day(as_of)),
        current(spark, root, CUSTOMERS),
    )


@job
def fulfillment(spark: SparkSession, root: str) -> DataFrame:
    """Delivery delay and late share per fulfillment center and month, from current orders."""
    from tallyhouse.contracts import ORDERS

    return ops.fulfillment_performance(current(spark, root, ORDERS))

