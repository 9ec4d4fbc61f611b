"""Customer marts: attributes, retention, cohorts, RFM segments and churn.

Per-customer measures are plain aggregates with map-side combining, so a
guest-checkout customer with a large share of orders is reduced in every
task. Distinct order counts aggregate (customer, order) first. Quintiles come
from counts of distinct values, so customers are not sorted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import with_equal_buckets
from tallyhouse.session import checkpointed
from tallyhouse.operators.revenue import MONEY, money_sum
from tallyhouse.operators.scd2 import stock_band

PII_COLUMNS = ["email", "first_name", "last_name"]


def _months(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def age_band(age: Column) -> Column:
    """Age band with cuts at 25, 35, 45, 55 and 65."""
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age < 25, "under_25").when(age < 35, "25_34").when(age < 45, "35_44")
        .when(age < 55, "45_54").when(age < 65, "55_64").otherwise("65_plus")
    )


def whole_years(born: Column, on: Column) -> Column:
    """Completed years between two dates."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def customer_attributes(customers: DataFrame, as_of: Column) -> DataFrame:
    from tallyhouse.functions.parse import utc_date

    age = whole_years(F.col("date_of_birth"), as_of)
    return customers.select(
        "customer_id",
        F.datediff(as_of, utc_date(F.col("registration_date"))).cast("int").alias("days_since_signup"),
        age_band(age).alias("customer_age_band"),
        F.lower(F.trim(F.col("customer_tier"))).alias("tier"),
    )


def product_attributes(products: DataFrame) -> DataFrame:
    q = F.col("stock_quantity")
    return products.select("product_id", q, (q < 10).alias("is_low_stock"), stock_band(q).alias("stock_band"))


def restrict_pii(customers: DataFrame) -> DataFrame:
    """Reporting view without personal identifiers (names and email)."""
    return customers.drop(*PII_COLUMNS)


def _customer_facts(fact: DataFrame, as_of: Column) -> DataFrame:
    return fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") <= as_of))


def mart_customer_retention(fact: DataFrame, as_of: Column) -> DataFrame:
    rows = _customer_facts(fact, as_of)
    per = rows.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        money_sum(F.col("line_revenue")).alias("lifetime_value"),
    )
    cohort = F.trunc("first_order_date", "month")
    return per.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        cohort.alias("cohort_month"),
        (_months(as_of) - _months(cohort)).cast("int").alias("months_since_first_order"),
        (F.col("last_order_date") >= F.date_sub(as_of, 30)).alias("is_active_30d"),
        (F.col("last_order_date") >= F.date_sub(as_of, 90)).alias("is_active_90d"),
        "lifetime_value",
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per (cohort month, months since cohort)."""
    months = (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    with_cohort = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    counts = with_cohort.groupBy("cohort_month", (_months(F.col("month")) - _months(F.col("cohort_month"))).cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "month_offset", "active_customers", size.alias("cohort_size"))


def rfm_measures(fact: DataFrame, as_of: Column) -> DataFrame:
    """Recency in days, distinct orders and revenue per customer up to ``as_of``."""
    rows = _customer_facts(fact, as_of)
    per_order = rows.groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("_last"), F.sum("line_revenue").alias("_rev")
    )
    per = per_order.groupBy("customer_id").agg(
        F.max("_last").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum(F.col("_rev")).alias("monetary"),
    )
    return per.select(
        "customer_id",
        F.datediff(as_of, F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "champion")
        .when((r >= 3) & (f >= 3), "loyal")
        .when(r >= 4, "new")
        .when(f >= 3, "at_risk")
        .when(r == 1, "lost")
        .otherwise("regular")
    )


def mart_customer_segments(fact: DataFrame, as_of: Column) -> DataFrame:
    """RFM quintile scores (5 best) and segment per customer."""
    best_first = {
        "rfm_recency_score": F.col("recency_days"), "rfm_frequency_score": -F.col("frequency"), "rfm_monetary_score": -F.col("monetary"),
    }
    m = with_equal_buckets(rfm_measures(fact, as_of), best_first, "customer_id", 5)
    m = m.withColumns({score: (6 - F.col(score)).cast("int") for score in best_first})
    return m.select(
        "customer_id", "recency_days", "frequency", "monetary",
        "rfm_recency_score", "rfm_frequency_score", "rfm_monetary_score",
        rfm_segment(F.col("rfm_recency_score"), F.col("rfm_frequency_score"), F.col("rfm_monetary_score")).alias("rfm_segment"),
    )


def segment_distribution(segments: DataFrame, as_of: Column) -> DataFrame:
    counts = segments.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        as_of.alias("snapshot_date"), "rfm_segment", "customers",
        (F.col("customers") / total).cast("double").alias("share"),
    )


FEATURES = ["rfm_recency_score", "rfm_frequency_score", "rfm_monetary_score"]


def churn_training_set(fact: DataFrame, as_of: Column, horizon_days: int = 90) -> DataFrame:
    """Scores as of ``horizon_days`` earlier, labelled 1 when no order followed.

    The result is checkpointed: the model's optimiser passes over it many times.
    """
    start = F.date_sub(as_of, horizon_days)
    past = mart_customer_segments(fact, start).select("customer_id", *FEATURES)
    recent = (
        fact.where(F.col("customer_id").isNotNull() & (F.col("order_date") > start) & (F.col("order_date") <= as_of))
        .select("customer_id").distinct().withColumn("_ordered", F.lit(1))
    )
    churned = F.when(F.col("_ordered").isNull(), 1.0).otherwise(0.0).alias("churned")
    return checkpointed(past.join(recent, "customer_id", "left").select("customer_id", *FEATURES, churned))


def fit_churn_model(training: DataFrame):
    """Logistic regression (with intercept) on the three RFM scores."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(training)
    return LogisticRegression(featuresCol="features", labelCol="churned", fitIntercept=True, maxIter=50).fit(assembled)


def score_churn(model, segments: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(segments.select("customer_id", *FEATURES))
    scored = model.transform(assembled)
    return scored.select(
        "customer_id", *FEATURES, vector_to_array("probability").getItem(1).alias("churn_risk_score")
    )


def churn_scores(fact: DataFrame, as_of: Column, horizon_days: int = 90) -> DataFrame:
    """Train on scores ``horizon_days`` back and score every current customer.

    The fact feeds three aggregations here, so it is checkpointed once.
    """
    fact = checkpointed(fact)
    model = fit_churn_model(churn_training_set(fact, as_of, horizon_days))
    return score_churn(model, mart_customer_segments(fact, as_of))


def churn_scorecard(scores: DataFrame, threshold: float = 0.7) -> DataFrame:
    agg = scores.agg(
        F.count(F.lit(1)).alias("customers_scored"),
        F.count_if(F.col("churn_risk_score") > threshold).alias("high_risk_customers"),
    )
    return agg.select(
        "customers_scored",
        "high_risk_customers",
        F.when(F.col("customers_scored") > 0, F.col("high_risk_customers") / F.col("customers_scored"))
        .otherwise(0.0).cast("double").alias("high_risk_share"),
    )


def highest_churn_risk(scores: DataFrame, k: int = 20) -> DataFrame:
    """Top k scores, ties by customer id; the limit is the report's purpose."""
    order = [F.col("churn_risk_score").desc(), F.col("customer_id").asc()]
    top = scores.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_id", "churn_risk_score"
    )


PROMPT_TEMPLATE = (
    "You are a retail analyst. In 2 sentences, summarise this customer: "
    "Segment: %s, LTV: $%s, Loyalty tier: %s"
)


def customer_narratives(
    segments: DataFrame,
    retention: DataFrame,
    customers: DataFrame,
    generate: Callable[[list[str]], list[str]] | None = None,
) -> DataFrame:
    """Analyst prompt and a two-sentence summary per segmented customer.

    Without ``generate`` the summary is a fixed template. With it, prompts are
    sent in Arrow batches through ``mapInPandas``; ``generate`` maps a list of
    prompts to a list of summaries (for example a call to the caller's model
    with temperature 0.2 and at most 100 output tokens).
    """
    tiers = customers.select("customer_id", F.lower(F.trim(F.col("customer_tier"))).alias("_tier"))
    base = (
        segments.select("customer_id", "rfm_segment")
        .join(retention.select("customer_id", "lifetime_value"), "customer_id", "left")
        .join(tiers, "customer_id", "left")
    )
    tier = F.coalesce(F.col("_tier"), F.lit("unknown"))
    ltv_text = F.coalesce(F.col("lifetime_value"), F.lit(0).cast(MONEY)).cast("string")
    rows = base.select(
        "customer_id",
        "rfm_segment",
        "lifetime_value",
        tier.alias("customer_tier"),
        F.format_string(PROMPT_TEMPLATE, F.col("rfm_segment"), ltv_text, tier).alias("prompt"),
        F.format_string(
            "This %s customer has a lifetime value of $%s. Their loyalty tier is %s.",
            F.col("rfm_segment"), ltv_text, tier,
        ).alias("ai_generated_summary"),
    )
    if generate is None:
        return rows

    def run(batches):
        for pdf in batches:
            out = generate(list(pdf["prompt"]))
            pdf["ai_generated_summary"] = [o if o else d for o, d in zip(out, pdf["ai_generated_summary"])]
            yield pdf

    return rows.mapInPandas(run, rows.schema)


def fulfillment_performance(orders: DataFrame) -> DataFrame:
    """Delivery against the promised date per fulfillment center and order month.

    Orders with both an estimated and an actual delivery date count as
    delivered; delay is actual minus estimated in days (negative is early).
    """
    delivered = orders.where(
        F.col("estimated_delivery_date").isNotNull() & F.col("actual_delivery_date").isNotNull()
    )
    delay = F.datediff("actual_delivery_date", "estimated_delivery_date")
    from tallyhouse.functions.parse import utc_date

    month = F.trunc(utc_date(F.col("order_date")), "month")
    return delivered.groupBy(
        F.coalesce(F.col("fulfillment_center"), F.lit("unknown")).alias("fulfillment_center"),
        month.alias("order_month"),
    ).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(delay).cast("double").alias("avg_delay_days"),
        (F.count_if(delay > 0) / F.count(F.lit(1))).cast("double").alias("late_share"),
    )
