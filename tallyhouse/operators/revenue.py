"""Revenue marts: daily revenue by region and category, trends and movers.

Distinct order counts use two aggregation levels, (day, region, category,
order) then (day, region, category), both with map-side partial aggregation,
instead of an exact distinct that expands every row. Week-on-week change
reads the row exactly seven calendar days earlier through a range frame, so
missing days are never mistaken for the previous week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parse import utc_midnight

MONEY = "decimal(18,2)"
MART_KEYS = ["order_date", "region", "product_category"]


def money_sum(c: Column) -> Column:
    """Sum as money; 0.00 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0)).try_cast(MONEY)


def pct_change(current: Column, prior: Column) -> Column:
    """100 x (current - prior) / prior; null when prior is null or zero."""
    return F.when(prior != 0, (current - prior).cast("double") * 100.0 / prior.cast("double"))


def _with_prior(daily: DataFrame, value: str, prior_name: str) -> DataFrame:
    """Add the value of the same region and category exactly seven days earlier.

    A range frame of [-7, -7] days over the day number finds that row or
    nothing, so missing days never shift the comparison. The window is
    partitioned by (region, category): a partition holds at most one row per
    calendar day.
    """
    day = F.unix_date("order_date")
    week_ago = Window.partitionBy("region", "product_category").orderBy(day).rangeBetween(-7, -7)
    return daily.withColumn(prior_name, F.first(value).over(week_ago))


def mart_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders, average order value and week-on-week change."""
    per_order = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(*MART_KEYS, "order_id")
        .agg(F.sum("line_revenue").alias("_rev"))
    )
    daily = per_order.groupBy(*MART_KEYS).agg(
        money_sum(F.col("_rev")).alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )
    with_prior = _with_prior(daily, "total_revenue", "_prior")
    return with_prior.select(
        *MART_KEYS,
        "total_revenue",
        "order_count",
        (F.col("total_revenue").cast("double") / F.col("order_count")).alias("avg_order_value"),
        pct_change(F.col("total_revenue"), F.col("_prior")).alias("revenue_wow_pct"),
    )


def revenue_wow(daily: DataFrame) -> DataFrame:
    """Each day's revenue against exactly seven calendar days earlier."""
    base = daily.select(*MART_KEYS, "total_revenue")
    with_prior = _with_prior(base, "total_revenue", "prior_revenue")
    return with_prior.select(
        *MART_KEYS,
        "total_revenue",
        "prior_revenue",
        pct_change(F.col("total_revenue"), F.col("prior_revenue")).alias("wow_pct"),
    )


GRAINS = {
    "day": lambda d: d,
    "week": lambda d: F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int")),
    "month": lambda d: F.trunc(d, "month"),
}


def revenue_trend(mart: DataFrame, grains: tuple[str, ...] = ("day", "week", "month")) -> DataFrame:
    """Revenue per period and region, plus an 'ALL' row per period.

    One pass over the mart emits a row per grain; ``rollup`` on
    (grain, period, region) then yields the region rows and their totals in
    one aggregation, and the coarser levels are dropped.
    """
    d = F.col("order_date")
    per_grain = F.explode(
        F.array(*[F.struct(F.lit(g).alias("grain"), GRAINS[g](d).alias("period_start")) for g in grains])
    )
    stacked = mart.select(per_grain.alias("_g"), "region", "total_revenue").select(
        "_g.grain", "_g.period_start", "region", "total_revenue"
    )
    rolled = stacked.rollup("grain", "period_start", "region").agg(
        F.sum("total_revenue").alias("_rev"), F.grouping_id().alias("_gid")
    )
    return rolled.where(F.col("_gid") <= 1).select(
        "grain",
        "period_start",
        F.when(F.col("_gid") == 1, F.lit("ALL")).otherwise(F.col("region")).alias("region"),
        F.col("_rev").try_cast(MONEY).alias("revenue"),
    )


def top_movers(mart: DataFrame, as_of: Column, k: int = 5) -> DataFrame:
    """The k largest week-on-week revenue changes by region and by category.

    Two windows of seven days end at ``as_of``. The candidate set is one row
    per region or category value, so the final ordering and limit run on a
    small, bounded table.
    """
    d = F.col("order_date")
    current = (d > F.date_sub(as_of, 7)) & (d <= as_of)
    prior = (d > F.date_sub(as_of, 14)) & (d <= F.date_sub(as_of, 7))
    windowed = mart.where(current | prior).select(
        F.when(current, F.col("total_revenue")).alias("_cur"),
        F.when(prior, F.col("total_revenue")).alias("_pri"),
        "region",
        "product_category",
    )
    unpivoted = windowed.select(
        "_cur",
        "_pri",
        F.explode(
            F.array(
                F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
                F.struct(F.lit("product_category").alias("dimension"), F.col("product_category").alias("value")),
            )
        ).alias("_dv"),
    ).select("_cur", "_pri", "_dv.dimension", "_dv.value")
    cands = unpivoted.groupBy("dimension", "value").agg(
        money_sum(F.col("_cur")).alias("current_revenue"),
        money_sum(F.col("_pri")).alias("prior_revenue"),
    )
    change = (F.col("current_revenue") - F.col("prior_revenue")).try_cast(MONEY)
    scored = cands.withColumn("change", change).withColumn(
        "change_pct", pct_change(F.col("current_revenue"), F.col("prior_revenue"))
    )
    ranked = scored.orderBy(F.abs("change").desc(), "dimension", "value").limit(k)
    narrative = F.format_string(
        "%s %s revenue changed by %s (%s%%) week on week",
        F.col("dimension"),
        F.col("value"),
        F.col("change").cast("string"),
        F.coalesce(F.format_number("change_pct", 1), F.lit("n/a")),
    )
    return ranked.select(
        F.row_number().over(Window.orderBy(F.abs("change").desc(), "dimension", "value")).cast("int").alias("rank"),
        F.lit("top_mover").alias("insight_type"),
        "dimension",
        "value",
        "current_revenue",
        "prior_revenue",
        "change",
        "change_pct",
        narrative.alias("narrative"),
        utc_midnight(as_of).alias("generated_at"),
    )


def insight_rows(movers: DataFrame, persona: str = "analyst") -> DataFrame:
    """``ai_insights`` records for the movers: narrative plus supporting metrics as JSON."""
    metrics = F.to_json(F.struct("dimension", "value", "current_revenue", "prior_revenue", "change", "change_pct", "rank"))
    return movers.select(
        F.sha2(F.concat_ws("|", F.col("generated_at").cast("string"), "dimension", "value"), 256).substr(1, 32).alias("insight_id"),
        "insight_type",
        "narrative",
        metrics.alias("supporting_metrics"),
        "generated_at",
        F.lit(persona).alias("target_persona"),
        F.lit(None).cast("double").alias("confidence_score"),
    )


def explain_change(fact: DataFrame, as_of: Column) -> DataFrame:
    """Revenue of the last seven days against the seven before, split by cause.

    ``order_effect`` is what the change in the number of orders would have
    made at the earlier value per order, ``value_effect`` the rest; both are
    null without earlier orders.
    """
    current = F.col("order_date") > F.date_sub(as_of, 7)
    per_order = (
        fact.where((F.col("order_date") > F.date_sub(as_of, 14)) & (F.col("order_date") <= as_of))
        .groupBy("region", "product_category", current.alias("current"), "order_id")
        .agg(money_sum(F.col("line_revenue")).alias("value"))
    )

    def part(now: bool, what: Column) -> Column:
        return F.when(F.col("current") == now, what)

    sums = per_order.groupBy("region", "product_category").agg(
        money_sum(part(True, F.col("value"))).alias("current_revenue"),
        money_sum(part(False, F.col("value"))).alias("prior_revenue"),
        F.count_distinct(part(True, F.col("order_id"))).alias("current_orders"),
        F.count_distinct(part(False, F.col("order_id"))).alias("prior_orders"),
    )
    value = F.col("prior_revenue").cast("double") / F.nullif("prior_orders", F.lit(0))
    return sums.select(
        "region", "product_category", "current_revenue", "prior_revenue",
        (F.col("current_revenue") - F.col("prior_revenue")).cast(MONEY).alias("change"),
        "current_orders", "prior_orders",
        ((F.col("current_orders") - F.col("prior_orders")) * value).alias("order_effect"),
        (F.col("current_revenue").cast("double") - F.col("current_orders") * value).alias("value_effect"),
    )


def revenue_by_source(history: DataFrame, live_items: DataFrame, fact: DataFrame) -> DataFrame:
    """What of today's revenue rests on each stored order item file.

    ``history`` has all curated item rows, ``live_items`` the current items
    with the file of their winning row.
    """
    loaded = history.groupBy("source_file").agg(F.count("*").alias("loaded_rows"))
    lines = fact.select("order_item_id", "order_date", "line_revenue", F.lit(1).alias("in_fact"))
    live = (
        live_items.select("order_item_id", "source_file")
        .join(lines, "order_item_id", "left")
        .groupBy("source_file")
        .agg(
            F.count("*").alias("live_items"), F.count("in_fact").alias("fact_lines"), money_sum(F.col("line_revenue")).alias("revenue"),
            F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        )
    )
    nothing = {"live_items": 0, "fact_lines": 0}
    return loaded.join(live, "source_file", "left").fillna(nothing).select(
        "source_file", "loaded_rows", "live_items", "fact_lines",
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"), "first_order_date", "last_order_date",
    )
