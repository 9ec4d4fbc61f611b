"""Warehouse refreshes: full rebuild, one-day delta refresh, incremental load
and the incremental type-2 customer merge.

Every function takes the raw tables as DataFrames and a ``Store`` (the
shared warehouse folder) and writes through it; nothing overwrites its
input. The model layer (dimensions, fact, marts) is recomputed from the
curated history, which is also what makes late files land in the right
place: ordering is by effective time, not by arrival.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts import ENTITIES, EntityContract
from tallyhouse.functions.parse import utc_date
from tallyhouse.operators import customers as cust
from tallyhouse.operators import quality, revenue, scd2, star
from tallyhouse.operators.curate import curated_columns
from tallyhouse.operators.history import current_state
from tallyhouse.plans.store import Store, new_run_id
from tallyhouse.session import checkpointed

LOAD_COLUMNS = ("_loaded_at", "_run_id", "_attempt_id", "_cull_id")
LOAD_ORDER = ["customers", "products", "orders", "order_items"]
# Columns of current rows that order lines are made of, besides keys and references.
LINE_COLUMNS = {"orders": ("order_date", "total_amount"), "order_items": ("quantity", "unit_price_at_purchase")}
# So many keys are sent to the rows that they select; with more, both sides are shuffled.
FEW_KEYS = 1_000_000


def curate_history(raws: Mapping[str, DataFrame], store: Store, run_id: str | None = None) -> DataFrame:
    """Load every not-yet-loaded raw file of the four entities, in load order.

    Returns one row per (entity, source_file) loaded so far: a rerun loads
    nothing new and returns the same counts.
    """
    run_id = run_id or new_run_id()
    for name in LOAD_ORDER:
        store.load(raws[name], ENTITIES[name], run_id)
    # A file that arrived in parts has a row for each load that brought some.
    return store.ledger().groupBy("entity", "source_file", "load_type", "load_date").agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("loaded_rows").alias("loaded_rows")
    )


def _histories(store: Store) -> dict[str, DataFrame]:
    return {name: store.curated(ENTITIES[name]).drop(*LOAD_COLUMNS) for name in LOAD_ORDER}


def current_states(histories: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The current state of each entity, stored once, with the columns that the assertions and the model need."""
    out = {}
    for name, history in histories.items():
        contract = ENTITIES[name]
        used = {contract.key, *(c for c, _ in contract.references), *quality.USED.get(name, ()), *LINE_COLUMNS.get(name, ())}
        out[name] = checkpointed(current_state(history, contract, [c for c in contract.names if c in used]))
    return out


def run_assertions(
    histories: Mapping[str, DataFrame], store: Store, run_id: str, execution_time: Column, current: Mapping[str, DataFrame] | None = None
) -> tuple[DataFrame, bool]:
    """Run the ten assertions; record failures; return results and whether all passed."""
    current = current or current_states(histories)
    results = checkpointed(quality.assertion_results(histories, current))
    passed = results.where(~F.col("passed")).isEmpty()
    if not passed:
        store.append_quality_failures(quality.failure_records(results, histories, current, run_id, execution_time), run_id)
    return results, passed


def build_model(
    histories: Mapping[str, DataFrame], store: Store, run_id: str, as_of: Column, current: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Dimensions, date spine, fact and marts, each published as a new version.

    ``histories`` must be those of ``store``, and ``current`` their current states:
    every load in its ledger counts as contained in the new version.
    """
    loads = checkpointed(store.pending_loads())
    dim_c = store.publish(scd2.dim_customer(histories["customers"]), "dim_customer", run_id)
    dim_p = store.publish(scd2.dim_product(histories["products"]), "dim_product", run_id)
    orders = histories["orders"]
    store.publish(star.dim_date(orders.select(utc_date(F.col("order_date")).alias("d"))), "dim_date", run_id)
    fact = store.publish_days(star.fact_order_lines(current["order_items"], current["orders"], dim_c, dim_p), "fact_order_lines", run_id)
    mart = store.publish_days(revenue.mart_revenue(fact), "mart_revenue", run_id)
    store.publish(cust.mart_customer_retention(fact, as_of), "mart_customer_retention", run_id)
    store.publish(cust.mart_customer_segments(fact, as_of), "mart_customer_segments", run_id)
    store.record_model(run_id, loads)
    return {"fact": fact, "mart_revenue": mart}


MART_COLUMNS = ["order_date", "region", "product_category", "total_revenue", "order_count", "avg_order_value", "revenue_wow_pct"]


def refresh_warehouse(
    raws: Mapping[str, DataFrame], store: Store, block: bool = True, as_of: str = "2025-12-31", run_id: str | None = None
) -> DataFrame:
    """Full refresh; returns the revenue mart, or no rows when blocked by a failed assertion."""
    run_id = run_id or new_run_id()
    curate_history(raws, store, run_id)
    histories = _histories(store)
    current = current_states(histories)
    _, passed = run_assertions(histories, store, run_id, F.current_timestamp(), current)
    if block and not passed:
        return store.spark.createDataFrame([], "order_date date, region string, product_category string, "
                                                 "total_revenue decimal(18,2), order_count bigint, "
                                                 "avg_order_value double, revenue_wow_pct double")
    model = build_model(histories, store, run_id, F.to_date(F.lit(as_of)), current)
    return model["mart_revenue"].select(*MART_COLUMNS)


def raw_for_day(raw: DataFrame, run_date: str, before: bool = False) -> DataFrame:
    """Raw rows stored on ``run_date`` (or before it); a partition filter on the scan."""
    return raw.where(F.col("load_date") < run_date) if before else raw.where(F.col("load_date") == run_date)


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def _touched(rows: DataFrame, key: str) -> DataFrame:
    """The distinct keys of ``rows``, stored once; a few are broadcast, so what they select isn't shuffled."""
    keys = checkpointed(_keys(rows, key))
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def _naming(lines: DataFrame, touched: Mapping[str, DataFrame]) -> DataFrame:
    """Lines with a key in ``touched``, which has distinct keys by column."""
    marked = lines
    for column, keys in touched.items():
        marked = marked.join(keys.withColumn(f"_{column}", F.lit(True)), column, "left")
    return marked.where(F.coalesce(*(f"_{c}" for c in touched)).isNotNull()).select(*lines.columns)


LINE_VALUES = ["order_id", "order_date", "region", "product_category", "line_revenue"]


def _changed_lines(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """``(old, new, revenue)``: dates of fact lines that differ, and whether the revenue mart depends on the difference."""
    rest = [c for c in new_lines.columns if c != "order_item_id"]

    def packed(lines: DataFrame, name: str) -> DataFrame:
        return lines.select("order_item_id", F.struct(*rest).alias(name))

    both = packed(old_lines, "old").join(packed(new_lines, "new"), "order_item_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    dates = [F.when(F.col(side).isNotNull(), F.struct(F.col(f"{side}.order_date").alias("order_date"))).alias(side) for side in ("old", "new")]
    old, new = (F.struct(*(F.col(f"{side}.{c}") for c in LINE_VALUES)) for side in ("old", "new"))
    return both.select(*dates, (~old.eqNullSafe(new)).alias("revenue"))


def _dates(changed: DataFrame) -> DataFrame:
    """The order dates, a missing one included, of changed lines before and after."""
    return changed.select(F.explode(F.array_compact(F.array("old", "new"))).alias("d")).select("d.order_date").distinct()


def _on(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows whose order date is in ``days``, which has one row per date at most."""
    days = days.select(F.col("order_date").alias("_day"))
    return rows.join(F.broadcast(days), rows["order_date"].eqNullSafe(days["_day"]), "left_semi")


def refresh_affected(store: Store, run_id: str, loads: DataFrame, as_of: Column, current: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Rebuild only what the rows of ``loads`` (``attempt_id``) can change; ``current`` has the current states.

    Dimensions: keys touched by the new rows are rebuilt from their full
    history; other versions are kept. Fact: lines whose item, order,
    customer or product was touched are rebuilt. Only the order dates of lines
    that came out different are written anew, in the fact and in the mart,
    there with the dates a week later (their week-on-week change); files of
    other dates stay. The touched keys of a usual load are few and are sent to
    the rows, so neither the history nor the fact is shuffled to find them.
    """
    hist = _histories(store)
    arrived = F.broadcast(loads.select(F.col("attempt_id").alias("_attempt_id")))
    new = {n: store.curated(ENTITIES[n]).join(arrived, "_attempt_id", "left_semi") for n in LOAD_ORDER}
    t_cust = _touched(new["customers"], "customer_id")
    t_prod = _touched(new["products"], "product_id")
    t_order = _touched(new["orders"], "order_id")

    def merged_dim(name, build, history, touched, key):
        old = store.model(name)
        rebuilt = build(history.join(touched, key, "left_semi"))
        return store.publish(old.join(touched, key, "left_anti").unionByName(rebuilt), name, run_id)

    dim_c = merged_dim("dim_customer", scd2.dim_customer, hist["customers"], t_cust, "customer_id")
    dim_p = merged_dim("dim_product", scd2.dim_product, hist["products"], t_prod, "product_id")

    old_fact = store.dated_model("fact_order_lines")
    items_h, orders_h = hist["order_items"], hist["orders"]
    of_orders = items_h.join(t_order, "order_id", "left_semi").select("order_item_id")
    t_item = _touched(new["order_items"].select("order_item_id").unionByName(of_orders), "order_item_id")
    old_lines = checkpointed(_naming(old_fact, {"order_item_id": t_item, "order_id": t_order, "customer_id": t_cust, "product_id": t_prod}))
    affected_items = _touched(t_item.unionByName(old_lines.select("order_item_id")), "order_item_id")
    items_now = current["order_items"].join(affected_items, "order_item_id", "left_semi")
    orders_now = current["orders"].join(_keys(items_now, "order_id"), "order_id", "left_semi")
    rebuilt = checkpointed(star.fact_order_lines(items_now, orders_now, dim_c, dim_p))
    changed = checkpointed(_changed_lines(old_lines, rebuilt))
    days = checkpointed(_dates(changed))
    kept = _on(old_fact, days).join(affected_items, "order_item_id", "left_anti")
    store.publish_days(kept.unionByName(_on(rebuilt, days)), "fact_order_lines", run_id, days)
    fact = store.dated_model("fact_order_lines", run_id)

    # The mart's dates and those a week later, whose week-on-week change rests on them.
    redo = _dates(changed.where("revenue")).where("order_date IS NOT NULL")
    redo = checkpointed(redo.select(F.explode(F.array("order_date", F.date_add("order_date", 7))).alias("order_date")).distinct())
    needed = redo.unionByName(redo.select(F.date_sub("order_date", 7).alias("order_date"))).distinct()
    store.publish_days(_on(revenue.mart_revenue(_on(fact, needed)), redo), "mart_revenue", run_id, redo)
    mart = store.dated_model("mart_revenue", run_id)
    store.publish(star.dim_date(orders_h.select(utc_date(F.col("order_date")).alias("d"))), "dim_date", run_id)
    store.publish(cust.mart_customer_retention(fact, as_of), "mart_customer_retention", run_id)
    store.publish(cust.mart_customer_segments(fact, as_of), "mart_customer_segments", run_id)
    store.record_model(run_id, loads)
    return {"fact": fact, "mart_revenue": mart, "affected_dates": redo}


def refresh_pending(store: Store, as_of: str) -> dict[str, DataFrame] | None:
    """Rerun the assertions and bring the model up to date with every load that it lacks.

    The first refresh waits until all four entities have rows. Returns the
    tables of ``build_model`` or ``refresh_affected``, or None if nothing is pending.
    """
    if not all(store.exists("curated", name) for name in LOAD_ORDER):
        return None
    loads = checkpointed(store.pending_loads())
    if loads.isEmpty():
        return None
    run_id, day = new_run_id(), F.to_date(F.lit(as_of))
    histories = _histories(store)
    current = current_states(histories)
    run_assertions(histories, store, run_id, F.current_timestamp(), current)
    if store.exists("model_loads"):
        return refresh_affected(store, run_id, loads, day, current)
    return build_model(histories, store, run_id, day, current)


def delta_refresh(
    raws: Mapping[str, DataFrame], store: Store, run_date: str, as_of: str = "2025-12-31"
) -> DataFrame:
    """Load one day's files into an existing warehouse and refresh what they touch.

    Only the ``run_date`` partitions of the raw rows are read, and files
    already loaded are skipped. The refresh covers every load that the model
    lacks, so a run that stopped between loading and refreshing is made up for
    by the next one. With nothing new, nothing is written.
    """
    curate_history({n: raw_for_day(r, run_date) for n, r in raws.items()}, store)
    refresh_pending(store, as_of)
    return store.dated_model("mart_revenue").select(*MART_COLUMNS)


def refresh_revenue_dates(
    raws: Mapping[str, DataFrame], store: Store, run_date: str, as_of: str = "2025-12-31"
) -> DataFrame:
    """``delta_refresh``, but returns only the mart rows of dates that the day's files affect."""
    curate_history({n: raw_for_day(r, run_date) for n, r in raws.items()}, store)
    model = refresh_pending(store, as_of)
    if model is None:
        return store.dated_model("mart_revenue").select(*MART_COLUMNS).where("false")
    mart = model["mart_revenue"].select(*MART_COLUMNS)
    return mart.join(model["affected_dates"], "order_date", "left_semi") if "affected_dates" in model else mart


def incremental_load(raw: DataFrame, contract: EntityContract, store: Store, run_date: str | None, full: bool = False) -> DataFrame:
    """Load one day's change files (or, with ``full``, everything not yet loaded).

    Returns the curated rows this run appended.
    """
    run_id = new_run_id()
    rows = raw if full else raw.where((F.col("load_type") == "delta") & (F.col("load_date") == run_date))
    store.load(rows, contract, run_id)
    appended = store.curated(contract).where(F.col("_run_id") == run_id)
    return appended.select(*curated_columns(contract))


def merge_dimension(
    existing: DataFrame, history: DataFrame, day_rows: DataFrame, build: Callable[[DataFrame], DataFrame], key: str
) -> DataFrame:
    """Merge one day's rows into an existing type-2 dimension.

    ``build`` makes the dimension from curated history. Only keys touched that
    day are rebuilt, from their full history (a semi join on the touched
    keys), so a late row whose effective time falls inside old versions splits
    and renumbers them exactly as a rebuild would; untouched keys keep their
    rows, and surrogate keys of unchanged (key, version) pairs stay the same
    because they hash the pair.
    """
    touched = _keys(day_rows, key)
    rebuilt = build(history.unionByName(day_rows).join(touched, key, "left_semi"))
    return existing.join(touched, key, "left_anti").unionByName(rebuilt)
