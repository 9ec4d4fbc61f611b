"""Data-quality jobs over the curated history and current state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contracts import ENTITIES, ORDER_ITEMS
from tallyhouse.jobs.common import job, curated, current
from tallyhouse.operators import curate, quality as q
from tallyhouse.functions.parse import utc_timestamp_literal
from tallyhouse.plans.replay import replay_loads
from tallyhouse.plans.store import Store
from tallyhouse.session import checkpointed, work_dir
from tallyhouse.sources.tables import read_table


def _histories(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: curated(spark, root, contract) for name, contract in ENTITIES.items()}


def _current(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: current(spark, root, contract) for name, contract in ENTITIES.items()}


@job
def null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows without a key."""
    return reduce(DataFrame.unionByName, (
        q.null_key_rows(curated(spark, root, contract), contract).select(
            F.lit(name).alias("assertion_name"), "source_file", "load_date", q.row_json(contract).alias("row_json")
        )
        for name, contract in q.NULL_KEYS.items()
    ))


@job
def predicate_violations(spark: SparkSession, root: str) -> DataFrame:
    """Current rows with an amount, quantity or price that cannot be."""
    return reduce(DataFrame.unionByName, (
        current(spark, root, contract).where(condition).select(
            F.lit(name).alias("assertion_name"), F.col(contract.key).alias("entity_key"), F.col(value).cast("double").alias("value")
        )
        for name, (contract, value, condition) in q.FORBIDDEN.items()
    ))


@job
def reference_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Current rows that name no current parent."""
    rows = _current(spark, root)
    return reduce(DataFrame.unionByName, (
        q.orphans(rows[child.name], fk, rows[parent.name], parent.key).select(
            F.lit(name).alias("assertion_name"), F.col(child.key).alias("child_key"), F.col(fk).alias("missing_key")
        )
        for name, (child, fk, parent) in q.REFERENCES.items()
    ))


@job
def duplicate_items(spark: SparkSession, root: str) -> DataFrame:
    return q.duplicate_keys(curated(spark, root, ORDER_ITEMS), "order_item_id")


@job
def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    # Orders, customers and products are also the parents that others are checked against.
    return q.quality_scores({name: checkpointed(df) for name, df in _current(spark, root).items()})


@job
def failure_records(spark: SparkSession, root: str, run_id: str = "quality-run", execution_time: str = "2026-01-01") -> DataFrame:
    """Record every failed assertion in the governance log of a new warehouse folder and return what it holds."""
    histories = _histories(spark, root)
    rows = {name: checkpointed(df) for name, df in _current(spark, root).items()}
    results = checkpointed(q.assertion_results(histories, rows))
    store = Store(spark, work_dir(spark, "quality"))
    return store.append_quality_failures(q.failure_records(results, histories, rows, run_id, utc_timestamp_literal(execution_time)), run_id)


@job
def rejected_values(spark: SparkSession, root: str) -> DataFrame:
    """Values lost in typing per entity, stored day and column, so that drifting formats are noticed."""
    return reduce(DataFrame.unionByName, (curate.rejected_values(read_table(spark, root, c.raw_table), c) for c in ENTITIES.values()))


@job
def late_parents(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose parent came later than they did, apart from those whose parent never came."""
    histories = _histories(spark, root)
    return reduce(DataFrame.unionByName, (
        q.late_parents(histories[c.name], c, fk, histories[parent], ENTITIES[parent])
        for c in ENTITIES.values() for fk, parent in c.references
    ))


@job
def load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows processed and keys inserted, updated and deleted by every load of every entity; each load is also logged."""
    return replay_loads(Store(spark, work_dir(spark, "replay")), {name: read_table(spark, root, c.raw_table) for name, c in ENTITIES.items()})


@job
def assertion_history(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every assertion after each stored day; failed ones are also logged, one folder a day."""
    histories = {name: checkpointed(df) for name, df in _histories(spark, root).items()}
    raw_days = (read_table(spark, root, c.raw_table).select(F.to_date("load_date").alias("load_date")) for c in ENTITIES.values())
    days = reduce(DataFrame.unionByName, raw_days).distinct()
    counts = checkpointed(q.assertion_history(days, histories))
    failed = counts.where("failed_row_count > 0").select(
        F.concat_ws("-", "load_date", "assertion_name").alias("assertion_id"), "assertion_name", "failed_row_count", "total_row_count",
        F.current_timestamp().alias("execution_time"), "load_date",
    )
    failed.write.mode("overwrite").partitionBy("load_date").parquet(f"{work_dir(spark, 'assertion-history')}/quality_failures")
    return counts
