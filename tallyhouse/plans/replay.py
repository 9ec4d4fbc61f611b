"""Replay stored loads: what each one changed, and a log row for each.

What a load changed depends only on rows stored up to its day, so results of
earlier days stay true when new days come. They are kept in the warehouse under
``load_changes``, and a later run only computes days that it lacks. The log rows
are derived from that table, so a run that stopped between the two is made up for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts import ENTITIES, EntityContract
from tallyhouse.operators.curate import curate
from tallyhouse.operators.history import by_stored_day, load_changes
from tallyhouse.plans.store import Store
from tallyhouse.session import checkpointed

CHANGES = ["entity_type", "load_date", "load_type", "rows_processed", "keys_inserted", "keys_updated", "keys_deleted", "live_keys"]


def _measured(raw: DataFrame, contract: EntityContract) -> DataFrame:
    """Changes of each load with its bytes, and its part of the time taken by its share of them."""
    started = dt.datetime.now()
    text = F.octet_length(F.concat_ws(",", *(c for c in contract.names if c in raw.columns))) + 1
    sizes = by_stored_day(raw).agg(F.sum(text).alias("bytes_processed")).withColumnRenamed("load_date", "_day")
    changes = load_changes(raw, curate(raw, contract), contract)
    done = checkpointed(changes.join(sizes, F.col("load_date").eqNullSafe(F.col("_day"))).drop("_day"))
    completed = dt.datetime.now()
    share = F.col("bytes_processed") / F.lit(max(1, done.agg(F.sum("bytes_processed")).first()[0] or 0))
    return done.withColumns({
        "duration_seconds": share * (completed - started).total_seconds(), "started_at": F.lit(started), "completed_at": F.lit(completed),
    })


def replay_loads(store: Store, raws: dict[str, DataFrame]) -> DataFrame:
    """One row per entity and stored day with what that load changed; each load has one ingestion log row.

    ``raws`` holds all stored rows of each entity. Loads that the warehouse of
    ``store`` knows from an earlier call are neither computed nor logged again.
    """
    for name, raw in raws.items():
        if store.exists("load_changes"):
            known = store.spark.read.schema("entity_type string, load_date date").parquet(store.path("load_changes"))
            known = known.where(F.col("entity_type") == name).select(F.col("load_date").alias("_day"))
            days = by_stored_day(raw).agg(F.count(F.lit(1)))
            if days.join(known, F.col("load_date").eqNullSafe(F.col("_day")), "left_anti").isEmpty():
                continue
        # A null day is a load of its own, which a plain join on the key would never find.
        rows = _measured(raw, ENTITIES[name]).withColumn(
            "run_id", F.concat(F.lit("replay-"), F.coalesce(F.col("load_date").cast("string"), F.lit("undated")))
        )
        store.append_once(rows, "load_changes", "entity_type", "run_id")
    done = store.spark.read.parquet(store.path("load_changes"))
    store.append_once(
        done.select(
            F.concat(F.lit("replay_"), "entity_type").alias("pipeline_name"), "entity_type", "load_type", "rows_processed", "bytes_processed",
            "duration_seconds", F.lit("SUCCESS").alias("status"), "started_at", "completed_at", F.lit(None).cast("string").alias("error_message"),
            "run_id", F.col("load_date").cast("timestamp").alias("arrived_at"),
        ),
        "ingestion_log", "pipeline_name", "run_id",
    )
    return done.select(*CHANGES)
