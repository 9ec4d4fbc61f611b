"""Current state from an append-only history.

Both operators pick one row per key with ``max`` over a struct whose leading
fields are the ordering. That is a plain aggregate: Spark combines map-side
before the shuffle, so a key holding a large share of the rows is reduced in
every task instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.contracts import EntityContract
from tallyhouse.functions.parse import clean_sql, parse_sql, utc_midnight
from tallyhouse.operators.curate import has_content


def effective_time() -> Column:
    """When a row takes effect: its batch time, or its load day for snapshots."""
    return F.coalesce(F.col("_batch_date"), utc_midnight(F.col("load_date")))


def is_delete() -> Column:
    return F.coalesce(F.col("_delta_type") == "DELETE", F.lit(False))


def change_order(contract: EntityContract) -> list[Column]:
    """Ordering of a key's rows by effective time (change semantics).

    Effective time, then load day, batch id and source file; a DELETE sorts
    after other rows at the same position. Remaining ties fall to the contract
    columns, which follow these fields in the packed struct. Nulls sort first,
    which is Spark's ascending default.
    """
    return [
        effective_time().alias("_o_eff"),
        F.col("load_date").alias("_o_load"),
        F.col("_batch_id").alias("_o_batch"),
        F.col("source_file").alias("_o_src"),
        is_delete().alias("_o_del"),
    ]


def arrival_order(contract: EntityContract) -> list[Column]:
    """Ordering of a key's rows by arrival (load day first)."""
    return [
        F.col("load_date").alias("_o_load"),
        F.col("_batch_date").alias("_o_bdate"),
        F.col("_batch_id").alias("_o_batch"),
        F.col("source_file").alias("_o_src"),
    ]


def _pick_last(history: DataFrame, key: str, order: list[Column], payload: list[str]) -> DataFrame:
    """Greatest row per key by ``order`` then by ``payload`` in column order."""
    packed = F.struct(*order, *[F.col(c) for c in payload])
    return (
        history.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_w"))
        .select(*[F.col(f"_w.{c}").alias(c) for c in payload])
    )


def latest_state(history: DataFrame, contract: EntityContract) -> DataFrame:
    """Newest arrived row per key; DELETE rows are ordinary rows here."""
    payload = contract.names + ["_delta_type", "load_date"]
    return _pick_last(history, contract.key, arrival_order(contract), payload)


def winning_rows(history: DataFrame, contract: EntityContract, columns: list[str] | None = None) -> DataFrame:
    """Last row per key in change order, tombstones included, with ``_is_delete``.

    With ``columns``, contract columns after the last of them are left out:
    ties fall to the columns in order, so these can't change what the others show.
    """
    names = contract.names[: max(map(contract.names.index, columns)) + 1] if columns else contract.names
    payload = names + ["_delta_type"]
    picked = _pick_last(history, contract.key, change_order(contract), payload)
    return picked.withColumn("_is_delete", is_delete()).drop("_delta_type")


def current_state(history: DataFrame, contract: EntityContract, columns: list[str] | None = None) -> DataFrame:
    """Live rows after applying snapshots and INSERT, UPDATE and DELETE changes, with all contract columns or only ``columns``."""
    return winning_rows(history, contract, columns).where(~F.col("_is_delete")).select(*(columns or contract.names))


def latest_change_rows(history: DataFrame, contract: EntityContract, columns: list[str]) -> DataFrame:
    """Winning row per key in change order with all of ``columns`` (tombstones kept).

    Used to keep a running current-state table: merging a new batch is the
    same pick over the previous winners plus the batch's rows.
    """
    payload = contract.names + [c for c in columns if c not in contract.names]
    picked = _pick_last(history, contract.key, change_order(contract), payload)
    return picked.select(*columns)


def compacted(history: DataFrame, contract: EntityContract, cutoff: Column) -> DataFrame:
    """The rows that the state at ``cutoff`` (an instant) or any later moment can still depend on.

    Rows in effect from the cutoff on stay as they are, as do rows without a
    key. Of a key's earlier rows the last one stays, once, deletions included,
    so that an older row that arrives later can't bring the key back.
    """
    late = F.coalesce(effective_time() >= cutoff, F.lit(False)) | F.col(contract.key).isNull()
    return history.where(late).unionByName(latest_change_rows(history.where(~late), contract, history.columns))


def states_by_day(history: DataFrame, contract: EntityContract) -> DataFrame:
    """For each key and day with rows of it: its state after the day (``now``) and ``before``.

    Both are the last row in change order so far, with its ordering fields and
    the contract columns in ``row``. It is the running maximum over a key's best
    row of each day, so a late row finds its place.
    """
    best = F.max(F.struct(*change_order(contract), F.struct(*contract.names).alias("row")))
    so_far = Window.partitionBy(contract.key).orderBy("load_date")
    return (
        history.where(F.col(contract.key).isNotNull() & F.col("load_date").isNotNull())
        .groupBy(contract.key, "load_date").agg(best.alias("best"))
        .withColumn("now", F.max("best").over(so_far))
        .withColumn("before", F.lag("now").over(so_far))
    )


def by_stored_day(raw: DataFrame) -> GroupedData:
    """Raw rows grouped by the day on which they were stored."""
    cleaned = raw.withColumn("load_date", F.expr(clean_sql("load_date")))
    return cleaned.groupBy(F.expr(parse_sql("load_date", "date")).alias("load_date"))


def load_changes(raw: DataFrame, history: DataFrame, contract: EntityContract) -> DataFrame:
    """What each stored day did to the current state: keys inserted, updated and deleted, and keys live after it.

    ``history`` is the curated form of ``raw``. Late and repeated rows that
    change nothing count as processed only.
    """
    loads = by_stored_day(raw).agg(
        F.when(F.count_if(F.col("load_type") == "full") > 0, "full").otherwise("delta").alias("load_type"),
        F.count_if(has_content(raw, contract)).alias("rows_processed"),
    )
    states = states_by_day(history, contract)
    live, was = ~F.col("now._o_del"), F.coalesce(~F.col("before._o_del"), F.lit(False))
    changes = states.groupBy("load_date").agg(
        F.count_if(live & ~was).alias("keys_inserted"),
        F.count_if(live & was & ~F.col("now.row").eqNullSafe(F.col("before.row"))).alias("keys_updated"),
        F.count_if(~live & was).alias("keys_deleted"),
    )
    counts = ["keys_inserted", "keys_updated", "keys_deleted"]
    # One row per stored day.
    days = Window.partitionBy("entity_type").orderBy("load_date")
    return (
        loads.join(changes, "load_date", "left").na.fill(0, counts)
        .select(F.lit(contract.name).alias("entity_type"), "load_date", "load_type", "rows_processed", *counts)
        .withColumn("live_keys", F.sum(F.col("keys_inserted") - F.col("keys_deleted")).over(days))
    )
