"""The whole path of dropped files: gate, store, load, refresh.

The gate looks at no more than a file's first bytes; accepted files are then
read from storage in full. Every step can be repeated: files already moved
count as done, source files in the ledger are not loaded again, and loads that
no model version has yet are picked up by the next refresh.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contracts import DELTA_COLUMNS, ENTITIES, Version, contract_versions
from tallyhouse.functions.parse import clean_sql, parse_sql
from tallyhouse.operators.routing import iso_date
from tallyhouse.plans import gate_job
from tallyhouse.plans import warehouse as wh
from tallyhouse.plans.store import Store
from tallyhouse.session import checkpointed
from tallyhouse.sources.files import BAD_ENCODING, list_files, read_records, with_heads
from tallyhouse.sources.inbox import gate_manifest

DELTA_NAMES = [c for c, _ in DELTA_COLUMNS]
NAMED_FILE = ["source_file", "entity_type", "load_type", "load_date", "contract_version"]


def _by_version(versions: list[Version], value) -> Column:
    return F.coalesce(*(F.when(F.col("contract_version") == v.number, value(v)) for v in versions))


def loadable(records: DataFrame, versions: list[Version]) -> DataFrame:
    """Raw rows, in the newest version's columns, of the records that can be loaded.

    These are as wide as the header of their file's version and keep at least
    one value when typed. ``records`` are those of ``read_records`` with the
    columns of ``NAMED_FILE``.
    """
    newest = versions[-1].contract
    delta = F.col("load_type") == "delta"

    def field(name: str) -> Column:
        """The value of a newest column, wherever the file's version has it."""
        def at(v: Version) -> Column:
            source = name if name in DELTA_NAMES else v.sources[name]
            names = v.contract.delta_names
            return F.get("fields", F.lit(names.index(source))) if source else F.lit(None).cast("string")

        return _by_version(versions, at).alias(name)

    width = _by_version(versions, lambda v: F.lit(len(v.contract.names)) + F.when(delta, len(DELTA_NAMES)).otherwise(0))
    raw = records.where((F.col("entity_type") == newest.name) & (F.size("fields") == width)).select(
        *map(field, newest.delta_names), "load_type", "load_date", "source_file"
    )
    cleaned = raw.selectExpr(*[f"{clean_sql(c)} AS `{c}`" for c in newest.delta_names], "load_type", "load_date", "source_file")
    return cleaned.where(" OR ".join(f"{parse_sql(c, t)} IS NOT NULL" for c, t in newest.columns))


def record_counts(records: DataFrame, raws: Mapping[str, DataFrame]) -> DataFrame:
    """``(source_file, rows_loaded, rows_rejected)`` of every file with records."""
    lines = records.where("problem IS NULL").groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    good = reduce(DataFrame.unionByName, (r.select("source_file") for r in raws.values())).groupBy("source_file").agg(F.count(F.lit(1)).alias("good"))
    loaded = F.coalesce("good", F.lit(0))
    return lines.join(good, "source_file", "left").select("source_file", loaded.alias("rows_loaded"), (F.col("lines") - loaded).alias("rows_rejected"))


def _claimed(files: DataFrame, store: Store) -> DataFrame:
    """``files`` with ``owner``: the id of the file that each destination belongs to.

    It belongs to the first file ever accepted for it. Owners are recorded
    before anything is moved, so later runs, and this one if it is repeated,
    decide alike.
    """
    accepted = ~F.col("destination_path").startswith("quarantine/")
    first = F.min_by("file_id", F.struct("modified_at", "file_id")).alias("owner")
    claims = files.where(accepted).groupBy("destination_path").agg(first)
    if store.exists("stored_files"):
        claims = claims.join(store.spark.read.parquet(store.path("stored_files")), "destination_path", "left_anti")
    claims.write.mode("append").parquet(store.path("stored_files"))
    return files.join(store.spark.read.parquet(store.path("stored_files")), "destination_path", "left")


def ingest_files(listing: DataFrame, store: Store, run_id: str, as_of: str) -> DataFrame:
    """Gate, store and load landed files and refresh the model.

    ``listing`` has the columns of ``list_files`` and ``head``, the first bytes
    of each file, which lie under the store's root. Of accepted files with the
    same destination the first to land is stored and loaded, whichever run
    brought it; the others are ``already_stored``. Lines as wide as the header
    with some valid value are loaded, other lines are rejected, the file stays.
    A file that could not be moved or read is ``failed`` and not loaded.
    Returns one row per file.
    """
    logs = store.path("logs")
    planned = checkpointed(gate_job.plan_gate(gate_manifest(listing), as_of).join(listing.select("file_id", "modified_at"), "file_id"))
    files = checkpointed(_claimed(planned, store))
    own = F.col("owner").isNull() | (F.col("owner") == F.col("file_id"))
    moves = files.where(own).select("file_id", F.col("path").alias("source_path"), "destination_path", F.lit("move").alias("operation"))
    moved = gate_job.route_batch(moves, store.root, logs, run_id).select("file_id", "success")
    gate_job.log_verdicts(planned, store.root, logs, run_id)

    stored = files.where(own & F.col("owner").isNotNull()).join(moved.where("success"), "file_id").select(
        F.col("destination_path").alias("source_file"), "size_bytes", "entity_type", "load_type",
        F.date_format(iso_date(F.col("file_date")), "yyyy-MM-dd").alias("load_date"), F.lit(1).alias("contract_version"),
    )
    records = checkpointed(read_records(stored, store.root).join(stored.select(*NAMED_FILE), "source_file"))
    unread = records.where(F.col("problem") != BAD_ENCODING).select("source_file").distinct()
    records = records.join(unread, "source_file", "left_anti")
    raws = {name: loadable(records, contract_versions(contract)) for name, contract in ENTITIES.items()}
    wh.curate_history(raws, store, run_id)
    wh.refresh_pending(store, as_of)

    lost = moved.where("NOT success").select("file_id").unionByName(
        files.join(unread.withColumnRenamed("source_file", "destination_path"), "destination_path").where(own).select("file_id")
    ).withColumn("lost", F.lit(True))
    status = (
        F.when(F.col("owner").isNull(), "quarantined").when(~own, "already_stored").when(F.col("lost"), "failed").otherwise("loaded")
    )
    result = files.join(lost, "file_id", "left").withColumn("status", status)
    counts = record_counts(records, raws).withColumnRenamed("source_file", "destination_path").withColumn("status", F.lit("loaded"))
    return result.join(counts, ["destination_path", "status"], "left").select(
        "file_id", "path", "entity_type", "passed", "destination_path", "status",
        F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"), F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
    )


def ingest_folder(spark: SparkSession, root: str, run_id: str, as_of: str, folder: str = "inbox") -> DataFrame:
    """``ingest_files`` for everything that lies in ``root/folder`` now; the warehouse is kept under ``root`` too."""
    listing = checkpointed(with_heads(list_files(spark, root, folder), root))
    return ingest_files(listing, Store(spark, root), run_id, as_of)
