"""The warehouse on shared storage.

Layout under one root folder::

    curated/{entity}/load_date=.../       typed history, append-only, with
                                          _loaded_at and _run_id columns
    culls/                                which days were rewritten without
                                          old change rows
    ledger/                               one row per loaded source file
                                          (the commit record of each load)
    model_loads/                          which attempts each model version
                                          contains
    ingestion_log/, quality_failures/     governance logs, append-only
    model/{name}/version=.../             dimensions, fact and marts; a new
                                          version per refresh

A load appends curated rows first and its ledger rows last. Every attempt has
an id of its own, and readers only see rows of attempts in the ledger. So what
a stopped load left behind stays invisible, even if the load is run again
under the same run id: nothing is applied twice.

    model_days/                           which order dates each version of
                                          the fact and the revenue mart holds

Model outputs are written to a new version folder. Of the fact and the revenue
mart a version holds only the order dates that changed; the files of all other
dates stay as they are, and readers take each date from its newest version. A refresh ends by recording
its version and the attempts that it contains; readers take the newest
recorded version, and the next refresh starts from the attempts that no
recorded version has.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.contracts import EntityContract
from tallyhouse.operators.curate import cull_delta_history, curate, erase_personal_data
from tallyhouse.operators.history import compacted, current_state
from tallyhouse.session import checkpointed
from tallyhouse.sources.storage import open_storage

MERGED_VERSIONS = 20
# Rows that one task writes to curated history, about.
TASK_ROWS = 100_000

LEDGER_SCHEMA = (
    "entity string, source_file string, load_type string, load_date date, raw_rows bigint, "
    "loaded_rows bigint, run_id string, attempt_id string, loaded_at timestamp, parts array<string>"
)
INGESTION_SCHEMA = (
    "pipeline_name string, entity_type string, load_type string, rows_processed bigint, bytes_processed bigint, "
    "duration_seconds double, status string, started_at timestamp, completed_at timestamp, error_message string, "
    "run_id string, arrived_at timestamp"
)


def new_run_id() -> str:
    """Sortable, unique id of one pipeline run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def by_day(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """``rows`` dealt out for a write by ``load_date``: each task gets about ``TASK_ROWS`` rows of neighbouring days.

    ``sizes`` has the number of rows by day (``load_date, size``), in one row or
    several. A small day is written by few tasks, while a snapshot is shared by
    many, so what a task reads and sorts doesn't grow with the largest day.
    """
    days = sizes.groupBy(F.col("load_date").alias("_day")).agg(F.sum("size").alias("_size"))
    # One row per stored day.
    so_far = F.sum("_size").over(Window.partitionBy(F.lit(1)).orderBy("_day"))
    days = days.withColumn("_before", so_far - F.col("_size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    mixed = F.xxhash64(*rows.columns)
    # Rows of a day without a size go to any task.
    place = F.coalesce(F.col("_before") + F.pmod(mixed, "_size"), F.pmod(mixed, F.lit(total)))
    placed = rows.join(F.broadcast(days), rows["load_date"].eqNullSafe(days["_day"]), "left")
    return placed.repartitionById(-(-total // TASK_ROWS), F.floor(place / TASK_ROWS).cast("int")).select(*rows.columns)


class Store:
    """One warehouse root (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, *parts: str) -> bool:
        filesystem, base = open_storage(self.path(*parts))
        return filesystem.get_file_info(base).type != fs.FileType.NotFound

    # --- ledger and curated history -------------------------------------------

    def ledger(self) -> DataFrame:
        if not self.exists("ledger"):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path("ledger"))

    def curated(self, contract: EntityContract) -> DataFrame:
        """Committed curated rows of one entity; those of unfinished attempts are ignored."""
        if not self.exists("curated", contract.name):
            raise FileNotFoundError(self.path("curated", contract.name))
        rows = self.spark.read.parquet(self.path("curated", contract.name))
        loads = self.ledger().where(F.col("entity") == contract.name).select(F.col("attempt_id").alias("_attempt_id")).distinct()
        # Loads and rewritten days are few next to rows, while one load may hold most
        # rows: joined by shuffle, these would all meet in one task.
        rows = rows.join(F.broadcast(loads), "_attempt_id", "left_semi")
        if not self.exists("culls"):
            return rows
        # Of a culled day only the rows of its last finished rewriting count.
        last = self.spark.read.parquet(self.path("culls")).where(F.col("entity") == contract.name)
        last = last.groupBy("load_date", "_attempt_id").agg(F.max("cull_id").alias("cull_id"))
        kept = rows.join(F.broadcast(last), ["load_date", "_attempt_id"], "left").where(F.col("_cull_id").eqNullSafe(F.col("cull_id")))
        return kept.drop("cull_id")

    def rewrite(self, contract: EntityContract, affected: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the stored rows of some days by ``change`` of them.

        ``affected`` names the days and loads (``load_date, _attempt_id``) that
        are written anew; all other files stay as they are. The new rows count,
        and the old ones stop counting, once the rewriting is recorded, so
        readers see one or the other and a stopped run changes nothing.
        """
        days = checkpointed(affected.select("load_date", "_attempt_id").distinct())
        if days.isEmpty():
            return
        cull_id = new_run_id()
        rows = self.curated(contract).join(F.broadcast(days), ["load_date", "_attempt_id"], "left_semi")
        kept = change(rows).withColumn("_cull_id", F.lit(cull_id))
        sizes = checkpointed(rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("size")))
        by_day(kept, sizes).write.mode("append").partitionBy("load_date").parquet(self.path("curated", contract.name))
        days.select(F.lit(contract.name).alias("entity"), "load_date", "_attempt_id", F.lit(cull_id).alias("cull_id")).write.mode(
            "append"
        ).parquet(self.path("culls"))

    def cull(self, contract: EntityContract, cutoff: F.Column) -> None:
        """Drop change rows stored before ``cutoff`` from curated history for good."""
        stale = (F.col("load_date") < cutoff) & ~(F.col("load_type") == "full")
        self.rewrite(contract, self.curated(contract).where(stale), lambda rows: cull_delta_history(rows, cutoff))

    def compact(self, contract: EntityContract, cutoff: F.Column) -> DataFrame:
        """Drop rows that no state from ``cutoff`` on depends on; returns rows before and after by source file."""
        rows = self.curated(contract)
        kept = checkpointed(compacted(rows, contract, cutoff))
        place = ["load_date", "_attempt_id", "source_file"]
        before = rows.groupBy(*place).agg(F.count(F.lit(1)).alias("rows_before"))
        after = kept.groupBy(*place).agg(F.count(F.lit(1)).alias("rows_kept"))
        counts = checkpointed(before.join(after, place, "left").na.fill(0, ["rows_kept"]))
        self.rewrite(contract, counts.where("rows_kept < rows_before"), lambda old: kept.join(
            F.broadcast(old.select("load_date", "_attempt_id").distinct()), ["load_date", "_attempt_id"], "left_semi"
        ))
        sums = counts.groupBy("source_file").agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_kept").alias("rows_kept"))
        action = F.when(F.col("rows_kept") == F.col("rows_before"), "keep").when(F.col("rows_kept") == 0, "delete").otherwise("rewrite")
        return sums.select(F.lit(contract.name).alias("entity_type"), "*", action.alias("action"))

    def erase(self, contract: EntityContract, columns: list[str]) -> None:
        """Null ``columns`` on every stored row of keys that have a history but no current row."""
        rows = self.curated(contract)
        keys = rows.where(F.col(contract.key).isNotNull()).select(contract.key).distinct()
        gone = checkpointed(keys.join(current_state(rows, contract), contract.key, "left_anti"))
        held = rows.where(F.coalesce(*columns).isNotNull()).join(gone, contract.key, "left_semi")
        self.rewrite(contract, held, lambda old: erase_personal_data(old, gone, contract.key, columns))

    def superseded_files(self, contract: EntityContract) -> DataFrame:
        """A plan for ``route_files`` that deletes curated files of which no row counts any more.

        Files of loads that the ledger doesn't have are left out: they may still be written.
        """
        folder = self.path("curated", contract.name)
        name = F.concat(F.lit(f"curated/{contract.name}/load_date="), F.substring_index(F.col("_metadata.file_path"), "/load_date=", -1))
        files = self.spark.read.parquet(folder).select(F.url_decode(name).alias("source_path"), "load_date", "_attempt_id", "_cull_id").distinct()
        loads = self.ledger().select(F.col("attempt_id").alias("_attempt_id")).distinct()
        culls = self.spark.read.parquet(self.path("culls")).where(F.col("entity") == contract.name)
        last = culls.groupBy("load_date", "_attempt_id").agg(F.max("cull_id").alias("last"))
        old = files.join(loads, "_attempt_id", "left_semi").join(last, ["load_date", "_attempt_id"])
        known = culls.select(F.col("cull_id").alias("_cull_id")).distinct().withColumn("known", F.lit(True))
        old = old.join(known, "_cull_id", "left").where("_cull_id IS NULL OR (known AND _cull_id < last)")
        return old.select("source_path", F.lit(None).cast("string").alias("destination_path"), F.lit("delete").alias("operation")).distinct()

    def load(self, raw: DataFrame, contract: EntityContract, run_id: str, loaded_at: F.Column | None = None) -> DataFrame:
        """Append the not-yet-loaded source files of ``raw`` to curated history.

        With a column ``_part``, the name of the arriving file that holds a row,
        what counts as loaded are these parts: a source file may come in several
        of them, over several loads. Returns the per-file counts written to the
        ledger by this call; if all is loaded already, nothing is written. A load
        that fails is logged with its error, which is then raised.
        """
        began = time.monotonic()
        try:
            return self._load(raw, contract, run_id, began, loaded_at if loaded_at is not None else F.current_timestamp())
        except Exception as error:
            self.log_failed_load(contract, run_id, f"{type(error).__name__}: {error}", time.monotonic() - began)
            raise

    def _fresh(self, raw: DataFrame, contract: EntityContract) -> DataFrame:
        """Rows of ``raw`` that no load in the ledger has brought in.

        The names of loaded files go to the rows, which stay where they are read:
        a snapshot is one file with a large share of all rows.
        """
        done = self.ledger().where(F.col("entity") == contract.name)
        if "_part" not in raw.columns:
            return raw.join(F.broadcast(done.select("source_file").distinct()), "source_file", "left_anti")
        rest = raw.join(F.broadcast(done.where("parts IS NULL").select("source_file").distinct()), "source_file", "left_anti")
        return rest.join(F.broadcast(done.select(F.explode("parts").alias("_part")).distinct()), "_part", "left_anti")

    def _load(self, raw: DataFrame, contract: EntityContract, run_id: str, began: float, loaded_at: F.Column) -> DataFrame:
        attempt, fresh = uuid.uuid4().hex, self._fresh(raw, contract)
        files = self._files(fresh)
        if files.isEmpty():
            return self.ledger().where("false")
        # Bytes are summed while the rows are written, so their text is read once.
        size = F.octet_length(F.concat_ws(",", *(c for c in contract.names if c in fresh.columns))) + 1
        full, seen = F.col("load_type") == "full", Observation()
        measured = fresh.observe(seen, F.sum(F.when(full, size)).alias("full"), F.sum(F.when(~full, size)).alias("delta"))
        stamped = curate(measured, contract).withColumns(
            {"_loaded_at": loaded_at, "_run_id": F.lit(run_id), "_attempt_id": F.lit(attempt), "_cull_id": F.lit(None).cast("string")}
        )
        dealt = by_day(stamped, files.select("load_date", F.col("raw_rows").alias("size")))
        dealt.write.mode("append").partitionBy("load_date").parquet(self.path("curated", contract.name))
        self._commit(files, contract, run_id, attempt, loaded_at)
        written = self.ledger().where(F.col("attempt_id") == attempt)
        self.append_ingestion(contract, run_id, written, seen.get, time.monotonic() - began)
        return written

    def _files(self, fresh: DataFrame) -> DataFrame:
        """The source files of raw rows with their rows, load type, day and arrived parts, stored once."""
        parts = F.collect_set("_part") if "_part" in fresh.columns else F.lit(None).cast("array<string>")
        return checkpointed(fresh.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("raw_rows"), F.first("load_type").alias("load_type"),
            F.to_date(F.first("load_date")).alias("load_date"), parts.alias("parts"),
        ))

    def _commit(self, files: DataFrame, contract: EntityContract, run_id: str, attempt: str, loaded_at: F.Column) -> None:
        """Record the source ``files`` of a finished attempt in the ledger, with their rows before and after curation."""
        # Only the days of this load are looked at, however long the history is.
        days = [r.load_date for r in files.select("load_date").distinct().collect()]
        stored = self.spark.read.parquet(self.path("curated", contract.name)).where(F.col("load_date").isin(days) | F.col("load_date").isNull())
        kept = stored.where(F.col("_attempt_id") == attempt).groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_rows"))
        files.join(kept, "source_file", "left").select(
            F.lit(contract.name).alias("entity"), "source_file", "load_type", "load_date", "raw_rows",
            F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"), F.lit(run_id).alias("run_id"),
            F.lit(attempt).alias("attempt_id"), loaded_at.alias("loaded_at"), "parts",
        ).write.mode("append").parquet(self.path("ledger"))

    def append_ingestion(self, contract: EntityContract, run_id: str, ledger_rows: DataFrame, bytes_read: dict, seconds: float) -> None:
        """One ingestion log row per load type of a load, which share its ``seconds`` by their rows."""
        sums = ledger_rows.groupBy("load_type").agg(
            F.sum("loaded_rows").alias("rows"), F.sum("raw_rows").alias("raw_rows"), F.min("loaded_at").alias("started_at")
        )
        for r in sums.withColumn("all_rows", F.sum("raw_rows").over(Window.partitionBy(F.lit(1)))).collect():
            size = bytes_read["full" if r.load_type == "full" else "delta"]
            self._log_load(contract, run_id, r.load_type, r.rows, size or 0, seconds * r.raw_rows / r.all_rows, "SUCCESS", r.started_at, None)

    def log_failed_load(self, contract: EntityContract, run_id: str, error: str, seconds: float) -> None:
        """One ingestion log row for a load that brought in nothing."""
        started = dt.datetime.now() - dt.timedelta(seconds=seconds)
        self._log_load(contract, run_id, "unknown", 0, 0, seconds, "FAILED", started, error)

    def _log_load(self, contract: EntityContract, run_id: str, load_type: str, rows: int, size: int, seconds: float, status: str,
                  started: dt.datetime, error: str | None) -> None:
        row = (f"curate_{contract.name}", contract.name, load_type, rows, size, seconds, status, started, dt.datetime.now(), error, run_id, started)
        self.spark.createDataFrame([row], INGESTION_SCHEMA).write.mode("append").parquet(self.path("ingestion_log"))

    # --- governance -------------------------------------------------------------

    def append_quality_failures(self, rows: DataFrame, run_id: str) -> DataFrame:
        """Append the failed assertions of a run to the log; returns them as stored."""
        stamped = rows.withColumn("assertion_id", F.concat_ws("-", F.col("run_id"), F.col("assertion_name")))
        stamped.write.mode("append").parquet(self.path("quality_failures"))
        log = self.spark.read.schema(stamped.schema).parquet(self.path("quality_failures"))
        return log.where(F.col("run_id") == run_id).select(*rows.columns)

    def append_once(self, rows: DataFrame, log: str, *key: str) -> DataFrame:
        """Append the rows whose ``key`` a log lacks; returns the whole log."""
        if self.exists(log):
            rows = rows.join(self.spark.read.schema(rows.schema).parquet(self.path(log)).select(*key), [*key], "left_anti").select(*rows.columns)
        rows.write.mode("append").parquet(self.path(log))
        return self.spark.read.schema(rows.schema).parquet(self.path(log))

    # --- model versions ---------------------------------------------------------

    def publish(self, df: DataFrame, name: str, run_id: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version of a model table and return it read back."""
        target = self.path("model", name, f"version={run_id}")
        # A version folder is written whole (a rerun of the same run replaces
        # it); static mode keeps the commit marker that makes it current.
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def publish_days(self, df: DataFrame, name: str, run_id: str, days: DataFrame | None = None) -> DataFrame:
        """Write the rows of some order dates as a new version; returns these rows read back.

        ``df`` has the new rows of ``days`` (``order_date``), which take the place
        of all earlier ones with these dates; without ``days`` it is the whole table.
        After ``MERGED_VERSIONS`` such versions the next one has all dates again,
        so readers never open many.
        """
        if days is not None and self._day_versions(name) >= MERGED_VERSIONS:
            day = days.select(F.col("order_date").alias("_day"))
            rest = self.dated_model(name)
            rest = rest.join(F.broadcast(day), rest["order_date"].eqNullSafe(day["_day"]), "left_anti")
            df, days = rest.select(*df.columns).unionByName(df), None
        held = days.select("order_date", F.lit(False).alias("whole")) if days is not None else self.spark.createDataFrame(
            [(None, True)], "order_date date, whole boolean"
        )
        written = self.publish(df, name, run_id)
        held.select(F.lit(name).alias("name"), F.lit(run_id).alias("version"), "*").write.mode("append").parquet(self.path("model_days"))
        return written

    def _day_versions(self, name: str) -> int:
        """Versions of a table since the last whole one."""
        held = self.spark.read.parquet(self.path("model_days")).where(F.col("name") == name)
        base = held.where("whole").agg(F.max("version")).first()[0]
        return held.where(F.col("version") > base).select("version").distinct().count()

    def dated_model(self, name: str, also: str | None = None) -> DataFrame:
        """A table of ``publish_days``: each order date from its newest recorded version, or from ``also`` before it is recorded."""
        recorded = self.spark.read.parquet(self.path("model_loads")).select("version").distinct()
        if also:
            recorded = recorded.unionByName(self.spark.createDataFrame([(also,)], "version string")).distinct()
        held = self.spark.read.parquet(self.path("model_days")).where(F.col("name") == name).join(recorded, "version", "left_semi")
        base = held.where("whole").agg(F.max("version")).first()[0]
        # One row per order date at most.
        newest = checkpointed(held.where(~F.col("whole") & (F.col("version") > base)).groupBy("order_date").agg(F.max("version").alias("newest")))
        versions = [base, *(r.newest for r in newest.select("newest").distinct().collect())]
        parts = []
        for version in versions:
            rows = self.spark.read.parquet(self.path("model", name, f"version={version}"))
            if version == base:
                other = newest.select(F.col("order_date").alias("_day"))
                how = "left_anti"
            else:
                other = newest.where(F.col("newest") == version).select(F.col("order_date").alias("_day"))
                how = "left_semi"
            parts.append(rows.join(F.broadcast(other), rows["order_date"].eqNullSafe(other["_day"]), how))
        return reduce(DataFrame.unionByName, parts)

    def pending_loads(self) -> DataFrame:
        """``attempt_id`` of all loads that no recorded model version contains."""
        loads = self.ledger().select("attempt_id").distinct()
        if not self.exists("model_loads"):
            return loads
        return loads.join(self.spark.read.parquet(self.path("model_loads")), "attempt_id", "left_anti")

    def record_model(self, version: str, loads: DataFrame) -> None:
        """Make ``version`` current; it contains ``loads`` besides those of earlier versions."""
        loads.select(F.lit(version).alias("version"), "attempt_id").write.mode("append").parquet(self.path("model_loads"))

    def model(self, name: str) -> DataFrame:
        """The newest version of a model table that a finished refresh recorded."""
        recorded = self.spark.read.parquet(self.path("model_loads")).select("version").distinct().collect()
        return self.current_version(name, {f"version={r.version}" for r in recorded})

    def current_version(self, name: str, among: set[str] | None = None) -> DataFrame:
        """The newest wholly written version of a table, of those in ``among`` if given."""
        filesystem, base = open_storage(self.path("model", name))
        infos = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
        versions = sorted(
            i.base_name for i in infos
            if i.type == fs.FileType.Directory and i.base_name.startswith("version=") and (among is None or i.base_name in among)
            and filesystem.get_file_info(f"{i.path}/_SUCCESS").type == fs.FileType.File
        )
        if not versions:
            raise FileNotFoundError(self.path("model", name))
        return self.spark.read.parquet(self.path("model", name, versions[-1]))
