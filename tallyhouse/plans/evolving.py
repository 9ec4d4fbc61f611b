"""Loading dropped files while entity contracts change.

Senders switch to a new contract early or late. Each file is judged by the
version of its entity's contract that was valid when it landed. A file that
already has a later version's header fails that test, is logged as failed, and
is released under its own version, logged again. Curated rows have the newest
version's columns: renamed ones carry over, dropped ones go, added ones are null.

Verdicts, set-aside files and loads are kept in the warehouse folder, so a run
can be repeated: no file is judged, moved or loaded twice. Reading a file is
tried again when storage fails; one that still can't be read, or isn't text, is
set aside with its error, and the others go on. It can be replayed by name.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts import CONTRACT_CHANGES, ENTITIES, ContractChange, Version, contract_versions
from tallyhouse.operators import gate
from tallyhouse.operators.curate import curate
from tallyhouse.operators.routing import iso_date
from tallyhouse.plans import gate_job
from tallyhouse.plans.ingest import NAMED_FILE, loadable, record_counts
from tallyhouse.plans.store import Store
from tallyhouse.session import checkpointed
from tallyhouse.sources.files import read_records, with_heads

HEADER_CHECKS = ["column_count", "column_schema"]
CHECKED = [
    "file_id", "path", "filename", "size_bytes", "landed_at", "entity_type", "load_type", "batch_id", "file_date", "header",
    "failed_checks", "passed", "file_size_bytes", "sample_lines",
]


def version_table(store: Store, versions: dict[str, list[Version]]) -> DataFrame:
    """Every header of every version: a few rows an entity."""
    rows = [
        (name, load_type, v.number, v.begins, v.contract.header(load_type))
        for name, own in versions.items() for v in own for load_type in ("full", "delta")
    ]
    table = store.spark.createDataFrame(rows, "v_entity string, v_load string, number int, begins date, header array<string>")
    return table.groupBy("v_entity", "v_load").agg(F.sort_array(F.collect_list(F.struct("number", "begins", "header"))).alias("versions"))


def judge(files: DataFrame, store: Store, versions: dict[str, list[Version]]) -> DataFrame:
    """Verdict of every file of ``files`` (``file_id, path, filename, size_bytes, landed_at, head``).

    ``contract_version`` is the version valid on the file's day if the header
    equals it, else the next later one that it equals, else null. ``valid`` is
    the version of the day.
    """
    day = F.to_date("landed_at")
    # What the checks found is stored before it is used, as their expressions are long.
    checked = checkpointed(gate.validate_manifest(files.withColumn("announced_only", F.lit(False)), day).select(*CHECKED))
    known = F.broadcast(version_table(store, versions))
    same = (F.col("entity_type") == F.col("v_entity")) & (F.col("load_type") == F.col("v_load"))
    found = checked.join(known, same, "left")
    valid = F.array_max(F.transform(F.filter("versions", lambda v: v["begins"] <= day), lambda v: v["number"]))
    fits = F.filter("versions", lambda v: (v["header"] == F.col("header")) & (v["number"] >= F.col("valid")))
    others = F.filter("failed_checks", lambda c: ~c.isin(HEADER_CHECKS))
    folder = F.format_string("validated/load_type=%s/entity_type=%s/date=%s/", "load_type", "entity_type", F.date_format(iso_date(F.col("file_date")), "yyyy-MM-dd"))
    accepted = F.col("contract_version").isNotNull() & (F.size(others) == 0) & folder.isNotNull() & iso_date(F.col("file_date")).isNotNull()
    name = F.concat(F.col("file_id").cast("string"), F.lit("-"), "filename")
    return (
        found.withColumn("valid", valid)
        .withColumn("contract_version", F.array_min(F.transform(fits, lambda v: v["number"])))
        .withColumn("accepted", accepted)
        .withColumn("destination_path", F.concat(F.when(F.col("accepted"), folder).otherwise("quarantine/"), name))
        .withColumn("first_failed_check", F.when(F.size(others) > 0, others[0]).when(~F.col("valid").eqNullSafe(F.col("contract_version")), "column_schema"))
    )


def _verdict_rows(judged: DataFrame) -> DataFrame:
    """What the log says: a released file failed on its day and passed later."""
    released = F.col("accepted") & (F.col("contract_version") > F.col("valid"))
    outcomes = F.when(released, F.array(F.lit(False), F.lit(True))).otherwise(F.array("accepted"))
    check = F.when(~F.col("passed"), F.coalesce("first_failed_check", F.lit("column_schema")))
    rows = judged.drop("passed").select("*", F.explode(outcomes).alias("passed"))
    return rows.withColumn("first_failed_check", check).select(
        "file_id", "path", "filename", "entity_type", "load_type", "batch_id", "file_date", "passed", "first_failed_check",
        F.lit(None).cast("string").alias("expected_value"), F.array_join("header", ", ").alias("actual_value"),
        F.array("first_failed_check").alias("failed_checks"),
        F.map_from_arrays(F.array(F.coalesce("first_failed_check", F.lit(""))), F.array(
            F.concat(F.lit("Header does not fit contract version "), F.coalesce(F.col("valid").cast("string"), F.lit("of any entity")))
        )).alias("messages"),
        "file_size_bytes", "sample_lines", "destination_path",
    )


def _column_values(raws: dict[str, DataFrame], versions: dict[str, list[Version]]) -> DataFrame:
    """Per source file how many non-null values each column of the newest version got."""
    out = []
    for name, raw in raws.items():
        newest = versions[name][-1].contract
        counts = curate(raw, newest).groupBy("source_file").agg(*[F.count(c).alias(c) for c in newest.names])
        out.append(counts.select("source_file", F.create_map(*(x for c in newest.names for x in (F.lit(c), F.col(c)))).alias("column_values")))
    return reduce(DataFrame.unionByName, out)


def _stored(store: Store, name: str, schema: str) -> DataFrame:
    return store.spark.read.schema(schema).parquet(store.path(name)) if store.exists(name) else store.spark.createDataFrame([], schema)


SET_ASIDE = "source_file string, error string, run_id string, replay boolean"


def set_aside(store: Store) -> DataFrame:
    """``(source_file, error)`` of the files that were given up and not replayed since."""
    latest = _stored(store, "set_aside", SET_ASIDE).groupBy("source_file").agg(F.max_by(F.struct("error", "replay"), "run_id").alias("last"))
    return latest.where("NOT last.replay").select("source_file", "last.error")


def replay(store: Store, files: DataFrame, run_id: str) -> None:
    """Let the next run try the set-aside files of ``files`` (``source_file``) again."""
    again = set_aside(store).join(files, "source_file", "left_semi")
    again.select("source_file", "error", F.lit(run_id).alias("run_id"), F.lit(True).alias("replay")).write.mode("append").parquet(store.path("set_aside"))


def load_dropped_files(
    listing: DataFrame, store: Store, run_id: str, changes: Iterable[ContractChange] = CONTRACT_CHANGES
) -> DataFrame:
    """Judge, store and load the files of ``listing`` under changing contracts.

    ``listing`` has ``file_id, path, filename, size_bytes, landed_at``; the files
    lie under the store's root. Returns one row per file with its
    ``contract_version``, ``status`` (quarantined, failed, loaded, or released
    for a later version), lines loaded and rejected, and ``column_values``, the
    non-null values per column of the newest version.
    """
    versions = {name: contract_versions(contract, changes) for name, contract in ENTITIES.items()}
    verdicts = store.path("verdicts")
    new = listing.join(store.spark.read.parquet(verdicts).select("file_id"), "file_id", "left_anti") if store.exists("verdicts") else listing
    judged = checkpointed(judge(with_heads(new, store.root), store, versions))
    gate_job.log_verdicts(_verdict_rows(judged), store.root, store.path("logs"), run_id)
    judged.select(
        "file_id", "path", "size_bytes", "entity_type", "load_type", "contract_version", "valid", "accepted", "destination_path",
        F.date_format(iso_date(F.col("file_date")), "yyyy-MM-dd").alias("load_date"),
    ).write.mode("append").parquet(verdicts)

    files = store.spark.read.parquet(verdicts).join(listing.select("file_id"), "file_id", "left_semi")
    moves = files.select("file_id", F.col("path").alias("source_path"), "destination_path", F.lit("move").alias("operation"))
    moved = gate_job.route_batch(moves, store.root, store.path("logs"), run_id)

    named = files.where("accepted").withColumn("source_file", F.col("destination_path"))
    tried = named.join(set_aside(store), "source_file", "left_anti").join(moved.where("success").select("file_id"), "file_id", "left_semi")
    records = checkpointed(read_records(tried, store.root).join(tried.select(*NAMED_FILE), "source_file"))
    given_up = checkpointed(
        records.where("problem IS NOT NULL").groupBy("source_file", "entity_type").agg(F.min("problem").alias("error"))
    )
    given_up.select("source_file", "error", F.lit(run_id).alias("run_id"), F.lit(False).alias("replay")).write.mode("append").parquet(store.path("set_aside"))
    for row in given_up.groupBy("entity_type").agg(F.count("*").alias("n"), F.min("error").alias("error")).collect():
        store.log_failed_load(ENTITIES[row.entity_type], run_id, f"{row.n} files set aside, the first for: {row.error}", 0.0)

    records = records.join(given_up.select("source_file"), "source_file", "left_anti")
    raws = {name: loadable(records, own) for name, own in versions.items()}
    for name, raw in raws.items():
        store.load(raw, versions[name][-1].contract, run_id)
    counts = record_counts(records, raws).join(_column_values(raws, versions), "source_file", "left")

    failed = set_aside(store).select(F.col("source_file").alias("destination_path"), F.lit(True).alias("failed"))
    unmoved = moved.where("NOT success").select("file_id", F.lit(True).alias("unmoved"))
    result = files.join(failed, "destination_path", "left").join(unmoved, "file_id", "left").join(
        counts.withColumnRenamed("source_file", "destination_path"), "destination_path", "left"
    )
    return result.select("file_id", "entity_type", "contract_version", _status().alias("status"), *_counts(versions))


def _status() -> Column:
    return (
        F.when(~F.col("accepted"), "quarantined").when(F.coalesce("failed", "unmoved", F.lit(False)), "failed")
        .when(F.col("contract_version") > F.col("valid"), "released").otherwise("loaded")
    )


def _counts(versions: dict[str, list[Version]]) -> list[Column]:
    """Line counts, and for files that loaded nothing zeros for every column."""
    loaded = _status().isin("loaded", "released")
    none = F.coalesce(*(
        F.when(F.col("entity_type") == name, F.create_map(*(x for c in own[-1].contract.names for x in (F.lit(c), F.lit(0).cast("long")))))
        for name, own in versions.items()
    ))
    return [
        *(F.coalesce(F.when(loaded, F.col(c)), F.lit(0)).alias(c) for c in ("rows_loaded", "rows_rejected")),
        F.when(loaded, F.coalesce("column_values", none)).alias("column_values"),
    ]
