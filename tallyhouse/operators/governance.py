"""Operational reports over the governance logs.

The logs are append-only and may hold retried inserts, so each report first
collapses copies (one verdict per ``validation_id``, exact duplicates of
ingestion rows). Every report is an aggregate with map-side combining; the
only ordered outputs are top-k lists, which Spark computes per partition and
merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parse import utc_date
from tallyhouse.operators.ranking import global_running_sum

MIB = 1_048_576
TIB = 2 ** 40


def verdicts(validation_log: DataFrame) -> DataFrame:
    """One row per validation id; retried inserts are exact copies."""
    return validation_log.dropDuplicates(["validation_id"])


def load_steps(ingestion_log: DataFrame) -> DataFrame:
    """Ingestion rows with exact repeats counted once."""
    return ingestion_log.distinct()


def _is_pass() -> Column:
    return F.coalesce(F.col("validation_status") == "PASS", F.lit(False))


def validation_counts(log: DataFrame) -> DataFrame:
    """File, PASS and non-PASS counts overall and per entity (null is a group)."""
    v = verdicts(log)
    rolled = v.rollup("entity_type").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(_is_pass()).alias("passed"), F.grouping_id().alias("_gid")
    )
    return rolled.select(
        F.when(F.col("_gid") == 1, "all").otherwise("entity").alias("scope"),
        "entity_type",
        "files",
        "passed",
        (F.col("files") - F.col("passed")).alias("not_passed"),
    )


def batch_summary(log: DataFrame) -> DataFrame:
    """Per gate run: totals, duration, success rate, throughput and entities."""
    v = verdicts(log)
    per = v.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(_is_pass()).alias("successful_files"),
        F.min("validation_timestamp").alias("batch_timestamp"),
        F.max("validation_timestamp").alias("_last"),
        F.sort_array(F.collect_set("entity_type")).alias("entity_types_processed"),
    )
    ms = ((F.unix_micros("_last") - F.unix_micros("batch_timestamp")) / 1000).cast("bigint")
    return per.select(
        "run_id",
        "batch_timestamp",
        "total_files",
        "successful_files",
        (F.col("total_files") - F.col("successful_files")).alias("failed_files"),
        ms.alias("processing_time_ms"),
        F.when(ms > 0, F.col("successful_files") / (ms / 1000.0)).otherwise(0.0).cast("double").alias("throughput_files_per_second"),
        (F.col("successful_files") * 100.0 / F.col("total_files")).cast("double").alias("success_rate_percent"),
        "entity_types_processed",
    )


def routing_metrics(storage_ops: DataFrame) -> DataFrame:
    """Totals over routing operations (rows tied to a verdict)."""
    r = storage_ops.where(F.col("validation_id").isNotNull())
    ok = F.col("success")
    return r.agg(
        F.count(F.lit(1)).alias("total_routes"),
        F.count_if(ok).alias("successful_routes"),
        F.count_if(~ok).alias("failed_routes"),
        F.count_if(ok & (F.col("routing_type") == "passed")).alias("passed_files"),
        F.count_if(ok & (F.col("routing_type") == "failed")).alias("failed_files"),
        F.count_if(F.col("routing_type") == "error").alias("errors"),
        F.coalesce(F.avg("duration_ms"), F.lit(0.0)).cast("double").alias("avg_duration_ms"),
    )


def validation_success_by_entity(log: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    v = verdicts(log)
    ts = F.col("validation_timestamp")
    recent = v.where((ts >= as_of - F.expr(f"INTERVAL {days} DAYS")) & (ts <= as_of))
    per = recent.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("total_validations"), F.count_if(_is_pass()).alias("passed")
    )
    return per.select(
        "entity_type", "total_validations", "passed",
        (F.col("passed") * 100.0 / F.col("total_validations")).cast("double").alias("success_pct"),
    ).orderBy(F.col("success_pct").desc())


def batch_performance_trend(batch_log: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    ts = F.col("batch_timestamp")
    recent = batch_log.where((ts >= as_of - F.expr(f"INTERVAL {days} DAYS")) & (ts <= as_of))
    return recent.groupBy(utc_date(ts).alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("throughput_files_per_second").alias("avg_throughput"),
        F.avg("success_rate_percent").alias("avg_success_rate"),
        F.sum("total_files").alias("total_files"),
    )


def failure_rate_alerts(log: DataFrame, storage_ops: DataFrame, batch_log: DataFrame, limit: float = 0.05) -> DataFrame:
    """Daily failure rates above ``limit`` and runs below ``1 - limit`` success."""
    def daily(df, day, failed, alert_type):
        rates = df.groupBy(F.date_format(day, "yyyy-MM-dd").alias("scope")).agg(
            (F.count_if(failed) / F.count(F.lit(1))).cast("double").alias("rate")
        )
        return rates.where(F.col("rate") > limit).select(
            F.lit(alert_type).alias("alert_type"), "scope", "rate", F.lit(limit).alias("threshold")
        )

    v = verdicts(log)
    ops_day = utc_date(F.col("occurred_at"))
    validation = daily(v, utc_date(F.col("validation_timestamp")), F.col("validation_status") == "FAIL", "validation")
    routing = daily(storage_ops.where(F.col("validation_id").isNotNull()), ops_day, ~F.col("success"), "routing")
    storage = daily(storage_ops, ops_day, ~F.col("success"), "storage")
    runs = batch_log.where(F.col("success_rate_percent") < (1 - limit) * 100).select(
        F.lit("batch").alias("alert_type"),
        F.col("batch_id").alias("scope"),
        (F.col("success_rate_percent") / 100.0).alias("rate"),
        F.lit(1 - limit).alias("threshold"),
    )
    return validation.unionByName(routing).unionByName(storage).unionByName(runs)


def storage_operation_log(storage_ops: DataFrame) -> DataFrame:
    return storage_ops.select(
        "op_id", "operation", "source_path", "destination_path", "success", "duration_ms", "occurred_at",
        F.when(F.col("success"), "INFO").otherwise("ERROR").alias("severity"),
        F.when(~F.col("success"), F.col("error_message")).alias("message"),
    )


def file_throughput(storage_ops: DataFrame) -> DataFrame:
    sized = storage_ops.where(F.col("size_bytes").isNotNull())
    mib = F.col("size_bytes") / MIB
    return sized.select(
        "op_id", "filename", mib.cast("double").alias("size_mib"),
        F.when(F.col("duration_ms") > 0, mib / (F.col("duration_ms") / 1000.0)).otherwise(0.0).cast("double").alias("mib_per_second"),
    )


def recent_failures(log: DataFrame, quality_failures: DataFrame, k: int = 20) -> DataFrame:
    """Latest k gate failures and latest k assertion failures."""
    gate_order = [F.col("occurred_at").desc(), F.col("record_id").asc()]
    gate = (
        verdicts(log).where(F.col("validation_status") == "FAIL")
        .select(
            F.lit("gate").alias("kind"),
            F.col("validation_timestamp").alias("occurred_at"),
            F.col("validation_id").alias("record_id"),
            F.col("filename").alias("name"),
            F.col("failed_check").alias("check"),
            "expected_value", "actual_value",
            F.lit(None).cast("bigint").alias("failed_rows"),
        )
        .orderBy(*gate_order).limit(k)
    )
    assertion = (
        quality_failures.select(
            F.lit("assertion").alias("kind"),
            F.col("execution_time").alias("occurred_at"),
            F.col("assertion_id").alias("record_id"),
            F.col("entity_type").alias("name"),
            F.col("assertion_name").alias("check"),
            F.lit(None).cast("string").alias("expected_value"),
            F.lit(None).cast("string").alias("actual_value"),
            F.col("failed_row_count").alias("failed_rows"),
        )
        .orderBy(*gate_order).limit(k)
    )
    both = gate.unionByName(assertion)
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(*gate_order)).cast("int")
    return both.select("kind", rank.alias("rank"), "occurred_at", "record_id", "name", "check",
                       "expected_value", "actual_value", "failed_rows")


def _status_agg(status: Column) -> Column:
    return (
        F.when(F.max((status == "FAILED").cast("int")) == 1, "FAILED")
        .when(F.max((status == "PARTIAL").cast("int")) == 1, "PARTIAL")
        .otherwise("SUCCESS")
    )


def run_status_history(ingestion_log: DataFrame) -> DataFrame:
    runs = load_steps(ingestion_log).groupBy("run_id").agg(
        F.min("started_at").alias("_start"), _status_agg(F.col("status")).alias("_status")
    )
    return runs.groupBy(utc_date(F.col("_start")).alias("run_date")).agg(
        F.count_if(F.col("_status") == "SUCCESS").alias("success_runs"),
        F.count_if(F.col("_status") == "FAILED").alias("failed_runs"),
        F.count_if(F.col("_status") == "PARTIAL").alias("partial_runs"),
    )


def mart_system_adoption(ingestion_log: DataFrame, quality_failures: DataFrame) -> DataFrame:
    steps = load_steps(ingestion_log)
    run_start = steps.groupBy("run_id").agg(utc_date(F.min("started_at")).alias("run_date"))
    per = steps.groupBy("run_id", "pipeline_name").agg(
        F.sum("rows_processed").alias("rows_processed"),
        F.sum("duration_seconds").alias("duration_seconds"),
        F.sum("bytes_processed").alias("bytes_billed"),
        _status_agg(F.col("status")).alias("status"),
    )
    failures = quality_failures.groupBy("run_id").agg(F.count(F.lit(1)).alias("assertion_failures"))
    out = per.join(run_start, "run_id").join(failures, "run_id", "left")
    return out.select(
        "run_id", "pipeline_name", "run_date", "rows_processed", "duration_seconds", "bytes_billed", "status",
        F.coalesce("assertion_failures", F.lit(0)).cast("bigint").alias("assertion_failures"),
    )


def mart_load_performance(ingestion_log: DataFrame, price_per_tib: float = 6.25, budget: float = 200.0) -> DataFrame:
    """Per run cost, running spend against the budget, speed and delta latency."""
    steps = load_steps(ingestion_log)
    is_delta = F.col("load_type") == "delta"
    runs = steps.groupBy("run_id").agg(
        F.min("started_at").alias("run_start"),
        F.sum("bytes_processed").alias("bytes"),
        F.sum("rows_processed").alias("_rows"),
        F.sum("duration_seconds").alias("_secs"),
        F.max(F.when(is_delta, F.col("completed_at"))).alias("_done"),
        F.min(F.when(is_delta, F.col("arrived_at"))).alias("_arrived"),
        F.count_if(is_delta).alias("_deltas"),
        F.count_if(is_delta & F.col("completed_at").isNull()).alias("_open"),
    )
    cost = (F.col("bytes") / F.lit(TIB) * F.lit(price_per_tib)).cast("double")
    priced = runs.withColumn("cost_usd", cost)
    cumulative = global_running_sum(priced, [F.col("run_start").asc(), F.col("run_id").asc()], "cost_usd", "cumulative_cost_usd")
    latency = F.when(
        (F.col("_deltas") > 0) & (F.col("_open") == 0),
        (F.unix_micros("_done") - F.unix_micros("_arrived")) / 1e6,
    )
    return cumulative.select(
        "run_id", "run_start", "bytes", "cost_usd", "cumulative_cost_usd",
        (F.lit(budget) - F.col("cumulative_cost_usd")).alias("budget_remaining_usd"),
        F.when(F.col("_secs") > 0, F.col("_rows") / F.col("_secs")).cast("double").alias("rows_per_second"),
        latency.cast("double").alias("delta_latency_seconds"),
    )


def data_freshness(ingestion_log: DataFrame, as_of: Column) -> DataFrame:
    ok = load_steps(ingestion_log).where(
        (F.col("status") == "SUCCESS") & F.col("entity_type").isNotNull() & F.col("completed_at").isNotNull()
    )
    per = ok.groupBy("entity_type").agg(F.max("completed_at").alias("last_loaded_at"))
    return per.select(
        "entity_type", "last_loaded_at",
        F.datediff(as_of, utc_date(F.col("last_loaded_at"))).cast("int").alias("days_stale"),
    )


def row_volume_trend(ingestion_log: DataFrame) -> DataFrame:
    rows = load_steps(ingestion_log).where(F.col("entity_type").isNotNull())
    return rows.groupBy("entity_type", utc_date(F.col("started_at")).alias("load_day")).agg(
        F.sum("rows_processed").alias("rows_processed"), F.count(F.lit(1)).alias("loads")
    )


def audit_trail(log: DataFrame, quality_failures: DataFrame) -> DataFrame:
    """Per file path: rejected at the gate, failed an assertion later, or clean."""
    latest = log.groupBy("file_path").agg(
        F.max(
            F.struct(
                F.col("validation_timestamp").alias("ts"),
                (F.col("validation_status") == "FAIL").alias("fail"),
                F.col("validation_status").alias("status"),
                F.col("destination_path").alias("dest"),
            )
        ).alias("_v")
    )
    hits = quality_failures.where(F.col("source_file").isNotNull()).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = latest.select("file_path", "_v.status", "_v.dest").join(
        hits, F.col("dest") == F.col("source_file"), "left"
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    outcome = F.when(F.col("status") == "FAIL", "rejected").when(n > 0, "failed_assertion").otherwise("clean")
    return joined.select(
        "file_path", F.col("status").alias("validation_status"), F.col("dest").alias("destination_path"),
        outcome.alias("outcome"), n.alias("assertion_failures"),
    )
