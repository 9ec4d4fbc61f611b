"""Operational reports over the governance logs, route planning and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parse import utc_timestamp_literal
from tallyhouse.operators import governance as gov
from tallyhouse.operators import quality, routing
from tallyhouse.plans.store import Store
from tallyhouse.session import work_dir
from tallyhouse.sources.tables import read_table
from tallyhouse.jobs.common import job

REPORT_TIME = "2026-01-01"


def _t(spark, root, name):
    return read_table(spark, root, name)


@job
def validation_counts(spark: SparkSession, root: str) -> DataFrame:
    return gov.validation_counts(_t(spark, root, "validation_log"))


@job
def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    return gov.batch_summary(_t(spark, root, "validation_log"))


@job
def routing_metrics(spark: SparkSession, root: str) -> DataFrame:
    return gov.routing_metrics(_t(spark, root, "storage_ops"))


@job
def validation_success_by_entity(spark: SparkSession, root: str, as_of: str = REPORT_TIME) -> DataFrame:
    return gov.validation_success_by_entity(_t(spark, root, "validation_log"), utc_timestamp_literal(as_of))


@job
def batch_performance_trend(spark: SparkSession, root: str, as_of: str = REPORT_TIME) -> DataFrame:
    return gov.batch_performance_trend(_t(spark, root, "batch_log"), utc_timestamp_literal(as_of))


@job
def failure_rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    return gov.failure_rate_alerts(
        _t(spark, root, "validation_log"), _t(spark, root, "storage_ops"), _t(spark, root, "batch_log")
    )


@job
def storage_operation_log(spark: SparkSession, root: str) -> DataFrame:
    """Every copy, move and delete with its severity, appended once to the log in the work folder."""
    rows = gov.storage_operation_log(_t(spark, root, "storage_ops"))
    return Store(spark, work_dir(spark, "operations")).append_once(rows, "storage_operation_log", "op_id")


@job
def file_throughput(spark: SparkSession, root: str) -> DataFrame:
    return gov.file_throughput(_t(spark, root, "storage_ops"))


@job
def recent_failures(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return gov.recent_failures(_t(spark, root, "validation_log"), _t(spark, root, "quality_failures"), k)


@job
def run_status_history(spark: SparkSession, root: str) -> DataFrame:
    return gov.run_status_history(_t(spark, root, "ingestion_log"))


@job
def system_adoption(spark: SparkSession, root: str) -> DataFrame:
    return gov.mart_system_adoption(_t(spark, root, "ingestion_log"), _t(spark, root, "quality_failures"))


@job
def load_performance(spark: SparkSession, root: str) -> DataFrame:
    return gov.mart_load_performance(_t(spark, root, "ingestion_log"))


@job
def data_freshness(spark: SparkSession, root: str, as_of: str = REPORT_TIME) -> DataFrame:
    return gov.data_freshness(_t(spark, root, "ingestion_log"), F.to_date(F.lit(as_of)))


@job
def row_volume_trend(spark: SparkSession, root: str) -> DataFrame:
    return gov.row_volume_trend(_t(spark, root, "ingestion_log"))


@job
def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    return gov.audit_trail(_t(spark, root, "validation_log"), _t(spark, root, "quality_failures"))


@job
def triage_failures(spark: SparkSession, root: str) -> DataFrame:
    return quality.triage_failures(_t(spark, root, "quality_failures"))


@job
def plan_routes(spark: SparkSession, root: str, as_of: str = REPORT_TIME) -> DataFrame:
    return routing.plan_routes(_t(spark, root, "validation_log"), F.to_date(F.lit(as_of)))


@job
def plan_validated_paths(spark: SparkSession, root: str) -> DataFrame:
    return routing.plan_validated_paths(_t(spark, root, "validation_log"))


@job
def partition_paths(spark: SparkSession, root: str) -> DataFrame:
    return routing.parse_partition_paths(_t(spark, root, "storage_ops"))


@job
def file_retention(spark: SparkSession, root: str, as_of: str = "2026-01-12") -> DataFrame:
    return routing.apply_file_retention(_t(spark, root, "storage_ops"), utc_timestamp_literal(as_of))


# Reference SQL (DuckDB, tables registered as views by name) stating what the
# reports above return; the tests compare each report with it.

VALIDATION_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT ON (validation_id) * FROM validation_log)
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS entity_type, count(*) AS files,
       count(*) FILTER (WHERE validation_status = 'PASS') AS passed,
       count(*) - count(*) FILTER (WHERE validation_status = 'PASS') AS not_passed
FROM v
UNION ALL
SELECT 'entity', entity_type, count(*), count(*) FILTER (WHERE validation_status = 'PASS'),
       count(*) - count(*) FILTER (WHERE validation_status = 'PASS')
FROM v GROUP BY entity_type
"""

BATCH_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT ON (validation_id) * FROM validation_log),
r AS (
  SELECT run_id, count(*) AS total_files,
         count(*) FILTER (WHERE validation_status = 'PASS') AS successful_files,
         min(validation_timestamp) AS batch_timestamp, max(validation_timestamp) AS last_ts,
         coalesce(list_sort(list(DISTINCT entity_type) FILTER (WHERE entity_type IS NOT NULL)), []) AS ents
  FROM v GROUP BY run_id)
SELECT run_id, batch_timestamp, total_files, successful_files, total_files - successful_files AS failed_files,
       (epoch_us(last_ts) - epoch_us(batch_timestamp)) // 1000 AS processing_time_ms,
       CASE WHEN (epoch_us(last_ts) - epoch_us(batch_timestamp)) // 1000 > 0
            THEN successful_files / (((epoch_us(last_ts) - epoch_us(batch_timestamp)) // 1000) / 1000.0)
            ELSE 0.0 END AS throughput_files_per_second,
       successful_files * 100.0 / total_files AS success_rate_percent,
       ents AS entity_types_processed
FROM r
"""

ROUTING_METRICS_SQL = """
SELECT count(*) AS total_routes,
       count(*) FILTER (WHERE success) AS successful_routes,
       count(*) FILTER (WHERE NOT success) AS failed_routes,
       count(*) FILTER (WHERE success AND routing_type = 'passed') AS passed_files,
       count(*) FILTER (WHERE success AND routing_type = 'failed') AS failed_files,
       count(*) FILTER (WHERE routing_type = 'error') AS errors,
       CAST(coalesce(avg(duration_ms), 0) AS DOUBLE) AS avg_duration_ms
FROM storage_ops WHERE validation_id IS NOT NULL
"""

STORAGE_OPERATION_LOG_SQL = """
SELECT op_id, operation, source_path, destination_path, success, duration_ms, occurred_at,
       CASE WHEN success THEN 'INFO' ELSE 'ERROR' END AS severity,
       CASE WHEN NOT success THEN error_message END AS message
FROM storage_ops
"""

FILE_THROUGHPUT_SQL = """
SELECT op_id, filename, size_bytes / 1048576.0 AS size_mib,
       CASE WHEN duration_ms > 0 THEN (size_bytes / 1048576.0) / (duration_ms / 1000.0) ELSE 0.0 END AS mib_per_second
FROM storage_ops WHERE size_bytes IS NOT NULL
"""

RUN_STATUS_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM ingestion_log),
r AS (
  SELECT run_id, min(started_at) AS st,
         CASE WHEN bool_or(status = 'FAILED') THEN 'FAILED'
              WHEN bool_or(status = 'PARTIAL') THEN 'PARTIAL' ELSE 'SUCCESS' END AS status
  FROM s GROUP BY run_id)
SELECT CAST(timezone('UTC', st) AS DATE) AS run_date,
       count(*) FILTER (WHERE status = 'SUCCESS') AS success_runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
       count(*) FILTER (WHERE status = 'PARTIAL') AS partial_runs
FROM r GROUP BY 1
"""

ROW_VOLUME_TREND_SQL = """
WITH s AS (SELECT DISTINCT * FROM ingestion_log)
SELECT entity_type, CAST(timezone('UTC', started_at) AS DATE) AS load_day,
       sum(rows_processed) AS rows_processed, count(*) AS loads
FROM s WHERE entity_type IS NOT NULL GROUP BY 1, 2
"""

DATA_FRESHNESS_SQL = """
WITH s AS (SELECT DISTINCT * FROM ingestion_log)
SELECT entity_type, max(completed_at) AS last_loaded_at,
       CAST(DATE '2026-01-01' - CAST(timezone('UTC', max(completed_at)) AS DATE) AS INTEGER) AS days_stale
FROM s WHERE status = 'SUCCESS' AND entity_type IS NOT NULL AND completed_at IS NOT NULL
GROUP BY entity_type
"""

TRIAGE_FAILURES_SQL = """
WITH q AS (
  SELECT assertion_id, assertion_name,
         CASE WHEN total_row_count = 0 THEN 1.0 ELSE failed_row_count / total_row_count END AS share
  FROM quality_failures)
SELECT assertion_id, assertion_name, share,
       CASE WHEN starts_with(assertion_name, 'assert_referential_integrity') AND share <= 0.01 THEN 'retry_once'
            WHEN starts_with(assertion_name, 'assert_no_null') AND share > 0.01 THEN 'quarantine_and_escalate'
            ELSE 'escalate' END AS action
FROM q
"""

PLAN_VALIDATED_PATHS_SQL = """
WITH v AS (SELECT DISTINCT ON (validation_id) * FROM validation_log),
d AS (
  SELECT *, CASE WHEN regexp_full_match(file_date, '[0-9]{8}')
                 THEN strftime(try_strptime(file_date, '%Y%m%d'), '%Y-%m-%d') END AS iso
  FROM v)
SELECT validation_id,
       CASE WHEN validation_status = 'PASS' AND entity_type IS NOT NULL AND load_type IS NOT NULL AND iso IS NOT NULL
                 AND (load_type <> 'delta' OR batch_id IS NOT NULL)
            THEN 'validated/load_type=' || load_type || '/entity_type=' || entity_type || '/date=' || iso || '/' ||
                 CASE WHEN load_type = 'delta' THEN entity_type || '_delta_' || batch_id || '_' || iso || '.csv'
                      ELSE entity_type || '_full_' || iso || '.csv' END
            ELSE 'quarantine/' || filename END AS destination_path,
       NOT (validation_status = 'PASS' AND entity_type IS NOT NULL AND load_type IS NOT NULL AND iso IS NOT NULL
            AND (load_type <> 'delta' OR batch_id IS NOT NULL)) AS quarantined
FROM d
"""

PLAN_ROUTES_SQL = """
WITH v AS (SELECT DISTINCT ON (validation_id) * FROM validation_log)
SELECT validation_id, filename,
       CASE WHEN validation_status = 'PASS' THEN 'passed' ELSE 'failed' END AS routing_type,
       CASE WHEN validation_status IS DISTINCT FROM 'PASS' THEN 'failed/' || filename
            WHEN load_type = 'delta' THEN 'processed/' || coalesce(entity_type, 'unknown') || '/load_type=delta/date=' ||
                 CASE WHEN length(file_date) = 8
                      THEN substr(file_date, 1, 4) || '-' || substr(file_date, 5, 2) || '-' || substr(file_date, 7, 2)
                      ELSE '2026-01-01' END || '/' || filename
            ELSE 'processed/' || coalesce(entity_type, 'unknown') || '/load_type=full/' || filename END AS destination_path
FROM v
"""
