"""Streaming jobs run over a stored table to the end of its input.

Each job streams the table's files, processes everything available
(``availableNow``) with its checkpoint in a new folder, and returns the
state the stream keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.plans.dashboards import AS_OF
from civicflow.session import scratch_path
from civicflow.sources import read_table
from civicflow.streaming import alerts, intake, lifecycle, quota
from civicflow.streaming.common import run_to_end, table_stream


def quota_over_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses over the per-minute quota, counted from the streamed access log."""
    out = scratch_path(spark, "quota_stream")
    run_to_end(quota.start(table_stream(spark, tables_dir, "request_log"), out, f"{out}/_checkpoint"))
    return quota.results(spark, out)


def intake_over_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every submission, from intake run over the streamed submissions."""
    out = scratch_path(spark, "submission_stream")
    run_to_end(intake.start(table_stream(spark, tables_dir, "submissions"), out, f"{out}/_checkpoint"))
    return intake.outcomes(spark, out)


def dashboard_over_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly dashboard kept current while submissions stream in and become reports."""
    out = scratch_path(spark, "dashboard_stream")
    base = read_table(spark, tables_dir, "reports")
    intake.start_dashboard(base, out)
    run_to_end(intake.start(table_stream(spark, tables_dir, "submissions"), out, f"{out}/_checkpoint", base))
    return intake.dashboard_at(spark, out, base, AS_OF)


def lifecycle_over_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's status, update time and response time after the streamed status events."""
    out = scratch_path(spark, "lifecycle_stream")
    base = read_table(spark, tables_dir, "reports")
    run_to_end(lifecycle.start(table_stream(spark, tables_dir, "status_events"), base, out, f"{out}/_checkpoint"))
    return lifecycle.snapshot(spark, out, base).select("id", "status", "updated_at", "response_time_minutes")


def alerts_over_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert episodes from the four rules evaluated over the streamed metric samples."""
    out = scratch_path(spark, "alert_stream")
    run_to_end(alerts.start(table_stream(spark, tables_dir, "metric_samples"), out, f"{out}/_checkpoint"))
    return alerts.episodes(spark, out)


def _dashboard_sql() -> str:
    from civicflow.plans.intake import SUBMISSION_OUTCOMES_SQL

    return "WITH outcomes AS (" + SUBMISSION_OUTCOMES_SQL + """),
allr AS (
  SELECT created_at, status, resolved_at, severity, user_id FROM reports
  UNION ALL SELECT created_at, 'pending', NULL, NULL, user_id FROM outcomes WHERE error IS NULL
)
SELECT date_trunc('hour', created_at) AS hour, count(*) AS total_reports,
  count(CASE WHEN status = 'resolved' THEN 1 END) AS resolved_reports,
  avg((epoch_us(coalesce(resolved_at, TIMESTAMPTZ '2024-01-31 00:00:00+00')) - epoch_us(created_at)) / 60000000.0)
    AS avg_resolution_time,
  avg(severity) AS avg_severity,
  count(DISTINCT user_id) AS unique_reporters,
  count(CASE WHEN severity >= 4 THEN 1 END) AS high_severity_count
FROM allr
WHERE created_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1
"""


def _lifecycle_sql() -> str:
    from civicflow.plans.lifecycle import _APPLICABLE_EVENTS

    return "WITH " + _APPLICABLE_EVENTS + """,
q AS (
  SELECT report_id,
         CAST(round((epoch_us(event_time) - epoch_us(created_at)) / 60000000.0) AS INTEGER) AS m,
         row_number() OVER (PARTITION BY report_id ORDER BY event_time DESC, event_id DESC) AS rn
  FROM steps WHERE from_status = 'pending' AND status = 'in_progress'
)
SELECT r.id, coalesce(l.status, r.status) AS status, coalesce(l.event_time, r.updated_at) AS updated_at,
       coalesce(q.m, r.response_time_minutes) AS response_time_minutes
FROM reports r LEFT JOIN last_ev l ON l.report_id = r.id LEFT JOIN q ON q.report_id = r.id AND q.rn = 1
"""


# DuckDB statements of the streaming jobs: each equals its batch form.
DASHBOARD_OVER_STREAM_SQL = _dashboard_sql()
LIFECYCLE_OVER_STREAM_SQL = _lifecycle_sql()
