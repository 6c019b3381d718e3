"""Jobs that apply staff status changes and verdicts to report snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import lifecycle as ops, report_store, verification
from civicflow.plans.dashboards import AS_OF, DASHBOARD_VALUES_SQL
from civicflow.plans.intake import SUBMISSION_OUTCOMES_SQL
from civicflow.plans.verification import PENDING_VERDICTS_SQL, REUSABLE_VERDICTS_SQL
from civicflow.session import scratch_path
from civicflow.sources import read_table
from civicflow.sources.sinks import append_history, read_reports, write_reports
from civicflow.session import cut_lineage

# Model version stamped on audit rows written by these jobs.
MODEL_VERSION = "civicflow-batch-1"


def status_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all staff status events; store the next snapshot and the refused events."""
    reports = read_table(spark, tables_dir, "reports")
    applicable, refused = ops.split_events(reports, read_table(spark, tables_dir, "status_events"))
    out = scratch_path(spark, "status_updates")
    write_reports(ops.apply_status(reports, applicable), f"{out}/reports")
    refused.write.mode("overwrite").parquet(f"{out}/refused_events")
    return read_reports(spark, f"{out}/reports").select("id", "status", "updated_at")


def refused_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff status events that cannot apply, with the reason."""
    reports = read_table(spark, tables_dir, "reports")
    _applicable, refused = ops.split_events(reports, read_table(spark, tables_dir, "status_events"))
    return refused


def response_within_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reports that work began on within 24 hours, per category and week."""
    reports = read_table(spark, tables_dir, "reports")
    applicable, _ = ops.split_events(reports, read_table(spark, tables_dir, "status_events"))
    return ops.response_share(reports, applicable, "2024-01-31 00:00:00")


def response_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes each report waited before a direct pending -> in_progress step."""
    reports = read_table(spark, tables_dir, "reports")
    applicable, _ = ops.split_events(reports, read_table(spark, tables_dir, "status_events"))
    return ops.apply_response_time(reports, applicable).select("id", "response_time_minutes")


def transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many applied changes moved reports from one status to another."""
    reports = read_table(spark, tables_dir, "reports")
    applicable, _ = ops.split_events(reports, read_table(spark, tables_dir, "status_events"))
    return ops.transition_counts(reports, applicable)


def resolution_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all staff status events, recording when each report was resolved; store the next snapshot."""
    reports = read_table(spark, tables_dir, "reports")
    applicable, _ = ops.split_events(reports, read_table(spark, tables_dir, "status_events"))
    out = scratch_path(spark, "resolution")
    write_reports(ops.apply_status(reports, applicable, stamp_resolution=True), f"{out}/reports")
    return read_reports(spark, f"{out}/reports").select("id", "resolved_at", "resolved_time_minutes")


def dated_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dated status history of every live report, from staff events and verdicts."""
    reports = read_table(spark, tables_dir, "reports")
    applicable, _ = ops.split_events(reports, read_table(spark, tables_dir, "status_events"))
    out = scratch_path(spark, "report_history")
    ops.status_history(reports, applicable, read_table(spark, tables_dir, "verdicts")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def verdict_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, how often verdicts agree with the later decision of staff."""
    reports = read_table(spark, tables_dir, "reports")
    applicable, _ = ops.split_events(reports, read_table(spark, tables_dir, "status_events"))
    return ops.model_accuracy(reports, applicable, read_table(spark, tables_dir, "verdicts"))


def staff_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staff member's daily status changes, reports touched and resolutions."""
    return ops.admin_activity(read_table(spark, tables_dir, "status_events"))


def verdict_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply logged verdicts; store the next snapshot, unmatched verdicts and audit rows."""
    reports = read_table(spark, tables_dir, "reports")
    verdicts = read_table(spark, tables_dir, "verdicts")
    applicable, unmatched = ops.split_verdicts(reports, verdicts)
    out = scratch_path(spark, "apply_verdicts")
    write_reports(ops.apply_verdicts(reports, applicable), f"{out}/reports")
    unmatched.write.mode("overwrite").parquet(f"{out}/unmatched_verdicts")
    append_history(ops.audit_rows(reports, verdicts, MODEL_VERSION), f"{out}/verifications")
    return read_reports(spark, f"{out}/reports").select("id", "status", "severity", "ai_confidence", "updated_at")


def audit_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append an audit row per accepted verdict on a live report; return the new rows."""
    reports = read_table(spark, tables_dir, "reports")
    verdicts = read_table(spark, tables_dir, "verdicts")
    new = append_history(ops.audit_rows(reports, verdicts, MODEL_VERSION), scratch_path(spark, "audit") + "/h")
    return new.drop("model_version")


def newest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest verification audit row per report."""
    return ops.latest_per_report(read_table(spark, tables_dir, "verifications"), 1)


def unverified_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live pending reports that no verification has reached."""
    return ops.backlog(
        read_table(spark, tables_dir, "reports"), read_table(spark, tables_dir, "verdicts"),
        read_table(spark, tables_dir, "verifications"),
    )


def reporter_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporter, the share of judged reports that verification accepted."""
    return ops.reporter_accuracy(read_table(spark, tables_dir, "reports"), read_table(spark, tables_dir, "verdicts"))


def dashboard_after_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the reports with their dashboard, apply the status events, and read the updated dashboard."""
    store = report_store.create_store(read_table(spark, tables_dir, "reports"), scratch_path(spark, "dashboard_refresh"))
    report_store.apply_changes(store, events=read_table(spark, tables_dir, "status_events"), stamp_times=False)
    return report_store.dashboard_at(store, AS_OF)


def published_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge new submissions, verdicts and staff events into the stored reports as one version.

    Refused submissions and events are stored beside it with their reasons.
    """
    out = scratch_path(spark, "publish_changes")
    store = report_store.create_store(read_table(spark, tables_dir, "reports"), f"{out}/store")
    outcome = report_store.apply_changes(
        store, *[read_table(spark, tables_dir, name) for name in ("submissions", "verdicts", "status_events")]
    )
    refused = outcome.submissions.filter(F.col("error").isNotNull())
    refused.select("submission_id", "received_at", "error", "body").write.parquet(f"{out}/quarantine")
    outcome.refused_events.write.parquet(f"{out}/refused_events")
    sources = outcome.submissions.select(F.col("report_id").alias("id"), "submission_id").filter(F.col("id").isNotNull())
    return store.read("reports", outcome.version).join(sources, "id", "left").select(
        F.col("submission_id").isNotNull().alias("added"), F.coalesce("submission_id", "id").alias("source_id"),
        "report_month", "status", "severity", "ai_confidence", "updated_at",
    )


def verification_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify every waiting report, reusing recent verdicts, and write the outcomes back.

    The next report table, its dashboard and the verdicts that can be reused
    later are published as one version; each accepted verdict adds an audit row.
    """
    reports = read_table(spark, tables_dir, "reports")
    detections, replies = read_table(spark, tables_dir, "detections"), read_table(spark, tables_dir, "llm_responses")
    out = scratch_path(spark, "verification_cycle")
    store = report_store.create_store(reports, f"{out}/store")
    verdicts = verification.verify_or_reuse(
        reports, read_table(spark, tables_dir, "verdicts"),
        lambda rest: verification.verify_pending(rest, detections, replies), AS_OF,
    ).transform(cut_lineage)
    report_store.apply_changes(store, verdicts=verdicts)
    append_history(ops.audit_rows(reports, verdicts, MODEL_VERSION), f"{out}/verifications")
    outcome = F.when(F.col("from_cache"), "reused").when(F.col("verified"), "accepted").otherwise("rejected")
    judged = verdicts.filter(F.col("error").isNull()).select(
        F.col("report_id").alias("id"), outcome.alias("outcome"),
        F.when(F.col("verified"), F.col("ai_confidence")).alias("_exact"),
    ).distinct()
    return store.read("reports").join(judged, "id", "left").select(
        "id", "outcome", "status", "severity",
        F.coalesce("_exact", F.col("ai_confidence").cast("double")).alias("ai_confidence"), "updated_at",
    )


_APPLICABLE_EVENTS = """
ev AS (SELECT DISTINCT ON (event_id) * FROM status_events),
ap AS (
  SELECT * FROM ev
  WHERE status IN ('pending', 'verified', 'rejected', 'in_progress', 'resolved')
    AND report_id IN (SELECT id FROM reports WHERE deleted_at IS NULL)
),
last_ev AS (
  SELECT * FROM (
    SELECT report_id, status, event_time,
           row_number() OVER (PARTITION BY report_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM ap) x WHERE rn = 1
),
steps AS (
  SELECT a.report_id, a.event_id, a.event_time, a.status, r.created_at,
         CASE WHEN row_number() OVER w = 1 THEN r.status ELSE lag(a.status) OVER w END AS from_status
  FROM ap a JOIN reports r ON r.id = a.report_id
  WINDOW w AS (PARTITION BY a.report_id ORDER BY a.event_time, a.event_id)
)
"""

# DuckDB statements of the lifecycle jobs, used to test them.
STATUS_SNAPSHOT_SQL = "WITH " + _APPLICABLE_EVENTS + """
SELECT r.id, coalesce(l.status, r.status) AS status, coalesce(l.event_time, r.updated_at) AS updated_at
FROM reports r LEFT JOIN last_ev l ON l.report_id = r.id
"""

RESPONSE_MINUTES_SQL = "WITH " + _APPLICABLE_EVENTS + """,
q AS (
  SELECT report_id,
         CAST(round((epoch_us(event_time) - epoch_us(created_at)) / 60000000.0) AS INTEGER) AS m,
         row_number() OVER (PARTITION BY report_id ORDER BY event_time DESC, event_id DESC) AS rn
  FROM steps WHERE from_status = 'pending' AND status = 'in_progress'
)
SELECT r.id, coalesce(q.m, r.response_time_minutes) AS response_time_minutes
FROM reports r LEFT JOIN q ON q.report_id = r.id AND q.rn = 1
"""

RESPONSE_WITHIN_DAY_SQL = """
WITH started AS (
  SELECT report_id, min(event_time) AS t FROM status_events WHERE status = 'in_progress' GROUP BY 1
)
SELECT category, CAST(date_trunc('week', created_at) AS DATE) AS week, count(*) AS reports,
  count(*) FILTER (response_time_minutes <= 1440 OR t <= created_at + INTERVAL 24 HOUR) AS in_time,
  count(*) FILTER (response_time_minutes <= 1440 OR t <= created_at + INTERVAL 24 HOUR) / count(*) AS share
FROM reports LEFT JOIN started ON report_id = id
WHERE deleted_at IS NULL AND created_at <= TIMESTAMPTZ '2024-01-30 00:00:00+00'
GROUP BY 1, 2
"""

TRANSITIONS_SQL = "WITH " + _APPLICABLE_EVENTS + """
SELECT from_status, status AS to_status, count(*) AS transitions FROM steps GROUP BY 1, 2
"""

RESOLUTION_MINUTES_SQL = "WITH " + _APPLICABLE_EVENTS + """,
n AS (
  SELECT s.*, r.resolved_at, row_number() OVER (PARTITION BY report_id ORDER BY event_time, event_id) AS n
  FROM steps s JOIN reports r ON r.id = s.report_id
), q AS (
  SELECT DISTINCT ON (report_id) report_id, event_time,
    CAST(round((epoch_us(event_time) - epoch_us(created_at)) / 60000000.0) AS INTEGER) AS m
  FROM n WHERE status = 'resolved' AND (from_status IS DISTINCT FROM 'resolved' OR n = 1 AND resolved_at IS NULL)
  ORDER BY report_id, event_time DESC, event_id DESC
)
SELECT r.id, coalesce(q.event_time, r.resolved_at) AS resolved_at, coalesce(q.m, r.resolved_time_minutes) AS resolved_time_minutes
FROM reports r LEFT JOIN q ON q.report_id = r.id
"""

DATED_STATUSES_SQL = "WITH " + _APPLICABLE_EVENTS + """,
c AS (
  SELECT report_id, event_time AS t, 1 AS kind, event_id AS tie, status FROM ap
  UNION ALL
  SELECT report_id, verified_at, 0, CASE WHEN verified THEN 1 ELSE 0 END, CASE WHEN verified THEN 'verified' ELSE 'rejected' END
  FROM verdicts WHERE error IS NULL
), m AS (
  SELECT id, created_at AS f, NULL AS t, -1 AS kind, 0 AS tie, 'pending' AS status FROM reports WHERE deleted_at IS NULL
  UNION ALL
  SELECT id, greatest(t, created_at), t, kind, tie, c.status FROM c JOIN reports ON id = report_id WHERE deleted_at IS NULL
), o AS (
  SELECT DISTINCT ON (id, f) id, f, status FROM m ORDER BY id, f, t DESC NULLS LAST, kind DESC, tie DESC
), p AS (SELECT *, lag(status) OVER (PARTITION BY id ORDER BY f) AS before FROM o)
SELECT id AS report_id, status, f AS valid_from, lead(f) OVER (PARTITION BY id ORDER BY f) AS valid_to
FROM p WHERE before IS DISTINCT FROM status
"""

VERDICT_ACCURACY_SQL = "WITH " + _APPLICABLE_EVENTS + """,
d AS (
  SELECT DISTINCT ON (report_id) report_id, event_time, status <> 'rejected' AS issue FROM ap WHERE status <> 'pending'
  ORDER BY report_id, event_time DESC, event_id DESC
), j AS (
  SELECT category, coalesce(verified, false) AS yes, issue
  FROM (SELECT DISTINCT * FROM verdicts WHERE error IS NULL AND NOT from_cache) v
  JOIN d ON d.report_id = v.report_id AND d.event_time >= v.verified_at
  JOIN reports r ON r.id = v.report_id AND r.deleted_at IS NULL
)
SELECT category, count(*) AS judged, count(*) FILTER (yes AND issue) AS right_accepts,
  count(*) FILTER (yes AND NOT issue) AS wrong_accepts, count(*) FILTER (NOT yes AND NOT issue) AS right_rejects,
  count(*) FILTER (NOT yes AND issue) AS wrong_rejects, count(*) FILTER (yes = issue) / count(*) AS accuracy
FROM j GROUP BY 1
"""

STAFF_ACTIVITY_SQL = """
SELECT admin_id, CAST(event_time AS DATE) AS day, count(*) AS events,
       count(DISTINCT report_id) AS reports, count(CASE WHEN status = 'resolved' THEN 1 END) AS resolved
FROM (SELECT DISTINCT ON (event_id) * FROM status_events) e
WHERE admin_id IS NOT NULL GROUP BY 1, 2
"""

VERDICT_SNAPSHOT_SQL = """
WITH ap AS (
  SELECT * FROM verdicts
  WHERE error IS NULL AND report_id IN (SELECT id FROM reports WHERE deleted_at IS NULL)
), l AS (
  SELECT * FROM (
    SELECT report_id, verified, verified_at, row_number() OVER (PARTITION BY report_id
           ORDER BY verified_at DESC, verified DESC, ai_confidence DESC NULLS LAST) AS rn FROM ap) x
  WHERE rn = 1
), a AS (
  SELECT * FROM (
    SELECT report_id, severity, ai_confidence, row_number() OVER (PARTITION BY report_id
           ORDER BY verified_at DESC, ai_confidence DESC NULLS LAST) AS rn FROM ap WHERE verified) x
  WHERE rn = 1
)
SELECT r.id,
  CASE WHEN l.report_id IS NULL THEN r.status WHEN l.verified THEN 'verified' ELSE 'rejected' END AS status,
  CASE WHEN a.report_id IS NOT NULL THEN a.severity ELSE r.severity END AS severity,
  CASE WHEN a.report_id IS NOT NULL
       THEN CAST(CAST(CAST(a.ai_confidence AS VARCHAR) AS DECIMAL(18, 9)) AS DECIMAL(3, 2))
       ELSE r.ai_confidence END AS ai_confidence,
  coalesce(l.verified_at, r.updated_at) AS updated_at
FROM reports r LEFT JOIN l ON l.report_id = r.id LEFT JOIN a ON a.report_id = r.id
"""

VERIFICATION_CYCLE_SQL = f"""
WITH v AS ({PENDING_VERDICTS_SQL}), u AS ({REUSABLE_VERDICTS_SQL}),
o AS (
  SELECT v.report_id, CASE WHEN u.reused THEN 'reused' WHEN v.verified THEN 'accepted' ELSE 'rejected' END AS outcome,
    CASE WHEN u.reused THEN u.severity ELSE v.severity END AS severity,
    CASE WHEN u.reused THEN u.ai_confidence ELSE v.ai_confidence END AS ai_confidence
  FROM v JOIN u ON u.report_id = v.report_id
)
SELECT r.id, o.outcome,
  CASE WHEN o.outcome = 'rejected' THEN 'rejected' WHEN o.outcome IS NULL THEN r.status ELSE 'verified' END AS status,
  CASE WHEN o.outcome IN ('reused', 'accepted') THEN o.severity ELSE r.severity END AS severity,
  CASE WHEN o.outcome IN ('reused', 'accepted') THEN o.ai_confidence ELSE r.ai_confidence END AS ai_confidence,
  CASE WHEN o.outcome IS NULL THEN r.updated_at ELSE TIMESTAMPTZ '2024-01-31 00:00:00+00' END AS updated_at
FROM reports r LEFT JOIN o ON o.report_id = r.id
"""

REFUSED_STATUS_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM status_events)
SELECT *, CASE WHEN status IS NULL
                 OR status NOT IN ('pending', 'verified', 'rejected', 'in_progress', 'resolved')
               THEN 'invalid status' ELSE 'report not found' END AS reason
FROM ev
WHERE status IS NULL OR status NOT IN ('pending', 'verified', 'rejected', 'in_progress', 'resolved')
   OR report_id NOT IN (SELECT id FROM reports WHERE deleted_at IS NULL)
"""

NEWEST_AUDIT_SQL = """
SELECT report_id, id, created_at, ai_confidence, severity_score, model_version FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY created_at DESC, id) AS rn FROM verifications
) x WHERE rn = 1
"""

UNVERIFIED_BACKLOG_SQL = """
SELECT id, category, created_at FROM reports r
WHERE deleted_at IS NULL AND status = 'pending'
  AND NOT EXISTS (SELECT 1 FROM verdicts v WHERE v.error IS NULL AND v.report_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM verifications w WHERE w.report_id = r.id)
"""

REPORTER_PRECISION_SQL = """
WITH t AS (SELECT report_id, max(verified_at) AS m FROM verdicts WHERE error IS NULL GROUP BY 1),
l AS (
  SELECT v.report_id, bool_or(v.verified) AS acc
  FROM verdicts v JOIN t ON t.report_id = v.report_id AND v.verified_at = t.m
  WHERE v.error IS NULL GROUP BY 1
)
SELECT r.user_id, count(*) AS judged, count(CASE WHEN acc THEN 1 END) AS accepted,
       count(*) - count(CASE WHEN acc THEN 1 END) AS rejected,
       count(CASE WHEN acc THEN 1 END) / count(*) AS accuracy
FROM l JOIN reports r ON r.id = l.report_id GROUP BY 1
"""

DASHBOARD_AFTER_EVENTS_SQL = "WITH " + _APPLICABLE_EVENTS + """,
nxt AS (
  SELECT r.* REPLACE (coalesce(l.status, r.status) AS status)
  FROM reports r LEFT JOIN last_ev l ON l.report_id = r.id
), t AS (SELECT TIMESTAMPTZ '2024-01-31 00:00:00+00' AS as_of)
SELECT date_trunc('hour', created_at) AS hour, """ + DASHBOARD_VALUES_SQL + """
FROM nxt, t WHERE created_at > as_of - INTERVAL 30 DAY GROUP BY 1
"""

DASHBOARD_READINGS_SQL = f"""
WITH s AS ({STATUS_SNAPSHOT_SQL}), q AS ({RESOLUTION_MINUTES_SQL}),
nxt AS (
  SELECT r.* REPLACE (s.status AS status, q.resolved_at AS resolved_at)
  FROM reports r JOIN s ON s.id = r.id JOIN q ON q.id = r.id
), t AS (SELECT unnest([
  TIMESTAMPTZ '2024-01-31 00:00:00+00', TIMESTAMPTZ '2024-02-07 12:30:00+00', TIMESTAMPTZ '2024-02-20 18:45:00+00'
]) AS as_of)
SELECT as_of, date_trunc('hour', created_at) AS hour, {DASHBOARD_VALUES_SQL}
FROM nxt JOIN t ON created_at > as_of - INTERVAL 30 DAY GROUP BY 1, 2
"""

PUBLISHED_CHANGES_SQL = f"""
WITH o AS ({SUBMISSION_OUTCOMES_SQL}),
live AS (SELECT id FROM reports WHERE deleted_at IS NULL),
c AS (
  SELECT DISTINCT report_id, verified_at AS t, 0 AS kind, coalesce(verified, false) AS yes, ai_confidence AS conf, severity, 0 AS tie,
    CASE WHEN verified THEN 'verified' ELSE 'rejected' END AS status
  FROM verdicts WHERE error IS NULL AND report_id IN (SELECT id FROM live)
  UNION ALL
  SELECT DISTINCT report_id, event_time, 1, false, NULL, NULL, event_id, status FROM status_events
  WHERE status IN ('pending', 'verified', 'rejected', 'in_progress', 'resolved') AND report_id IN (SELECT id FROM live)
), l AS (
  SELECT DISTINCT ON (report_id) * FROM c
  ORDER BY report_id, t DESC, kind DESC, yes DESC, conf DESC NULLS LAST, severity DESC NULLS LAST, tie DESC
), a AS (
  SELECT DISTINCT ON (report_id) * FROM c WHERE yes
  ORDER BY report_id, t DESC, conf DESC NULLS LAST, severity DESC NULLS LAST
)
SELECT false AS added, r.id AS source_id, r.report_month, coalesce(l.status, r.status) AS status,
  CASE WHEN a.report_id IS NULL THEN r.severity ELSE a.severity END AS severity,
  CASE WHEN a.report_id IS NULL THEN r.ai_confidence
    ELSE CAST(CAST(CAST(a.conf AS VARCHAR) AS DECIMAL(18, 9)) AS DECIMAL(3, 2)) END AS ai_confidence,
  coalesce(l.t, r.updated_at) AS updated_at
FROM reports r LEFT JOIN l ON l.report_id = r.id LEFT JOIN a ON a.report_id = r.id
UNION ALL
SELECT true, submission_id, report_month, 'pending', NULL, NULL, received_at FROM o WHERE error IS NULL
"""
