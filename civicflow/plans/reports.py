"""Report and user queries: lookups, pages, queues, joins, constraints and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import jsonfn
from civicflow.operators import constraints, reports as ops
from civicflow.operators.filters import live
from civicflow.schemas import REPORTS
from civicflow.session import scratch_path
from civicflow.sources import read_table
from civicflow.sources.tables import read_reports_months
from civicflow.plans.search import CENTRE_LAT, CENTRE_LNG


def reports_for_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows of the live reports named by staff status events."""
    reports = read_table(spark, tables_dir, "reports")
    events = read_table(spark, tables_dir, "status_events")
    found = ops.by_id(reports, events, "report_id")
    return ops.detail_shape(found).select(
        "id", "user_id", "category", "coords", "status", "severity", "ai_confidence",
        "created_at", "updated_at",
    )


def history_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page (20 rows) of every user's live reports, newest first."""
    return ops.user_history(read_table(spark, tables_dir, "reports"), read_table(spark, tables_dir, "users"))


def waiting_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live pending or verified reports, most severe first, then oldest."""
    return ops.work_queue(read_table(spark, tables_dir, "reports"))


def severe_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live reports of severity 4 or 5 not yet resolved."""
    return ops.open_high_severity(read_table(spark, tables_dir, "reports"))


def top_reporters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 live users with the most impact points."""
    return ops.leaderboard(read_table(spark, tables_dir, "users"), 100)


def verified_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified live users whose home lies within 5 km of the centre."""
    users = read_table(spark, tables_dir, "users")
    return ops.find_users(users, verified=True, near=(CENTRE_LAT, CENTRE_LNG, 5000.0))


def reports_with_reporters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live report with its reporter's name, phone and impact points."""
    return ops.with_reporter(read_table(spark, tables_dir, "reports"), read_table(spark, tables_dir, "users"))


def constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of reports and users that break the declared constraints."""
    return constraints.check_constraints(
        read_table(spark, tables_dir, "reports"), read_table(spark, tables_dir, "users")
    )


def recent_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of months 2023_11 to 2024_01, with their declared types."""
    return read_reports_months(spark, tables_dir, "2023_11", "2024_01")


def metadata_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each report has object metadata, and its reporting device."""
    reports = jsonfn.with_strict_object(read_table(spark, tables_dir, "reports").select("id", "metadata"), "metadata", "_v")
    v = F.col("_v")
    return reports.select(
        "id", jsonfn.is_object(v).alias("has_metadata"), jsonfn.top_level_string(v, "device").alias("device")
    )


# Timestamps in exported JSON: ISO 8601 with microseconds and the UTC offset.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_details(reports: DataFrame, out_dir: str) -> DataFrame:
    """Write live reports in the detail shape as JSON lines under ``out_dir``.

    Every key is written, NULLs included, so each record has the same keys.
    Returns the records read back with the detail schema.
    """
    detail = ops.detail_shape(live(reports))
    (
        detail.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", JSON_TIMESTAMP)
        .json(out_dir)
    )
    reader = reports.sparkSession.read.schema(detail.schema).option("timestampFormat", JSON_TIMESTAMP)
    return reader.json(out_dir)


def detail_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every live report as a JSON record into a new folder; return the records."""
    out = scratch_path(spark, "report_detail_export")
    return export_details(read_table(spark, tables_dir, "reports"), out)


# DuckDB statements of the report queries, used to test the jobs.
REPORTS_FOR_EVENTS_SQL = """
SELECT id, user_id, category,
  'POINT(' || regexp_replace(printf('%.6f', lng), '\\.?0+$', '') || ' '
           || regexp_replace(printf('%.6f', lat), '\\.?0+$', '') || ')' AS coords,
  status, severity, ai_confidence, created_at, updated_at
FROM reports
WHERE deleted_at IS NULL AND id IN (SELECT report_id FROM status_events)
"""

HISTORY_PAGES_SQL = """
WITH r AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id) AS n,
         id, category, description, status, severity, image_thumb_url AS image_url, created_at, updated_at
  FROM reports WHERE deleted_at IS NULL AND user_id IN (SELECT id FROM users)
)
SELECT user_id, CAST(n AS INTEGER) AS rank, id, category, description, status, severity, image_url,
       created_at, updated_at
FROM r WHERE n <= 20
"""

WAITING_QUEUE_SQL = """
SELECT row_number() OVER (ORDER BY severity DESC NULLS LAST, created_at, id) AS rank,
       id, status, severity, created_at
FROM reports WHERE deleted_at IS NULL AND status IN ('pending', 'verified')
"""

SEVERE_OPEN_SQL = """
SELECT id, severity, status, lat, lng, created_at FROM reports
WHERE deleted_at IS NULL AND severity >= 4 AND status <> 'resolved'
"""

TOP_REPORTERS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY impact_points DESC NULLS FIRST, id) AS INTEGER) AS rank,
         id, name, impact_points
  FROM users WHERE deleted_at IS NULL
) t WHERE rank <= 100
"""

VERIFIED_NEIGHBOURS_SQL = """
SELECT id, name, phone, distance_meters FROM (
  SELECT *, 2 * 6371008.7714 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) AS distance_meters
  FROM (
    SELECT *, pow(sin((radians(-2.71734) - radians(lat)) / 2), 2)
      + cos(radians(lat)) * cos(radians(-2.71734)) * pow(sin((radians(33.40521) - radians(lng)) / 2), 2) AS h
    FROM users WHERE deleted_at IS NULL AND verified AND lat IS NOT NULL AND lng IS NOT NULL
  ) x
) y WHERE distance_meters <= 5000
"""

REPORTS_WITH_REPORTERS_SQL = """
SELECT r.id, r.user_id, u.name, u.phone, u.impact_points
FROM reports r LEFT JOIN users u ON u.id = r.user_id
WHERE r.deleted_at IS NULL
"""

CONSTRAINT_REPORT_SQL = """
WITH v AS (
  SELECT 'reports' AS table_name, id AS row_id, 'not_null:id' AS rule FROM reports WHERE id IS NULL
  UNION ALL SELECT 'reports', id, 'not_null:user_id' FROM reports WHERE user_id IS NULL
  UNION ALL SELECT 'reports', id, 'not_null:category' FROM reports WHERE category IS NULL
  UNION ALL SELECT 'reports', id, 'not_null:lat' FROM reports WHERE lat IS NULL
  UNION ALL SELECT 'reports', id, 'not_null:lng' FROM reports WHERE lng IS NULL
  UNION ALL SELECT 'reports', id, 'not_null:created_at' FROM reports WHERE created_at IS NULL
  UNION ALL SELECT 'reports', id, 'length:category' FROM reports WHERE length(category) > 50
  UNION ALL SELECT 'reports', id, 'length:status' FROM reports WHERE length(status) > 20
  UNION ALL SELECT 'reports', id, 'range:severity' FROM reports WHERE severity < 1 OR severity > 5
  UNION ALL SELECT 'reports', id, 'unique:id' FROM reports WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'reports', id, 'foreign_key:user_id' FROM reports r
    WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.user_id)
  UNION ALL SELECT 'users', id, 'not_null:id' FROM users WHERE id IS NULL
  UNION ALL SELECT 'users', id, 'not_null:phone' FROM users WHERE phone IS NULL
  UNION ALL SELECT 'users', id, 'not_null:name' FROM users WHERE name IS NULL
  UNION ALL SELECT 'users', id, 'length:phone' FROM users WHERE length(phone) > 20
  UNION ALL SELECT 'users', id, 'length:email' FROM users WHERE length(email) > 255
  UNION ALL SELECT 'users', id, 'length:name' FROM users WHERE length(name) > 255
  UNION ALL SELECT 'users', id, 'unique:phone' FROM users
    WHERE phone IN (SELECT phone FROM users WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) > 1)
  UNION ALL SELECT 'users', id, 'unique:email' FROM users
    WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'users', id, 'unique:id' FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
)
SELECT DISTINCT table_name, row_id, rule FROM v
"""

RECENT_MONTHS_SQL = """
SELECT * FROM reports WHERE report_month >= '2023_11' AND report_month <= '2024_01'
"""

METADATA_DEVICES_SQL = """
SELECT id,
  coalesce(json_valid(metadata) AND json_type(metadata) = 'OBJECT', false) AS has_metadata,
  CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT'
        AND json_type(metadata, '$."device"') = 'VARCHAR'
       THEN json_extract_string(metadata, '$."device"') END AS device
FROM reports
"""

DETAIL_EXPORT_SQL = """
SELECT id, user_id, category,
  'POINT(' || regexp_replace(printf('%.6f', lng), '\\.?0+$', '') || ' '
           || regexp_replace(printf('%.6f', lat), '\\.?0+$', '') || ')' AS coords,
  address, image_url, image_thumb_url, description, status, severity, ai_confidence, metadata,
  created_at, updated_at, resolved_at
FROM reports WHERE deleted_at IS NULL
"""
