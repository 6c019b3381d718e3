"""Near-duplicate detection and incident grouping over live reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import incidents as ops
from civicflow.sources import read_table


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of live same-category reports within 50 m and 24 hours."""
    return ops.duplicate_pairs(read_table(spark, tables_dir, "reports"))


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live report with the incident (chain of near-duplicates) it belongs to."""
    return ops.incident_clusters(read_table(spark, tables_dir, "reports"))


def incident_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that wait for a crew, most urgent first."""
    return ops.dispatch_queue(read_table(spark, tables_dir, "reports"))


_LIVE_PAIRS = """
r AS (SELECT id, category, lat, lng, created_at FROM reports WHERE deleted_at IS NULL),
c AS (
  SELECT a.id AS id_a, b.id AS id_b, a.category,
    abs(epoch_us(a.created_at) - epoch_us(b.created_at)) AS gap,
    pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lng) - radians(a.lng)) / 2), 2) AS h
  FROM r a JOIN r b ON a.category = b.category AND a.id < b.id
    AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 86400000000
),
pairs AS (
  SELECT id_a, id_b, category, 2 * 6371008.7714 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) AS distance_meters,
         gap / 3600000000.0 AS hours_apart
  FROM c
)
"""

# DuckDB statements of the incident jobs (brute force), used to test them.
NEAR_DUPLICATES_SQL = "WITH " + _LIVE_PAIRS + "SELECT * FROM pairs WHERE distance_meters <= 50"

INCIDENTS_SQL = "WITH RECURSIVE " + _LIVE_PAIRS + """,
e AS (
  SELECT id_a AS s, id_b AS d FROM pairs WHERE distance_meters <= 50
  UNION ALL SELECT id_b, id_a FROM pairs WHERE distance_meters <= 50
),
reach(id, c) AS (
  SELECT id, id FROM r
  UNION SELECT e.d, reach.c FROM reach JOIN e ON e.s = reach.id
),
lab AS (SELECT id, min(c) AS cluster_id FROM reach GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab
"""

INCIDENT_QUEUE_SQL = f"""
WITH i AS ({INCIDENTS_SQL}),
q AS (
  SELECT r.*, i.cluster_id, coalesce(r.status IN ('pending', 'verified'), false) AS waits
  FROM reports r JOIN (SELECT DISTINCT id, cluster_id FROM i) i ON i.id = r.id WHERE r.deleted_at IS NULL
), s AS (
  SELECT cluster_id, count(*) FILTER (waits) AS waiting, count(*) AS reports, count(DISTINCT user_id) AS reporters,
    min(created_at) AS first_reported
  FROM q GROUP BY 1
), l AS (
  SELECT DISTINCT ON (cluster_id) * FROM q WHERE waits
  ORDER BY cluster_id, severity DESC NULLS LAST, created_at, id
)
SELECT row_number() OVER (ORDER BY l.severity DESC NULLS LAST, l.created_at, l.id) AS rank, cluster_id,
  l.id AS report_id, l.category, l.lat, l.lng, l.severity, s.waiting, s.reports, s.reporters, s.first_reported
FROM l JOIN s USING (cluster_id)
"""
