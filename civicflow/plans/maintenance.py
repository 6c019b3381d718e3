"""Retention jobs: month rotation and dated table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import maintenance as ops, report_store
from civicflow.plans.dashboards import AS_OF
from civicflow.session import scratch_path
from civicflow.sources import read_table


def month_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the reports by month, archive months older than 24 months, return the plan."""
    store = report_store.open_store(spark, scratch_path(spark, "month_rotation"))
    store.change().replace("reports", read_table(spark, tables_dir, "reports")).publish()
    return report_store.rotate(store, AS_OF, 24)


def table_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated copies of reports, users and verifications; the manifest of this snapshot."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("reports", "users", "verifications")}
    written, _expired = ops.export_snapshot(tables, scratch_path(spark, "snapshot_export"), AS_OF, 30)
    return written


# DuckDB statements of the retention jobs, used to test them.
MONTH_MOVES_SQL = """
SELECT report_month, count(*) AS rows,
  CASE WHEN report_month < '2022_01' THEN 'archive' ELSE 'live' END AS destination
FROM reports GROUP BY 1
"""

TABLE_SNAPSHOTS_SQL = """
SELECT 'reports' AS table_name, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS snapshot_at, count(*) AS rows FROM reports
UNION ALL SELECT 'users', TIMESTAMPTZ '2024-01-31 00:00:00+00', count(*) FROM users
UNION ALL SELECT 'verifications', TIMESTAMPTZ '2024-01-31 00:00:00+00', count(*) FROM verifications
"""
