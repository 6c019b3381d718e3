"""The versioned report store: whole versions, crashes, the moving dashboard and month rotation."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from civicflow.operators import dashboard, report_store
from civicflow.plans import lifecycle
from civicflow.schemas import REPORTS
from civicflow.session import scratch_path
from civicflow.sources import read_table
from civicflow.sources.versions import Change
from tests.compare import assert_rows_equal, assert_same, rows_of


def _same(a, b):
    assert_rows_equal(rows_of(a.toPandas(), a.columns), rows_of(b.select(*a.columns).toPandas(), a.columns))


@pytest.mark.parametrize("job, sql", [
    (lifecycle.published_changes, lifecycle.PUBLISHED_CHANGES_SQL),
    (lifecycle.dashboard_after_events, lifecycle.DASHBOARD_AFTER_EVENTS_SQL),
])
def test_jobs_match_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_readers_see_whole_versions_and_a_repeated_batch_changes_nothing(spark, odd_dir, monkeypatch):
    args = [read_table(spark, odd_dir, name) for name in ("submissions", "verdicts", "status_events")]
    store = report_store.create_store(read_table(spark, odd_dir, "reports"), scratch_path(spark, "t-store"))
    old = store.read("reports")
    first = old.count()

    # A stop at any step before the switch leaves the old version.
    for step in ("replace", "append", "publish"):
        with monkeypatch.context() as m:
            whole = getattr(Change, step)

            def stopped(*args, **kw):
                if step != "publish":
                    whole(*args, **kw)
                raise KeyboardInterrupt

            m.setattr(Change, step, stopped)
            with pytest.raises(KeyboardInterrupt):
                report_store.apply_changes(store, *args)
        assert store.version() == 1 and store.read("reports").count() == first

    assert report_store.apply_changes(store, *args).version == 2
    assert old.count() == first == store.read("reports", 1).count()
    assert store.read("reports").count() > first
    assert report_store.apply_changes(store, *args).version == 2
    _same(store.read("hours"), dashboard.hour_states(store.read("reports")))


def test_only_months_with_changes_get_new_files(spark, sf001):
    reports, events = read_table(spark, sf001, "reports"), read_table(spark, sf001, "status_events")
    store = report_store.create_store(reports, scratch_path(spark, "t-months"))
    some = reports.filter("report_month = '2023_12' and deleted_at is null").select(F.col("id").alias("report_id"))
    report_store.apply_changes(store, events=events.join(some, "report_id", "left_semi").select(*events.columns))
    before, after = store.layout(1), store.layout(2)
    for table in ("reports", "hours"):
        assert {k for k in before[table] if before[table][k] != after[table][k]} == {
            f"{report_store.TABLES[table][1]}=2023_12"}


def test_two_changes_at_once_cannot_both_be_published(spark, sf0001):
    store = report_store.create_store(read_table(spark, sf0001, "reports"), scratch_path(spark, "t-race"))
    one, two = store.change(), store.change()
    two.move("reports", "archive", ["2023_12"]).publish()
    with pytest.raises(FileExistsError):
        one.append("reports", store.read("archive")).publish()
    assert store.version() == 2
    with pytest.raises(ValueError, match="outside"):
        store.change().replace("reports", store.read("reports"), ["2023_12"])


def test_rotation_moves_each_month_once_and_late_reports_later(spark, sf001):
    reports = read_table(spark, sf001, "reports")
    late = reports.filter("report_month < '2022_01'").limit(1).collect()
    store = report_store.create_store(reports.filter(F.col("id") != late[0].id), scratch_path(spark, "t-rotate"))
    for _ in range(2):
        report_store.rotate(store, "2024-01-31 00:00:00")
    assert store.version() == 2
    store.change().append("reports", spark.createDataFrame(late, REPORTS)).publish()
    assert store.read("reports").filter(F.col("id") == late[0].id).count() == 1
    report_store.rotate(store, "2024-01-31 00:00:00")
    live, archive = store.read("reports"), store.read("archive")
    assert live.filter("report_month < '2022_01'").count() == archive.filter("report_month >= '2022_01'").count() == 0
    assert live.unionByName(archive).select("id").distinct().count() == live.count() + archive.count() == reports.count()


def _rows_scanned(df):
    """Rows that the file scan handed on after skipping row groups."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while not plan.nodeName().startswith("Scan"):
        plan = plan.finalPhysicalPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("zone", ["Africa/Nairobi", "America/New_York"])
def test_dashboard_keeps_all_hours_in_any_time_zone(zone):
    # The time zone of the machine that runs the job, not the session's, differs from UTC.
    code = """
import datetime as dt
from civicflow import build_session
from civicflow.operators import report_store
from civicflow.schemas import REPORTS
from civicflow.session import scratch_path
from pyspark.sql import functions as F
spark = build_session(master="local[2]", shuffle_partitions=2)
hours = spark.range(24).select(F.concat(F.lit("r"), "id").alias("id"), F.expr("timestamp'2024-01-10 00:30:00' + make_interval(0,0,0,0,int(id))").alias("created_at"))
rows = hours.select(*[F.col(f.name) if f.name in ("id", "created_at") else
    (F.lit({"status": "pending", "report_month": "2024_01"}.get(f.name)).cast(f.dataType)).alias(f.name) for f in REPORTS])
store = report_store.create_store(rows, scratch_path(spark, "zone"))
event = spark.createDataFrame([(1, "r22", "resolved")], "event_id long, report_id string, status string").select(
    "*", F.lit(None).cast("string").alias("admin_id"), F.lit(None).cast("string").alias("notes"), F.expr("timestamp'2024-01-11 00:00:00'").alias("event_time"))
report_store.apply_changes(store, events=event)
got = report_store.dashboard_at(store, "2024-01-31 00:00:00")
print("hours", got.count(), got.filter("resolved_reports = 1").select(F.date_format("hour", "dd HH")).first()[0])
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": zone, "PYTHONPATH": root}, capture_output=True, text=True, check=True)
    assert "hours 24 10 22" in done.stdout
