from pyspark.sql import functions as F

from civicflow.operators import maintenance as ops
from civicflow.plans import maintenance as jobs
from civicflow.session import scratch_path
from civicflow.sources import read_table
from civicflow.sources.sinks import clustered
from tests.compare import assert_same


def test_month_moves_match_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(jobs.month_moves(spark, d), jobs.MONTH_MOVES_SQL, d)


def test_cutoff_month():
    assert ops.cutoff_month("2024-01-31 00:00:00", 24) == "2022_01"
    assert ops.cutoff_month("2024-03-01 00:00:00", 3) == "2023_12"


def test_snapshots_match_sql_and_read_back(spark, sf001):
    assert_same(jobs.table_snapshots(spark, sf001), jobs.TABLE_SNAPSHOTS_SQL, sf001)
    root = scratch_path(spark, "snap-test")
    tables = {"users": read_table(spark, sf001, "users")}
    ops.export_snapshot(tables, root, "2023-12-01 00:00:00")
    ops.export_snapshot(tables, root, "2024-01-31 00:00:00")
    written, expired = ops.export_snapshot(tables, root, "2024-01-31 00:00:00")
    assert written.count() == 1
    assert [r.snapshot_at.isoformat() for r in expired.collect()] == ["2023-12-01T00:00:00"]
    copy = ops.read_snapshot(spark, root, "users", tables["users"].schema, "2024-01-31 00:00:00")
    assert copy.schema == tables["users"].schema
    assert copy.exceptAll(tables["users"]).count() == 0 and tables["users"].exceptAll(copy).count() == 0


def test_snapshot_writes_only_changed_parts(spark, sf0001):
    root = scratch_path(spark, "snap-parts")
    users = read_table(spark, sf0001, "users")
    someone = users.first().id
    changed = users.withColumn("name", F.when(F.col("id") == someone, "New Name").otherwise(F.col("name")))
    fewer = changed.filter(F.col("id") != someone)
    files = []
    for day, table in (("01", users), ("02", users), ("03", changed), ("04", fewer)):
        ops.export_snapshot({"users": table}, root, f"2024-01-{day}")
        files.append(set(ops.read_snapshot(spark, root, "users", users.schema, f"2024-01-{day}").inputFiles()))
    assert files[0] == files[1]
    assert len(files[2] - files[1]) == 1 and len(files[3] - files[2]) <= 1
    for day, table in (("01", users), ("03", changed), ("04", fewer)):
        copy = ops.read_snapshot(spark, root, "users", users.schema, f"2024-01-{day}")
        assert copy.exceptAll(table).count() == table.exceptAll(copy).count() == 0


def test_writers_may_split_a_month_over_tasks(spark, sf001):
    plan = clustered(read_table(spark, sf001, "reports"), "report_month")._jdf.queryExecution().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
