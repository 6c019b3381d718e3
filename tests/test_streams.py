"""Streams equal their batch form, across restarts and with files arriving late."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from civicflow.operators import lifecycle as lops
from civicflow.operators import monitoring as mon
from civicflow.operators.intake import OUTCOME_COLUMNS, intake as batch_intake
from civicflow.plans import streams
from civicflow.session import scratch_path
from civicflow.sources import read_table
from civicflow.streaming import alerts, intake, lifecycle, quota, verified
from civicflow.streaming.common import run_to_end, table_stream
from tests.compare import assert_rows_equal, rows_of


def _split(src_dir, name, parts, reverse_last=False):
    """Copy a table into ``parts`` files, in file order, under a new folder."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    os.makedirs(os.path.join(folder, name))
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        files.append((os.path.join(folder, name, f"part-{i:03d}.parquet"), table.slice(bounds[i], bounds[i + 1] - bounds[i])))
    return folder, files


def _write(files):
    for path, t in files:
        pq.write_table(t, path)


def _same(a, b):
    cols = list(a.columns)
    assert_rows_equal(rows_of(a.toPandas(), cols), rows_of(b.select(*cols).toPandas(), cols))


def _run_in_two_parts(spark, src, name, start, tag):
    folder, files = _split(src, name, 6)
    out = scratch_path(spark, tag)
    ck = f"{out}/_checkpoint"
    _write(files[:3])
    run_to_end(start(table_stream(spark, folder, name, max_files_per_trigger=1), out, ck))
    _write(files[3:])
    run_to_end(start(table_stream(spark, folder, name, max_files_per_trigger=1), out, ck))
    return out


def test_quota_stream_equals_batch(spark, sf001):
    out = _run_in_two_parts(spark, sf001, "request_log", quota.start, "t-quota")
    _same(quota.results(spark, out), mon.quota_flags(read_table(spark, sf001, "request_log")))


def test_submission_stream_equals_batch(spark, odd_dir):
    out = _run_in_two_parts(spark, odd_dir, "submissions", intake.start, "t-intake")
    want = batch_intake(read_table(spark, odd_dir, "submissions")).select(*OUTCOME_COLUMNS)
    _same(intake.outcomes(spark, out), want)
    stored = intake.stored_reports(spark, out)
    assert stored.count() == stored.select("id").distinct().count() == want.filter(F.col("error").isNull()).count()


def test_lifecycle_stream_equals_batch(spark, odd_dir):
    base = read_table(spark, odd_dir, "reports")
    folder, files = _split(odd_dir, "status_events", 5)
    out = scratch_path(spark, "t-life")
    # Later files first: arrival order must not matter.
    for chunk in (files[3:], files[:3]):
        _write(chunk)
        run_to_end(lifecycle.start(table_stream(spark, folder, "status_events", 1), base, out, f"{out}/_checkpoint"))
    events = read_table(spark, odd_dir, "status_events")
    applicable, _ = lops.split_events(base, events)
    want = lops.apply_status(lops.apply_response_time(base, applicable), applicable)
    got = lifecycle.snapshot(spark, out, base)
    _same(got.select("id", "status", "updated_at", "response_time_minutes"),
          want.select("id", "status", "updated_at", "response_time_minutes"))


def test_lifecycle_batch_writes_only_what_it_changes(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(lifecycle, "COMPACT_AFTER", 2)
    base, events = read_table(spark, odd_dir, "reports"), read_table(spark, odd_dir, "status_events")
    out = scratch_path(spark, "t-life-small")
    parts = [events.filter(F.pmod("event_id", F.lit(40)) == k) for k in range(4)]
    for number, rows in enumerate(parts):
        for _ in range(2):
            lifecycle.apply_batch(rows, number, base, out)
        own = lifecycle.open_store(spark, out).read("states").filter(F.col("batch_id") == number)
        touched = lops.split_events(base, rows)[0].select("report_id").distinct()
        assert 0 < own.count() <= touched.count()
    lifecycle.apply_batch(parts[1], 4, base, out)
    applicable, refused = lops.split_events(base, events.filter(F.pmod("event_id", F.lit(40)) < 4))
    want = lops.apply_status(lops.apply_response_time(base, applicable), applicable)
    columns = ["id", "status", "updated_at", "response_time_minutes"]
    _same(lifecycle.snapshot(spark, out, base).select(*columns), want.select(*columns))
    assert lifecycle.refused(spark, out).select("event_id").distinct().count() == refused.count()


def test_alert_stream_equals_batch(spark, sf001):
    out = _run_in_two_parts(spark, sf001, "metric_samples", alerts.start, "t-alert")
    _same(alerts.episodes(spark, out), mon.alert_episodes(read_table(spark, sf001, "metric_samples")))


def test_intake_stream_corrects_late_earlier_copy_and_replays_cleanly(spark):
    # Made-up submissions: s1's earlier copy arrives in a later file.
    import datetime as dt
    import json

    import pyarrow as pa

    body = json.dumps({"category": "pothole", "latitude": 1.0, "longitude": 2.0, "image_url": "u",
                       "description": "deep hole here"})
    t1 = dt.datetime(2024, 1, 31, 0, 30)
    t0 = dt.datetime(2023, 12, 31, 23, 50)
    folder = tempfile.mkdtemp(prefix="stream-late-")
    os.makedirs(os.path.join(folder, "submissions"))
    schema = pa.schema([("submission_id", pa.string()), ("user_id", pa.string()),
                        ("received_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())])
    first = pa.table({"submission_id": ["s1", "s2"], "user_id": ["u", None], "received_at": [t1, t1],
                      "body": [body, "{bad"]}, schema=schema)
    late = pa.table({"submission_id": ["s1", "s1"], "user_id": ["u", "u"], "received_at": [t0, t0],
                     "body": [body, body]}, schema=schema)
    out = scratch_path(spark, "t-late")
    for i, t in enumerate((first, late)):
        pq.write_table(t, os.path.join(folder, "submissions", f"part-{i}.parquet"))
        run_to_end(intake.start(table_stream(spark, folder, "submissions", 1), out, f"{out}/_checkpoint"))
    got = {r.submission_id: r for r in intake.outcomes(spark, out).collect()}
    assert got["s1"].received_at == t0 and got["s1"].report_month == "2023_12" and got["s1"].error is None
    assert got["s2"].error == "Invalid request body"
    stored = intake.stored_reports(spark, out).collect()
    assert [(r.id, r.created_at, r.report_month) for r in stored] == [(got["s1"].report_id, t0, "2023_12")]
    # Replaying the last batch's changes leaves everything as it is.
    replay = spark.createDataFrame(late.to_pandas()).withColumn("received_at", F.col("received_at").cast("timestamp"))
    intake.apply_batch(replay, 1, out)
    assert intake.stored_reports(spark, out).count() == 1
    assert intake.outcomes(spark, out).count() == 2


def test_report_accepted_by_a_late_earlier_copy_is_queued_and_leaves_quarantine(spark):
    # Made-up submissions: the first copy to arrive is broken, an earlier one is sound.
    import datetime as dt
    import json

    body = json.dumps({"category": "pothole", "latitude": 1.0, "longitude": 2.0, "image_url": "u",
                       "description": "deep hole here"})
    out = scratch_path(spark, "t-queue")
    for number, (hour, text) in enumerate([(9, "{bad"), (8, body), (7, "{bad"), (6, body)]):
        batch = spark.createDataFrame([("s1", "u", dt.datetime(2024, 1, 5, hour), text)],
                                      "submission_id string, user_id string, received_at timestamp, body string")
        intake.apply_batch(batch, number, out)
        assert intake.refused(spark, out).count() == (number in (0, 2))
        assert intake.to_verify(spark, out).count() == (number > 0)


def test_batch_opens_only_changes_that_may_hold_its_ids(spark, sf001):
    out = scratch_path(spark, "t-filters")
    submissions = read_table(spark, sf001, "submissions")
    days = [submissions.filter(F.xxhash64("submission_id") % 5 == k) for k in range(-4, 5)]
    for number, rows in enumerate(days):
        intake.apply_batch(rows, number, out)
    store = intake.open_store(spark, out)

    def opened(ids):
        return {f.split("change=")[1].split("/")[0] for f in store.holding("outcomes", ids).inputFiles()}

    assert len(opened(submissions)) == len(days)
    assert len(opened(days[2].limit(3))) == 1
    assert len(opened(spark.createDataFrame([("not stored",)], "submission_id string"))) == 0
    # Rewritten as one change for each month, the log says the same.
    before = intake.outcomes(spark, out).toPandas()
    assert store.compact("outcomes", 3) > 0 and len(opened(submissions)) == 1
    after = intake.outcomes(spark, out)
    assert_rows_equal(rows_of(after.toPandas(), after.columns), rows_of(before, after.columns))
    intake.apply_batch(days[0], len(days), out)
    assert intake.outcomes(spark, out).count() == len(before)


def test_verified_intake_judges_corrected_reports_again_and_repeats_nothing(spark):
    # Made-up submissions: s1 is corrected by an earlier copy, the judge fails on s2.
    import datetime as dt
    import json

    def judge(reports):
        fails = F.col("description") == "fails here"
        return reports.select(
            F.col("id").alias("report_id"), F.when(~fails, F.col("category") == "pothole").alias("verified"),
            F.lit(3).alias("severity"), F.lit(0.755).alias("ai_confidence"), F.lit("no hole").alias("reason"),
            F.when(fails, "no image").alias("error"),
        )

    def batch(*rows):
        return spark.createDataFrame([
            (key, "u", dt.datetime(2024, 1, 5, hour), json.dumps({
                "category": category, "latitude": 1.0, "longitude": 2.0, "image_url": "u", "description": text}))
            for key, hour, category, text in rows
        ], "submission_id string, user_id string, received_at timestamp, body string")

    out = scratch_path(spark, "t-verified")
    first = batch(("s1", 9, "flooding", "water"), ("s2", 9, "pothole", "fails here"))
    second = batch(("s1", 8, "pothole", "deep hole"), ("s2", 9, "pothole", "fails here"))
    for number, rows in ((0, first), (1, second), (1, second)):
        intake.apply_batch(rows, number, out)
        verified.verify_batch(spark, number, out, judge, "made-up")
        got = {r.submission_id: (r.status, r.severity, r.ai_confidence, r.reason) for r in verified.outcomes(spark, out).collect()}
        want = ("verified", 3, 0.755, None) if number else ("rejected", None, None, "no hole")
        assert got == {"s1": want, "s2": ("pending", None, None, None)}
    assert spark.read.parquet(f"{out}/verifications").count() == 1
    assert sorted(r.status for r in verified.stored_reports(spark, out).collect()) == ["pending", "verified"]


def _as_folders(src_dir, names):
    """Copy tables into folders named as the single files are, two files each."""
    out = tempfile.mkdtemp(prefix="folders-")
    for name in names:
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        half = table.num_rows // 2
        os.makedirs(os.path.join(out, f"{name}.parquet"))
        for part, rows in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(rows, os.path.join(out, f"{name}.parquet", f"part-{part}.parquet"))
    return out


STREAM_JOBS = {
    "alerts": (streams.alerts_over_stream, ["metric_samples"]),
    "dashboard": (streams.dashboard_over_stream, ["reports", "submissions"]),
    "lifecycle": (streams.lifecycle_over_stream, ["reports", "status_events"]),
    "quota": (streams.quota_over_stream, ["request_log"]),
    "intake": (streams.intake_over_stream, ["submissions"]),
}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_job_reads_tables_stored_as_folders(spark, sf0001, name):
    job, tables = STREAM_JOBS[name]
    _same(job(spark, _as_folders(sf0001, tables)), job(spark, sf0001))


def test_table_stream_reads_a_store_that_only_spark_opens(spark, sf0001):
    folder = _as_folders(sf0001, ["status_events"])
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tests.link./folders", f"file://{folder}")
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tests.link./files", f"file://{sf0001}")
    want = read_table(spark, sf0001, "status_events")
    for place in ("folders", "files"):
        got = []
        query = table_stream(spark, f"viewfs://tests/{place}", "status_events").writeStream.trigger(availableNow=True)
        run_to_end(query.foreachBatch(lambda rows, _: got.append(rows.count())).option(
            "checkpointLocation", scratch_path(spark, "t-far")).start())
        assert sum(got) == want.count()
