import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.operators import lifecycle as ops
from civicflow.plans import lifecycle as jobs
from civicflow.session import scratch_path
from civicflow.sources.sinks import append_history
from tests.compare import assert_same

CASES = [
    (jobs.status_snapshot, jobs.STATUS_SNAPSHOT_SQL),
    (jobs.response_minutes, jobs.RESPONSE_MINUTES_SQL),
    (jobs.transitions, jobs.TRANSITIONS_SQL),
    (jobs.resolution_minutes, jobs.RESOLUTION_MINUTES_SQL),
    (jobs.dated_statuses, jobs.DATED_STATUSES_SQL),
    (jobs.verdict_accuracy, jobs.VERDICT_ACCURACY_SQL),
    (jobs.verification_cycle, jobs.VERIFICATION_CYCLE_SQL),
    (jobs.staff_activity, jobs.STAFF_ACTIVITY_SQL),
    (jobs.verdict_snapshot, jobs.VERDICT_SNAPSHOT_SQL),
    (jobs.newest_audit, jobs.NEWEST_AUDIT_SQL),
    (jobs.unverified_backlog, jobs.UNVERIFIED_BACKLOG_SQL),
    (jobs.reporter_precision, jobs.REPORTER_PRECISION_SQL),
    (jobs.dashboard_after_events, jobs.DASHBOARD_AFTER_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), sql, d)


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _reports(spark, rows):
    return spark.createDataFrame(
        rows, "id string, status string, created_at timestamp, updated_at timestamp, "
              "response_time_minutes int, deleted_at timestamp"
    )


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id long, report_id string, status string, event_time timestamp")


def test_response_time_rules(spark):
    m = dt.timedelta(seconds=1)
    reports = _reports(spark, [
        ("a", "pending", T0, T0, None, None),
        ("b", "pending", T0, T0, 7, None),
        ("c", "pending", T0, T0, None, None),
    ])
    events = _events(spark, [
        (1, "a", "in_progress", T0 + 150 * m),
        (2, "b", "verified", T0 + 60 * m),
        (3, "b", "in_progress", T0 + 120 * m),
        (4, "c", "in_progress", T0 + 90 * m),
        (5, "c", "pending", T0 + 200 * m),
        (6, "c", "in_progress", T0 + 330 * m),
        (6, "c", "in_progress", T0 + 330 * m),
        (7, "A", "in_progress", T0),
    ])
    applicable, refused = ops.split_events(reports, events)
    got = {r.id: r.response_time_minutes for r in ops.apply_response_time(reports, applicable).collect()}
    assert got == {"a": 3, "b": 7, "c": 6}
    assert [(r.event_id, r.reason) for r in refused.collect()] == [(7, "report not found")]


def test_status_last_event_wins_even_when_older(spark):
    reports = _reports(spark, [("a", "resolved", T0, T0 + dt.timedelta(days=5), None, None),
                               ("gone", "pending", T0, T0, None, T0)])
    events = _events(spark, [
        (10, "a", "in_progress", T0 + dt.timedelta(days=1)),
        (11, "a", "verified", T0 + dt.timedelta(days=1)),
        (12, "a", "Resolved", T0 + dt.timedelta(days=2)),
        (13, "gone", "resolved", T0),
    ])
    applicable, refused = ops.split_events(reports, events)
    row = {r.id: r for r in ops.apply_status(reports, applicable).collect()}
    assert row["a"].status == "verified" and row["a"].updated_at == (T0 + dt.timedelta(days=1)).replace(tzinfo=None)
    assert row["gone"].status == "pending"
    assert sorted((r.event_id, r.reason) for r in refused.collect()) == [(12, "invalid status"), (13, "report not found")]


def test_audit_append_is_idempotent(spark, sf001):
    from civicflow.sources import read_table
    reports = read_table(spark, sf001, "reports")
    verdicts = read_table(spark, sf001, "verdicts")
    rows = ops.audit_rows(reports, verdicts, "v-test")
    path = scratch_path(spark, "audit-test") + "/history"
    first = append_history(rows, path).count()
    second = append_history(rows, path).count()
    stored = spark.read.parquet(path)
    assert first > 0 and second == 0
    assert stored.count() == first == stored.select("id").distinct().count()
    want = verdicts.filter(F.col("verified") & F.col("error").isNull()).dropDuplicates().join(
        reports.filter(F.col("deleted_at").isNull()).select(F.col("id").alias("report_id")), "report_id", "left_semi"
    ).count()
    assert first == want


def test_apply_verification_sets_fields_whatever_the_status(spark):
    reports = spark.createDataFrame(
        [("a", "resolved", 2, None, T0, None), ("b", "pending", None, None, T0, None)],
        "id string, status string, severity int, ai_confidence decimal(3,2), updated_at timestamp, deleted_at timestamp",
    )
    v = spark.createDataFrame(
        [("a", True, 5, 0.815, T0 + dt.timedelta(hours=1), None), ("b", False, 0, 0.3, T0, None)],
        "report_id string, verified boolean, severity int, ai_confidence double, verified_at timestamp, error string",
    )
    got = {r.id: r for r in ops.apply_verification(reports, v).collect()}
    assert (got["a"].status, got["a"].severity, float(got["a"].ai_confidence)) == ("verified", 5, 0.82)
    assert got["b"].status == "pending"


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_lifecycle_equals_sequential_replay(spark, seed):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rnd = random.Random(seed)
    statuses = ["pending", "verified", "rejected", "in_progress", "resolved"]
    reports = []
    for i in range(40):
        created = T0 + dt.timedelta(minutes=rnd.randint(0, 500))
        deleted = created if i % 13 == 0 else None
        reports.append((f"r{i:02d}", rnd.choice(statuses), created, created, rnd.choice([None, 5]), deleted))
    events = []
    for e in range(400):
        rid = rnd.choice([r[0] for r in reports] + ["zz", "R01"])
        st = rnd.choice(statuses + ["Resolved", " in_progress", None, "pending", "in_progress"])
        t = T0 + dt.timedelta(seconds=rnd.randint(0, 3600 * 100))
        events.append((e, rid, st, t))
    events += [events[i] for i in range(0, 400, 17)]  # re-delivered copies
    rdf, edf = _reports(spark, reports), _events(spark, events)
    applicable, _ = ops.split_events(rdf, edf)
    nxt = {r.id: r for r in ops.apply_status(ops.apply_response_time(rdf, applicable), applicable).collect()}
    trans = {(r.from_status, r.to_status): r.transitions
             for r in ops.transition_counts(rdf, applicable).collect()}

    live = {r[0]: r for r in reports if r[5] is None}
    seen, per = set(), {}
    for e in events:
        if e[0] in seen:
            continue
        seen.add(e[0])
        if e[2] in statuses and e[1] in live:
            per.setdefault(e[1], []).append(e)
    want_trans = {}
    for rid, (_, status, created, updated, resp, _d) in [(r[0], r) for r in reports]:
        cur, upd, minutes = status, updated, resp
        for eid, _, st, t in sorted(per.get(rid, []), key=lambda x: (x[3], x[0])):
            want_trans[(cur, st)] = want_trans.get((cur, st), 0) + 1
            if cur == "pending" and st == "in_progress":
                m = Decimal((t - created).total_seconds()) / Decimal(60)
                minutes = int(m.quantize(Decimal(1), rounding=ROUND_HALF_UP))
            cur, upd = st, t
        got = nxt[rid]
        assert (got.status, got.updated_at, got.response_time_minutes) == (cur, upd.replace(tzinfo=None), minutes)
    assert trans == want_trans


def test_stored_reports_after_events_equal_the_next_snapshot(spark, sf001):
    from civicflow.operators import report_store
    from civicflow.sources import read_table

    reports = read_table(spark, sf001, "reports")
    events = read_table(spark, sf001, "status_events")
    store = report_store.create_store(reports, scratch_path(spark, "snap-update"))
    report_store.apply_changes(store, events=events)
    applicable, _ = ops.split_events(reports, events)
    want = ops.apply_status(ops.apply_response_time(reports, applicable), applicable)
    cols = ["id", "status", "updated_at", "response_time_minutes"]
    got = store.read("reports").select(*cols)
    assert got.exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got).count() == 0


def test_response_share_matches_sql(spark, sf001, odd_dir):
    from civicflow.plans import lifecycle as plans
    from tests.compare import assert_same
    for d in (sf001, odd_dir):
        assert_same(plans.response_within_day(spark, d), plans.RESPONSE_WITHIN_DAY_SQL, d)


def test_verdicts_a_microsecond_apart_get_their_own_audit_ids(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from civicflow.operators import lifecycle as operators
    from civicflow.sources import read_table
    reports = read_table(spark, sf001, "reports")
    one = read_table(spark, sf001, "verdicts").filter("verified and error is null").join(
        reports.filter("deleted_at is null").select(F.col("id").alias("report_id")), "report_id", "left_semi").limit(1)
    later = one.withColumn("verified_at", F.col("verified_at") + F.lit(dt.timedelta(microseconds=1)))
    assert operators.audit_rows(reports, one.unionByName(later), "m").select("id").distinct().count() == 2
