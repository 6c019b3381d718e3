import datetime as dt

from pyspark.sql import functions as F

from civicflow.operators import intake as ops
from civicflow.plans import intake as jobs
from civicflow.session import scratch_path
from civicflow.sources.sinks import read_reports
from tests.compare import assert_same


def test_matches_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(jobs.submission_outcomes(spark, d), jobs.SUBMISSION_OUTCOMES_SQL, d)


def _body(**kw):
    import json
    base = {"category": "pothole", "latitude": -3.25, "longitude": 38.5,
            "image_url": "https://photos.example.org/7.png", "description": "Two wheels fit into this hole"}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


VECTORS = [
    (_body(category=..., latitude=91), "category is required"),
    (_body(category="broken_manhole"), "invalid category: broken_manhole"),
    (_body(latitude=90, longitude=-180), None),
    (_body(latitude=90.000001), "latitude must be between -90 and 90"),
    (_body(image_url="x"), None),
    (_body(description="abcd"), "description must be at least 5 characters"),
    (_body(description="ééé"), None),
    (_body(description="é" * 251), "description must not exceed 500 characters"),
    (_body(description="é" * 250), None),
    (_body(latitude="-2.5"), "Invalid request body"),
    (_body() + " extra", "Invalid request body"),
    ("category=pothole&latitude=1", "Invalid request body"),
    (None, "Invalid request body"),
    ("", "Invalid request body"),
    (_body(metadata={"device": "ios"}), None),
    (_body(metadata="ios"), "Invalid request body"),
    (_body(latitude=..., longitude=...), None),
]


def test_validation_vectors(spark):
    # Made-up submissions covering each rule and malformed bodies.
    t = dt.datetime(2024, 1, 5, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(f"s{i}", "u1", t, b) for i, (b, _) in enumerate(VECTORS)]
    rows.append(("s-empty-user", "", t, _body()))
    rows.append(("s-null-user", None, t, _body()))
    df = spark.createDataFrame(rows, "submission_id string, user_id string, received_at timestamp, body string")
    got = {r.submission_id: r for r in ops.intake(df).collect()}
    for i, (_, err) in enumerate(VECTORS):
        assert got[f"s{i}"].error == err, (i, got[f"s{i}"].error, err)
    assert got["s-empty-user"].error == "user_id is required"
    assert got["s-null-user"].user_id == "default-user-id"
    assert (got["s16"].lat, got["s16"].lng) == (0.0, 0.0)
    assert got["s14"].metadata == '{"device":"ios"}'


def test_rerun_and_replay_store_each_report_once(spark, sf001):
    from civicflow.sources import read_table
    raw = read_table(spark, sf001, "submissions")
    out = scratch_path(spark, "intake-test")
    first = jobs.run_intake(raw, out)
    accepted = first.filter(F.col("error").isNull()).count()
    assert first.select("submission_id").distinct().count() == first.count()
    jobs.run_intake(raw.unionByName(raw.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 2 HOURS"))), out)
    stored = read_reports(spark, f"{out}/reports")
    assert stored.count() == accepted == stored.select("id").distinct().count()


def test_require_coords_option(spark):
    # Made-up submission without coordinates.
    t = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("s1", "u", t, _body(latitude=..., longitude=...))],
                               "submission_id string, user_id string, received_at timestamp, body string")
    assert ops.intake(df).first().error is None
    assert ops.intake(df, require_coords=True).first().error == "coordinates are required"
