import json

import pytest
from pyspark.sql import functions as F

from civicflow.functions import geo, jsonfn
from civicflow.operators.ranking import global_rank
from tests.compare import duck


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 13).alias("a"), (F.col("id") * 7919 % 5000).alias("b")
    )
    ranked = global_rank(df.repartition(5), [F.col("a").desc(), F.col("b")], "rank")
    got = sorted((r.a, r.b, r.rank) for r in ranked.collect())
    want = sorted(
        (a, b, i + 1) for i, (a, b) in enumerate(sorted(((r.a, r.b) for r in df.collect()), key=lambda t: (-t[0], t[1])))
    )
    assert got == want


def test_point_text(spark):
    df = spark.createDataFrame([(-4.5, 39.25), (0.0, 33.4), (-2.71734, 0.0)], "lat double, lng double")
    got = [r[0] for r in df.select(geo.point_wkt("lat", "lng")).collect()]
    assert got == ["POINT(39.25 -4.5)", "POINT(33.4 0)", "POINT(0 -2.71734)"]


def test_metadata_device_edge_cases(spark):
    # Made-up metadata values: object, empty object, array, nested device, number device, bad JSON.
    rows = ['{"device":"ios"}', "{}", '["device"]', '{"a":{"device":"web"}}', '{"device":5}', "{bad", None,
            '{"device":"a"} junk']
    df = jsonfn.with_strict_object(spark.createDataFrame([(r,) for r in rows], "metadata string"), "metadata", "v")
    v = F.col("v")
    got = [(r[0], r[1]) for r in df.select(jsonfn.is_object(v), jsonfn.top_level_string(v, "device")).collect()]
    assert got == [(True, "ios"), (True, None), (False, None), (True, None), (True, None), (False, None), (False, None),
                   (False, None)]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_verification_times_within_error(spark, which, request):
    import math

    from civicflow.plans import verification as vjobs
    sf001 = request.getfixturevalue(which)
    got = {(r.hour, r.from_cache): r for r in vjobs.verification_times(spark, sf001).collect()}
    exact = duck("SELECT date_trunc('hour', verified_at) AS hour, from_cache, count(*) AS n, "
                 "avg(process_time_ms) AS m, list(process_time_ms ORDER BY process_time_ms) "
                 "FILTER (WHERE process_time_ms IS NOT NULL) AS v FROM verdicts GROUP BY 1, 2", sf001)
    assert len(got) == len(exact)
    for hour, cache, n, m, values in exact.itertuples(index=False):
        row = got[(hour.to_pydatetime().replace(tzinfo=None), cache)]
        assert row.verdicts == n
        if values is None or len(values) == 0:
            assert row.p50_ms is None
            continue
        assert math.isclose(row.mean_ms, m)
        k = len(values)
        for q, est in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            lo = values[max(math.ceil((q - 0.01) * k) - 1, 0)]
            hi = values[min(max(math.ceil((q + 0.01) * k) - 1, 0), k - 1)]
            assert lo <= est <= hi


def test_a_table_with_other_types_or_missing_columns_is_refused(spark, sf001):
    from civicflow.session import scratch_path
    from civicflow.sources import read_table
    reports = read_table(spark, sf001, "reports").limit(5)
    for name, changed in (("type", reports.withColumn("lat", F.col("lat").cast("float"))), ("gone", reports.drop("deleted_at"))):
        folder = scratch_path(spark, f"refused-{name}")
        changed.write.parquet(f"{folder}/reports.parquet")
        with pytest.raises(TypeError):
            read_table(spark, folder, "reports")
