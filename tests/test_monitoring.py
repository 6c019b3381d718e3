import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from civicflow.operators import monitoring as ops
from civicflow.plans import monitoring as jobs
from civicflow.sources import read_table
from tests.compare import assert_same, duck

CASES = [
    (jobs.server_error_rates, jobs.SERVER_ERROR_RATES_SQL),
    (jobs.latency_p95, jobs.LATENCY_P95_SQL),
    (jobs.alert_history, jobs.ALERT_HISTORY_SQL),
    (jobs.quota_breaches, jobs.QUOTA_BREACHES_SQL),
    (jobs.minute_rollup, jobs.MINUTE_ROLLUP_SQL),
    (jobs.minute_histogram, jobs.MINUTE_HISTOGRAM_SQL),
    (jobs.busiest_clients, jobs.BUSIEST_CLIENTS_SQL),
    (jobs.statement_costs, jobs.STATEMENT_COSTS_SQL),
    (jobs.slow_queries, jobs.SLOW_QUERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), sql, d)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_latency_quantiles_within_error(spark, which, request):
    d = request.getfixturevalue(which)
    got = {r.hour: r for r in jobs.hourly_latency_quantiles(spark, d).collect()}
    exact = duck("SELECT date_trunc('hour', ts) AS hour, list(latency_ms ORDER BY latency_ms) AS v "
                 "FROM (SELECT DISTINCT * FROM request_log) GROUP BY 1", d)
    assert len(got) == len(exact)
    for hour, values in exact.itertuples(index=False):
        row = got[hour.to_pydatetime().replace(tzinfo=None)]
        n = len(values)
        assert row.requests == n

        def q_at(q):
            return values[max(math.ceil(min(q, 1.0) * n) - 1, 0)]

        for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ok = q_at(q - 0.01) <= est <= q_at(q + 0.01) or abs(est - q_at(q)) <= 0.1 * q_at(q)
            assert ok, (hour, q, est)


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_counter_rate_handles_reset_and_repeats(spark):
    labels = '{"instance":"a","method":"GET","path":"/x","status":"500"}'
    rows = [("http_requests_total", labels, T0 + dt.timedelta(seconds=s), v)
            for s, v in [(0, 10.0), (15, 20.0), (15, 20.0), (30, 5.0), (45, 15.0)]]
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    got = {r.eval_time: r.rate for r in ops.error_rates(df).collect()}
    # Up to 30 s: +10, then a reset counts 5; over 30 s.
    assert math.isclose(got[(T0 + dt.timedelta(seconds=30)).replace(tzinfo=None)], 15.0 / 30.0)
    # Up to 60 s: +10, reset +5, +10 over 45 s.
    assert math.isclose(got[(T0 + dt.timedelta(seconds=60)).replace(tzinfo=None)], 25.0 / 45.0)
    # Evaluation stops at the latest sample rounded up to the 30 s grid.
    assert max(got) == (T0 + dt.timedelta(seconds=60)).replace(tzinfo=None)


def test_histogram_quantile_interpolates(spark):
    def row(le, v):
        return ("http_request_duration_seconds_bucket", f'{{"instance":"a","job":"api","le":"{le}"}}', T0, v)
    rows = [row("0.1", 50.0), row("0.5", 90.0), row("1", 80.0), row("+Inf", 100.0)]
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    got = ops.latency_p95(df).first().p95
    # rank 95 falls in (0.5, 1] whose count is raised to 90 -> +Inf reached: largest finite bound.
    assert got == 1.0
    rows2 = [row("0.1", 50.0), row("0.5", 90.0), row("1", 98.0), row("+Inf", 100.0)]
    got2 = ops.latency_p95(spark.createDataFrame(rows2, df.schema)).first().p95
    assert math.isclose(got2, 0.5 + 0.5 * (95 - 90) / (98 - 90))


def test_samples_are_copied_to_windows_only_where_they_are_added_up(spark, sf0001):
    samples = read_table(spark, sf0001, "metric_samples")
    grid = ops.eval_grid(samples)
    for windows in (ops.error_rates(samples, grid), ops.cpu_rates(samples, grid), ops.connection_gauge(samples, grid)):
        plan = windows._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[:plan.index("Generate explode")]
