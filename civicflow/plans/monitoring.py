"""Monitoring jobs over the access log, metric samples and the statement log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import monitoring as ops
from civicflow.sources import read_table


def server_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second 5xx rate of every request-counter series at each evaluation time."""
    return ops.error_rates(read_table(spark, tables_dir, "metric_samples"))


def latency_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95th-percentile request latency per instance at each evaluation time."""
    return ops.latency_p95(read_table(spark, tables_dir, "metric_samples"))


def alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every firing episode of the four alert rules."""
    return ops.alert_episodes(read_table(spark, tables_dir, "metric_samples"))


def quota_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client addresses over 100 requests in a clock minute."""
    return ops.quota_flags(read_table(spark, tables_dir, "request_log"))


def minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute request counts and latency by response class."""
    return ops.request_rollup(read_table(spark, tables_dir, "request_log"))


def minute_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute cumulative latency histogram buckets."""
    return ops.latency_histogram(read_table(spark, tables_dir, "request_log"))


def hourly_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly median, 95th and 99th percentile latency from a quantile sketch."""
    return ops.approx_latency_quantiles(read_table(spark, tables_dir, "request_log"))


def busiest_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten addresses sending the most requests."""
    return ops.top_clients(read_table(spark, tables_dir, "request_log"), 10)


def statement_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty statements of database ``civic`` with the most total time."""
    return ops.statement_profile(read_table(spark, tables_dir, "statement_log"), "civic", 50)


def slow_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement executions of one second or more."""
    return ops.slow_statements(read_table(spark, tables_dir, "statement_log"), 1000.0)


_GRID = """
s AS (SELECT DISTINCT ON (metric, labels, ts) * FROM metric_samples),
b AS (SELECT min(epoch_us(ts)) // 30000000 AS k0, (max(epoch_us(ts)) + 29999999) // 30000000 AS k1 FROM s),
t AS (SELECT range AS k FROM b, range(b.k0, b.k1 + 1))
"""

_RATES = """
{name}_w AS (
  SELECT c.*, t.k FROM {name}_src c JOIN t
    ON epoch_us(c.ts) > t.k * 30000000 - 300000000 AND epoch_us(c.ts) <= t.k * 30000000
), {name}_p AS (
  SELECT *, lag(value) OVER (PARTITION BY labels, k ORDER BY ts) AS prev FROM {name}_w
), {name} AS (
  SELECT {keys}, k, count(*) AS n,
    sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END)
      / ((max(epoch_us(ts)) - min(epoch_us(ts))) / 1e6) AS rate
  FROM {name}_p GROUP BY labels, {keys}, k HAVING count(*) >= 2
)
"""

_ERR_SRC = """
err_src AS (
  SELECT labels, ts, value, json_extract_string(labels, '$.instance') AS instance,
    json_extract_string(labels, '$.method') AS method, json_extract_string(labels, '$.status') AS status,
    json_extract_string(labels, '$.path') AS path
  FROM s WHERE metric = 'http_requests_total' AND length(json_extract_string(labels, '$.status')) = 3
    AND starts_with(json_extract_string(labels, '$.status'), '5')
)
"""

_CPU_SRC = """
cpu_src AS (
  SELECT labels, ts, value, json_extract_string(labels, '$.instance') AS instance
  FROM s WHERE metric = 'process_cpu_seconds_total'
)
"""

_P95 = """
h AS (
  SELECT json_extract_string(labels, '$.instance') AS instance, ts, value,
    CASE WHEN json_extract_string(labels, '$.le') = '+Inf' THEN CAST('inf' AS DOUBLE)
         ELSE TRY_CAST(json_extract_string(labels, '$.le') AS DOUBLE) END AS bound
  FROM s WHERE metric = 'http_request_duration_seconds_bucket'
), hw AS (
  SELECT h.*, t.k FROM h JOIN t ON epoch_us(h.ts) > t.k * 30000000 - 300000000 AND epoch_us(h.ts) <= t.k * 30000000
  WHERE h.bound IS NOT NULL
), lb AS (
  SELECT instance, bound, k, arg_max(value, ts) AS cnt FROM hw GROUP BY instance, bound, k
), mono AS (
  SELECT instance, k, bound,
    max(cnt) OVER (PARTITION BY instance, k ORDER BY bound ROWS UNBOUNDED PRECEDING) AS cnt FROM lb
), tot AS (
  SELECT instance, k, cnt AS total FROM mono WHERE bound = CAST('inf' AS DOUBLE)
), jn AS (
  SELECT m.*, tt.total, 0.95 * tt.total AS rnk,
    lag(m.bound) OVER (PARTITION BY m.instance, m.k ORDER BY m.bound) AS pb,
    lag(m.cnt) OVER (PARTITION BY m.instance, m.k ORDER BY m.bound) AS pc
  FROM mono m JOIN tot tt ON tt.instance = m.instance AND tt.k = m.k
), hit AS (
  SELECT *, row_number() OVER (PARTITION BY instance, k ORDER BY bound) AS rn FROM jn WHERE cnt >= rnk
), lf AS (
  SELECT instance, k, max(bound) AS lfb FROM mono WHERE bound < CAST('inf' AS DOUBLE) GROUP BY instance, k
), p95 AS (
  SELECT hit.instance, hit.k,
    CASE WHEN total = 0 THEN NULL WHEN bound = CAST('inf' AS DOUBLE) THEN lf.lfb
         ELSE coalesce(pb, 0) + (bound - coalesce(pb, 0)) * (rnk - coalesce(pc, 0)) / (cnt - coalesce(pc, 0)) END AS p95
  FROM hit LEFT JOIN lf ON lf.instance = hit.instance AND lf.k = hit.k WHERE rn = 1
)
"""

_CONN = """
g AS (
  SELECT labels, json_extract_string(labels, '$.instance') AS instance, ts, value
  FROM s WHERE metric = 'pg_stat_database_numbackends'
), gw AS (
  SELECT g.*, t.k FROM g JOIN t ON epoch_us(g.ts) > t.k * 30000000 - 300000000 AND epoch_us(g.ts) <= t.k * 30000000
), conn AS (
  SELECT labels, instance, k, arg_max(value, ts) AS value FROM gw GROUP BY labels, instance, k
)
"""

# DuckDB statements of the monitoring jobs, used to test them.
SERVER_ERROR_RATES_SQL = (
    "WITH " + _GRID + "," + _ERR_SRC + "," + _RATES.format(name="err", keys="instance, method, status, path")
    + "SELECT instance, method, status, path, to_timestamp(k * 30) AS eval_time, rate FROM err"
)

LATENCY_P95_SQL = "WITH " + _GRID + "," + _P95 + "SELECT instance, to_timestamp(k * 30) AS eval_time, p95 FROM p95"

ALERT_HISTORY_SQL = (
    "WITH " + _GRID + "," + _ERR_SRC + "," + _RATES.format(name="err", keys="instance, method, status, path")
    + "," + _CPU_SRC + "," + _RATES.format(name="cpu", keys="instance") + "," + _P95 + "," + _CONN + """,
tr AS (
  SELECT DISTINCT 'HighErrorRate' AS alert, 'critical' AS severity, 10 AS hold, instance, status AS status_label,
         method, path, k FROM err WHERE rate > 0.05
  UNION ALL SELECT DISTINCT 'SlowResponseTime', 'warning', 10, instance, NULL, NULL, NULL, k FROM p95 WHERE p95 > 2
  UNION ALL SELECT DISTINCT 'HighCPUUsage', 'warning', 10, instance, NULL, NULL, NULL, k FROM cpu WHERE rate > 0.8
  UNION ALL SELECT DISTINCT 'DatabaseConnectionPoolExhausted', 'critical', 4, instance, NULL, NULL, NULL, k
    FROM conn WHERE NOT isnan(value) AND value > 90
), runs AS (
  SELECT *, k - row_number() OVER (PARTITION BY alert, instance, status_label, method, path ORDER BY k) AS grp FROM tr
), spans AS (
  SELECT alert, severity, hold, instance, status_label, method, path, min(k) AS ks, max(k) AS ke
  FROM runs GROUP BY alert, severity, hold, instance, status_label, method, path, grp
),
fire AS (
  SELECT *, CASE WHEN ks <= (SELECT k0 FROM b) THEN ks ELSE ks + hold END AS kf FROM spans
)
SELECT alert, severity, instance, status_label, to_timestamp(kf * 30) AS fired_at,
  CASE WHEN ke < (SELECT k1 FROM b) THEN to_timestamp((ke + 1) * 30) END AS resolved_at
FROM fire WHERE kf <= ke
"""
)

_LOG = "l AS (SELECT DISTINCT * FROM request_log)"

QUOTA_BREACHES_SQL = "WITH " + _LOG + """
SELECT ip, date_trunc('minute', ts) AS minute_start, count(*) AS requests, count(*) - 100 AS excess
FROM l GROUP BY 1, 2 HAVING count(*) > 100
"""

MINUTE_ROLLUP_SQL = "WITH " + _LOG + """
SELECT date_trunc('minute', ts) AS minute_start, substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class,
  count(*) AS requests, count(error) AS errors, avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM l GROUP BY 1, 2
"""

MINUTE_HISTOGRAM_SQL = "WITH " + _LOG + """,
bounds(le, b) AS (VALUES ('0.05', 0.05), ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('1', 1.0), ('2.5', 2.5),
                          ('5', 5.0), ('10', 10.0), ('+Inf', CAST('inf' AS DOUBLE))),
m AS (SELECT DISTINCT date_trunc('minute', ts) AS minute_start FROM l)
SELECT m.minute_start, bounds.le,
  (SELECT count(*) FROM l WHERE date_trunc('minute', l.ts) = m.minute_start AND l.latency_ms / 1000.0 <= bounds.b)
    AS requests
FROM m, bounds
"""

BUSIEST_CLIENTS_SQL = "WITH " + _LOG + """,
pm AS (SELECT ip, date_trunc('minute', ts) AS m, count(*) AS n, count(CASE WHEN status >= 400 THEN 1 END) AS e
       FROM l GROUP BY 1, 2),
pi AS (SELECT ip, CAST(sum(n) AS BIGINT) AS requests, CAST(sum(e) AS BIGINT) AS errors,
              count(CASE WHEN n > 100 THEN 1 END) AS minutes_over_quota FROM pm GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank, ip, requests, errors,
         minutes_over_quota FROM pi
) x WHERE rank <= 10
"""

STATEMENT_COSTS_SQL = """
WITH g AS (
  SELECT query_text, count(*) AS calls, sum(duration_ms) AS total_time, max(duration_ms) AS max_time,
         CAST(sum(coalesce(row_count, 0)) AS BIGINT) AS rs
  FROM statement_log WHERE db = 'civic' GROUP BY 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_time DESC, query_text) AS INTEGER) AS rank, query_text, calls,
         total_time, total_time / calls AS mean_time, max_time, rs // calls AS rows_per_call FROM g
) x WHERE rank <= 50
"""

SLOW_QUERIES_SQL = """
SELECT db, query_text, duration_ms, row_count, logged_at FROM statement_log WHERE duration_ms >= 1000
"""
