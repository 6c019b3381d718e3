"""Alert rules, quotas and rollups over request logs and metric samples.

Rules are evaluated every 30 s over five-minute windows ``(t - 300 s, t]``.
Samples are brought together by series and hour of evaluation times, and only
there copied to the (at most ten) times whose window holds them, so the copies
are added up where they are made and no series is ever sorted as a whole.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.timefn import hour_of, minute_of

STEP_S = 30
WINDOW_S = 300
# Evaluation times that are worked out together: an hour.
BLOCK_STEPS = 120
_US = 1_000_000


@dataclass(frozen=True)
class EvalGrid:
    """Evaluation times ``first, first + 30 s, ..., last`` as whole steps since the epoch."""

    first_step: int
    last_step: int

    @property
    def last_time(self) -> Column:
        return F.timestamp_micros(F.lit(self.last_step * STEP_S * _US))


def eval_grid(samples: DataFrame) -> EvalGrid:
    """Steps from the earliest sample time rounded down to the latest rounded up.

    Two scalars are read back to the driver; the samples stay distributed.
    """
    row = samples.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if row is None or row.lo is None:
        return EvalGrid(0, -1)
    step = STEP_S * _US
    return EvalGrid(row.lo // step, -((-row.hi) // step))


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """Samples with repeated (metric, labels, ts) copies removed."""
    return samples.dropDuplicates(["metric", "labels", "ts"])


def label(name: str) -> Column:
    """A label value from the samples' parsed ``_labels`` map."""
    return F.col("_labels")[name]


def with_labels(samples: DataFrame) -> DataFrame:
    """Samples with ``_labels`` (a map) and ``series`` (canonical label text)."""
    parsed = F.from_json(F.col("labels"), T.MapType(T.StringType(), T.StringType()))
    return samples.withColumn("_labels", parsed).withColumn("series", F.to_json(F.col("_labels")))


def to_blocks(samples: DataFrame, grid: EvalGrid) -> DataFrame:
    """Each sample once per hour (``_block``) with evaluation times whose window holds it: ``_first`` to ``_last``."""
    step = STEP_S * _US
    us = F.unix_micros("ts")
    first = (-F.floor(-us / F.lit(step))).cast("long")
    last = F.least(-F.floor(-(us + F.lit(WINDOW_S * _US)) / F.lit(step)) - 1, F.lit(grid.last_step)).cast("long")
    size = F.lit(BLOCK_STEPS)
    blocks = F.sequence(F.floor(first / size), F.floor(last / size))
    start = F.col("_block") * size
    return samples.withColumns({"_first": first, "_last": last, "_block": F.explode(blocks)}).withColumns(
        {"_first": F.greatest("_first", start), "_last": F.least(F.col("_last"), start + size - 1)}
    )


def to_windows(blocks: DataFrame) -> DataFrame:
    """Each sample of :func:`to_blocks` once per evaluation time whose window holds it (column ``eval_time``)."""
    return blocks.withColumn("_k", F.explode(F.sequence("_first", "_last"))).withColumn(
        "eval_time", F.timestamp_micros(F.col("_k") * F.lit(STEP_S * _US))
    ).drop("_k", "_first", "_last")


def latest_values(samples: DataFrame, grid: EvalGrid, keys: list[str], name: str) -> DataFrame:
    """The latest value (column ``name``) per ``keys`` and evaluation time."""
    blocks = to_blocks(samples, grid).repartition(*keys, "_block")
    return to_windows(blocks).groupBy(*keys, "_block", "eval_time").agg(F.max_by("value", "ts").alias(name)).drop("_block")


def window_rates(samples: DataFrame, grid: EvalGrid, keys: list[str]) -> DataFrame:
    """Per-second increase per series and evaluation time, without extrapolation.

    Needs two samples in the window; the increase is divided by the
    seconds between the window's first and last sample.  A counter that
    fell was reset, and counts from zero.
    """
    w = Window.partitionBy("series", *keys, "_block").orderBy("ts", "value")
    before, value = F.lag("value").over(w), F.col("value")
    steps = to_blocks(samples, grid).withColumns({
        "_before": F.lag("ts").over(w), "_step": F.when(value >= before, value - before).otherwise(value),
    })
    # A step counts where the sample before it lies in the window too.
    inside = F.unix_micros("_before") > F.unix_micros("eval_time") - F.lit(WINDOW_S * _US)
    span = (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / F.lit(float(_US))
    total = F.when(F.count_if(inside & F.col("_step").isNull()) == 0, F.sum(F.when(inside, F.col("_step"))))
    sums = to_windows(steps).groupBy("series", *keys, "_block", "eval_time").agg(
        F.count(F.lit(1)).alias("_n"), total.alias("_total"), span.alias("_span")
    )
    return sums.filter(F.col("_n") >= 2).select("series", "eval_time", *keys, (F.col("_total") / F.col("_span")).alias("rate"))


def error_rates(samples: DataFrame, grid: EvalGrid | None = None) -> DataFrame:
    """Per-second rate of each 5xx request-counter series at each evaluation time."""
    samples = with_labels(dedupe_samples(samples))
    grid = grid or eval_grid(samples)
    series = samples.filter(
        (F.col("metric") == "http_requests_total")
        & F.coalesce((F.char_length(label("status")) == 3) & label("status").startswith("5"), F.lit(False))
    ).select(
        "series", "ts", "value", label("instance").alias("instance"), label("method").alias("method"),
        label("status").alias("status"), label("path").alias("path"),
    )
    rates = window_rates(series, grid, ["instance", "method", "status", "path"])
    return rates.select("instance", "method", "status", "path", "eval_time", "rate")


def _bound(le: Column) -> Column:
    return F.when(le == "+Inf", F.lit(math.inf)).otherwise(le.try_cast("double"))


def latency_p95(samples: DataFrame, grid: EvalGrid | None = None, q: float = 0.95) -> DataFrame:
    """Quantile ``q`` of each instance's latency histogram at each evaluation time.

    Each bucket takes its latest sample in the window; counts are made
    non-decreasing in the bound; the first bucket reaching ``q x total`` is
    interpolated linearly (the largest finite bound if it is ``+Inf``).
    No ``+Inf`` bucket in the window means no row; a zero total gives NULL.
    """
    samples = with_labels(dedupe_samples(samples))
    grid = grid or eval_grid(samples)
    buckets = samples.filter(F.col("metric") == "http_request_duration_seconds_bucket").select(
        "ts", "value", label("instance").alias("instance"), _bound(label("le")).alias("bound")
    ).filter(F.col("bound").isNotNull())
    latest = latest_values(buckets, grid, ["instance", "bound"], "count")
    # Windows, not arrays: a condition on the quantile is not written into each of its steps and worked out again there.
    whole = Window.partitionBy("instance", "eval_time")
    upward = whole.orderBy("bound")
    counts = latest.withColumn("count", F.max("count").over(upward.rowsBetween(Window.unboundedPreceding, 0)))
    counts = counts.withColumns({
        "lower": F.coalesce(F.lag("bound").over(upward), F.lit(0.0)),
        "below": F.coalesce(F.lag("count").over(upward), F.lit(0.0)),
        "total": F.max("count").over(whole),
    })
    reached = F.when(F.col("count") >= F.lit(q) * F.col("total"), F.struct("bound", "count", "lower", "below"))
    per_t = counts.groupBy("instance", "eval_time").agg(
        F.max("total").alias("total"), F.max("bound").alias("last"), F.min(reached).alias("hit"),
        F.max(F.when(F.col("bound") < F.lit(math.inf), F.col("bound"))).alias("largest_finite"),
    ).filter(F.col("last") == F.lit(math.inf))
    hit = F.col("hit")
    above = F.lit(q) * F.col("total") - hit["below"]
    p = (
        F.when(F.col("total") == 0, F.lit(None).cast("double"))
        .when(hit["bound"] == F.lit(math.inf), F.col("largest_finite"))
        .otherwise(hit["lower"] + (hit["bound"] - hit["lower"]) * above / (hit["count"] - hit["below"]))
    )
    return per_t.select("instance", "eval_time", p.alias("p95"))


def cpu_rates(samples: DataFrame, grid: EvalGrid | None = None) -> DataFrame:
    """Per-second CPU-seconds rate of each instance at each evaluation time."""
    samples = with_labels(dedupe_samples(samples))
    grid = grid or eval_grid(samples)
    cpu = samples.filter(F.col("metric") == "process_cpu_seconds_total").select(
        "series", "ts", "value", label("instance").alias("instance")
    )
    return window_rates(cpu, grid, ["instance"]).select("instance", "eval_time", "rate")


def connection_gauge(samples: DataFrame, grid: EvalGrid | None = None) -> DataFrame:
    """Latest database-connection gauge value per instance at each evaluation time."""
    samples = with_labels(dedupe_samples(samples))
    grid = grid or eval_grid(samples)
    g = samples.filter(F.col("metric") == "pg_stat_database_numbackends").select(
        "series", "ts", "value", label("instance").alias("instance")
    )
    return latest_values(g, grid, ["series", "instance"], "value")


@dataclass(frozen=True)
class AlertRule:
    name: str
    severity: str
    hold_s: int


# The service's four alert rules: name, severity and how long the condition must hold.
ALERT_RULES = (
    AlertRule("HighErrorRate", "critical", 300),
    AlertRule("SlowResponseTime", "warning", 300),
    AlertRule("HighCPUUsage", "warning", 300),
    AlertRule("DatabaseConnectionPoolExhausted", "critical", 120),
)
ERROR_RATE_LIMIT = 0.05
LATENCY_LIMIT_S = 2.0
CPU_LIMIT = 0.8
CONNECTION_LIMIT = 90.0


def breaches(samples: DataFrame, grid: EvalGrid) -> DataFrame:
    """Rows ``(alert, severity, hold_s, instance, status_label, eval_time)`` where a condition is true."""
    by_name = {r.name: r for r in ALERT_RULES}

    def tag(df: DataFrame, rule: str, status: Column) -> DataFrame:
        r = by_name[rule]
        return df.select(
            F.lit(r.name).alias("alert"), F.lit(r.severity).alias("severity"), F.lit(r.hold_s).alias("hold_s"),
            F.col("instance"), status.alias("status_label"), "eval_time",
        )

    err = error_rates(samples, grid).filter(F.col("rate") > ERROR_RATE_LIMIT)
    err = err.select("instance", "eval_time", "status", "method", "path")
    lat = latency_p95(samples, grid).filter(F.col("p95") > LATENCY_LIMIT_S)
    cpu = cpu_rates(samples, grid).filter(F.col("rate") > CPU_LIMIT)
    conn = connection_gauge(samples, grid).filter(~F.isnan("value") & (F.col("value") > CONNECTION_LIMIT))
    none = F.lit(None).cast("string")
    # A 5xx series is its whole label set; method and path stay in the key.
    err_tagged = err.select(
        F.lit("HighErrorRate").alias("alert"), F.lit("critical").alias("severity"), F.lit(300).alias("hold_s"),
        "instance", F.col("status").alias("status_label"), "eval_time", "method", "path",
    )
    others = [tag(lat, "SlowResponseTime", none), tag(cpu, "HighCPUUsage", none),
              tag(conn, "DatabaseConnectionPoolExhausted", none)]
    out = err_tagged
    for o in others:
        out = out.unionByName(o.withColumn("method", none).withColumn("path", none))
    return out.dropDuplicates(["alert", "instance", "status_label", "method", "path", "eval_time"])


def episodes(true_times: DataFrame, grid: EvalGrid) -> DataFrame:
    """Firing episodes from the evaluation times at which a condition holds.

    Consecutive true times form a run (gaps and islands: time minus
    30 s x position is constant inside a run).  A series fires at t when
    its condition held at every evaluation time from t - hold to t, so a
    run ``[start, end]`` fires from ``start + hold`` to ``end``; a run that
    starts at the first evaluation time has no earlier times to hold over
    and fires from its start.  It resolves at the next evaluation time, or
    is still firing (NULL) when ``end`` is the last.
    """
    keys = ["alert", "severity", "instance", "status_label", "method", "path"]
    w = Window.partitionBy(*keys).orderBy("eval_time")
    step = STEP_S * _US
    k = (F.unix_micros("eval_time") / F.lit(step)).cast("long")
    runs = true_times.withColumn("_k", k).withColumn("_run", F.col("_k") - F.row_number().over(w))
    spans = runs.groupBy(*keys, "hold_s", "_run").agg(F.min("_k").alias("_s"), F.max("_k").alias("_e"))
    hold_steps = (F.col("hold_s") / F.lit(STEP_S)).cast("long")
    fire = F.when(F.col("_s") <= F.lit(grid.first_step), F.col("_s")).otherwise(F.col("_s") + hold_steps)
    spans = spans.filter(fire <= F.col("_e"))
    return spans.select(
        "alert", "severity", "instance", "status_label",
        F.timestamp_micros(fire * F.lit(step)).alias("fired_at"),
        F.when(F.col("_e") < F.lit(grid.last_step), F.timestamp_micros((F.col("_e") + 1) * F.lit(step)))
        .alias("resolved_at"),
        "method", "path",
    )


def alert_episodes(samples: DataFrame, grid: EvalGrid | None = None) -> DataFrame:
    """Every firing episode of the four rules over a table of metric samples."""
    grid = grid or eval_grid(dedupe_samples(samples))
    eps = episodes(breaches(samples, grid), grid)
    return eps.select("alert", "severity", "instance", "status_label", "fired_at", "resolved_at")


# --- request log -----------------------------------------------------------

QUOTA = 100


def distinct_requests(log: DataFrame) -> DataFrame:
    """The access log with exact repeated lines removed."""
    return log.dropDuplicates()


def quota_flags(log: DataFrame, key: str = "ip", limit: int = QUOTA) -> DataFrame:
    """Keys over ``limit`` requests in a clock minute, with the excess.

    A grouped count with partial aggregation: a gateway sending a tenth of
    all traffic is reduced to one row per minute inside each task.
    """
    per_min = distinct_requests(log).groupBy(key, minute_of(F.col("ts")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    over = per_min.filter(F.col("requests") > limit)
    return over.select(key, "minute_start", "requests", (F.col("requests") - F.lit(limit)).alias("excess"))


def request_rollup(log: DataFrame) -> DataFrame:
    """Per UTC minute and response class (``2xx`` ...): requests, errors, mean and max latency."""
    cls = F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx"))
    return distinct_requests(log).groupBy(minute_of(F.col("ts")).alias("minute_start"), cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


# Latency histogram bucket bounds in seconds, as the latency alert reads them.
LATENCY_BUCKETS = ("0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10", "+Inf")


def latency_histogram(log: DataFrame) -> DataFrame:
    """Per UTC minute, cumulative request counts for each latency bucket bound.

    One aggregate with a conditional count per bound, then one row per bound.
    """
    secs = F.col("latency_ms") / F.lit(1000.0)
    aggs = []
    for i, le in enumerate(LATENCY_BUCKETS):
        cond = F.lit(True) if le == "+Inf" else secs <= F.lit(float(le))
        aggs.append(F.count_if(cond).alias(f"b{i}"))
    per_min = distinct_requests(log).groupBy(minute_of(F.col("ts")).alias("minute_start")).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(le).alias("le"), F.col(f"b{i}").alias("requests"))
                      for i, le in enumerate(LATENCY_BUCKETS)])
    return per_min.select("minute_start", F.inline(pairs))


def approx_latency_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Hourly p50, p95 and p99 latency by a mergeable quantile sketch.

    ``percentile_approx`` with accuracy 10000 keeps rank error within
    1/10000 of the hour's count, well inside one percentile either way.
    """
    return distinct_requests(log).groupBy(hour_of(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    ).select("hour", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def top_clients(log: DataFrame, k: int = 10, limit: int = QUOTA) -> DataFrame:
    """The ``k`` addresses sending most requests, with errors and minutes over quota.

    Aggregated per (ip, minute) first, then per ip, so a hot address is
    two small aggregates rather than one large group.
    """
    per_min = distinct_requests(log).groupBy("ip", minute_of(F.col("ts")).alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") >= 400).alias("e")
    )
    per_ip = per_min.groupBy("ip").agg(
        F.sum("n").alias("requests"), F.sum("e").alias("errors"),
        F.count_if(F.col("n") > limit).alias("minutes_over_quota"),
    )
    order = [F.col("requests").desc(), F.col("ip").asc()]
    top = per_ip.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ip",
        F.col("requests").cast("long").alias("requests"), F.col("errors").cast("long").alias("errors"),
        F.col("minutes_over_quota").cast("long").alias("minutes_over_quota"),
    )


def statement_profile(log: DataFrame, db: str = "civic", k: int = 50) -> DataFrame:
    """Per exact statement text of one database: calls, total, mean and max time, rows per call.

    Rows per call is integer division of summed row counts (NULL as 0).
    The ``k`` statements with most total time, ties by text.
    """
    per = log.filter(F.col("db") == F.lit(db)).groupBy("query_text").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration_ms").alias("total_time"),
        F.max("duration_ms").alias("max_time"),
        F.sum(F.coalesce(F.col("row_count"), F.lit(0))).alias("_rows"),
    )
    order = [F.col("total_time").desc(), F.col("query_text").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "query_text", "calls", "total_time",
        (F.col("total_time") / F.col("calls")).alias("mean_time"), "max_time",
        F.expr("_rows div calls").alias("rows_per_call"),
    )


def slow_statements(log: DataFrame, min_ms: float = 1000.0) -> DataFrame:
    """Statement executions taking at least ``min_ms``; repeats stay repeated."""
    return log.filter(F.col("duration_ms") >= F.lit(min_ms)).select(
        "db", "query_text", "duration_ms", "row_count", "logged_at"
    )
