"""The four alert rules evaluated continuously over streaming metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicflow.operators import monitoring as mon
from civicflow.schemas import METRIC_SAMPLES
from civicflow.streaming.common import anti_join, overwrite_partitions, read_or_none, write_batch
from civicflow.session import cut_lineage

_US = 1_000_000
_STEP_US = mon.STEP_S * _US
_HOUR_US = 3600 * _US
# Longest hold of the rules, plus the window: how far back a new sample
# can change a condition's run.
_REACH_US = (max(r.hold_s for r in mon.ALERT_RULES) + mon.WINDOW_S) * _US

EPISODE_COLUMNS = ("alert", "severity", "instance", "status_label", "fired_at", "resolved_at")


def _hour_key(c):
    return F.date_format(c, "yyyyMMddHH")


def apply_batch(samples: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store a micro-batch of samples and re-evaluate the hours it can affect.

    Samples are stored by the hour of ``ts``.  A new sample changes only
    the conditions of evaluation times within five minutes after it, so
    the conditions of those hours (whole hours, read from the samples of
    the hour and the five minutes before it) are recomputed and their
    partitions replaced.  Episodes are then rebuilt from the stored
    conditions, which hold only the evaluation times at which a rule's
    condition was true.
    """
    spark = samples.sparkSession
    samples = samples.withColumn("hour_key", _hour_key(F.col("ts"))).transform(cut_lineage)
    span = samples.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if span is None or span.lo is None:
        return
    write_batch(samples.select("metric", "labels", "ts", "value", "hour_key"), f"{out_dir}/samples", batch_id,
                ("hour_key",))
    before = read_or_none(spark, f"{out_dir}/progress")
    if before is not None:
        before = before.filter(F.col("batch_id") != batch_id).agg(F.max("hi").alias("hi")).first().hi
    spark.createDataFrame([(batch_id, span.lo, span.hi)], "batch_id long, lo long, hi long").write.mode(
        "append").parquet(f"{out_dir}/progress")
    grid = _grid(spark, out_dir)
    # Evaluation times after the previous grid end are new even when this
    # batch's samples start later: recompute from there as well.
    start_us = span.lo if before is None else min(span.lo, -((-before) // _STEP_US) * _STEP_US)
    first_hour = start_us // _HOUR_US
    last_hour = min(span.hi + mon.WINDOW_S * _US, grid.last_step * _STEP_US) // _HOUR_US
    hours = list(range(first_hour, last_hour + 1))
    lo_us = first_hour * _HOUR_US - mon.WINDOW_S * _US
    hi_us = (last_hour + 1) * _HOUR_US
    stored_schema = T.StructType([*METRIC_SAMPLES.fields, T.StructField("hour_key", T.StringType())])
    stored = spark.read.schema(stored_schema).parquet(f"{out_dir}/samples")
    keys = [F.date_format(F.timestamp_micros(F.lit(h * _HOUR_US)), "yyyyMMddHH") for h in hours + [first_hour - 1]]
    window = stored.filter(F.col("hour_key").isin(*keys)).filter(
        (F.unix_micros("ts") > F.lit(lo_us)) & (F.unix_micros("ts") < F.lit(hi_us))
    ).select(*METRIC_SAMPLES.fieldNames())
    conds = mon.breaches(window, grid).filter(
        (F.unix_micros("eval_time") >= F.lit(first_hour * _HOUR_US))
        & (F.unix_micros("eval_time") < F.lit(hi_us))
    ).withColumn("eval_hour", _hour_key(F.col("eval_time"))).transform(cut_lineage)
    # Hours with no true condition left must still be replaced: write a
    # marker row per recomputed hour so each hour's partition is rewritten.
    markers = spark.createDataFrame([(h,) for h in hours], "h long").select(
        F.lit(None).cast("string").alias("alert"), F.lit(None).cast("string").alias("severity"),
        F.lit(None).cast("int").alias("hold_s"), F.lit(None).cast("string").alias("instance"),
        F.lit(None).cast("string").alias("status_label"), F.lit(None).cast("timestamp").alias("eval_time"),
        F.lit(None).cast("string").alias("method"), F.lit(None).cast("string").alias("path"),
        _hour_key(F.timestamp_micros(F.col("h") * F.lit(_HOUR_US))).alias("eval_hour"),
    )
    overwrite_partitions(conds.unionByName(markers), f"{out_dir}/conditions", "eval_hour")
    _emit(spark, out_dir, batch_id, grid)


def _grid(spark: SparkSession, out_dir: str) -> mon.EvalGrid:
    """Evaluation grid over every sample seen so far (earliest rounded down, latest up)."""
    p = spark.read.parquet(f"{out_dir}/progress").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    return mon.EvalGrid(p.lo // _STEP_US, -((-p.hi) // _STEP_US))


def current_episodes(spark: SparkSession, out_dir: str, grid: mon.EvalGrid | None = None) -> DataFrame:
    """Episodes implied by all stored conditions."""
    if grid is None:
        grid = _grid(spark, out_dir)
    conds = spark.read.parquet(f"{out_dir}/conditions").filter(F.col("alert").isNotNull()).drop("eval_hour")
    return mon.episodes(conds, grid).select(*EPISODE_COLUMNS)


def _emit(spark: SparkSession, out_dir: str, batch_id: int, grid: mon.EvalGrid) -> None:
    """Append 'firing' and 'resolved' notifications not emitted before."""
    eps = current_episodes(spark, out_dir, grid)
    key = ["alert", "instance", "status_label", "fired_at"]
    events = eps.select(*key, "severity", F.lit("firing").alias("event"), F.col("fired_at").alias("at")).unionByName(
        eps.filter(F.col("resolved_at").isNotNull()).select(
            *key, "severity", F.lit("resolved").alias("event"), F.col("resolved_at").alias("at"))
    )
    sent = read_or_none(spark, f"{out_dir}/notifications")
    if sent is not None:
        sent = sent.filter(F.col("batch_id") != batch_id)
        events = anti_join(events, sent, [*key, "event", "at"])
    write_batch(events.transform(cut_lineage), f"{out_dir}/notifications", batch_id)


def start(samples: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Evaluate the alert rules over a stream of metric samples."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, out_dir)

    writer = samples.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def episodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every firing episode emitted so far, each with its latest resolution time."""
    return current_episodes(spark, out_dir)
