"""Report lifecycle kept current from a stream of staff status events.

The reports that the stream starts from are never rewritten.  A batch adds its
events and the new state of the reports that they touch, in one switch, and a
reader puts the latest state of each report over the starting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicflow.operators import lifecycle as ops
from civicflow.schemas import REPORTS, STATUS_EVENTS
from civicflow.session import cut_lineage
from civicflow.sources.versions import Store
from civicflow.streaming.common import bucket_of

#: Changes to a bucket after which it is rewritten as one.
COMPACT_AFTER = 32
#: Report columns that staff events change.
STATE = ("status", "updated_at", "response_time_minutes")

_BUCKET = T.StructField("bucket", T.IntegerType())
_EVENTS = T.StructType([*STATUS_EVENTS.fields, _BUCKET])
_REFUSED = T.StructType([*STATUS_EVENTS.fields, T.StructField("reason", T.StringType()), _BUCKET])
_STATES = T.StructType([REPORTS["id"], *[REPORTS[c] for c in STATE], T.StructField("batch_id", T.LongType()), _BUCKET])


def open_store(spark: SparkSession, out_dir: str) -> Store:
    """The stream's store: applied events, refused ones, and report states, by hash of the report."""
    tables = {"events": (_EVENTS, "bucket"), "refused": (_REFUSED, "bucket"), "states": (_STATES, "bucket")}
    return Store(spark, f"{out_dir}/store", tables, keys={"events": "report_id"})


def apply_batch(events: DataFrame, batch_id: int, base: DataFrame, out_dir: str) -> None:
    """Add a micro-batch's new events and the state of the reports they touch.

    A touched report is replayed from its starting row and all of its events in
    ``(event_time, event_id)`` order, so the order in which they arrived never
    matters.  Only stored changes that may hold events of these reports are
    read, and only touched reports are written.  A repeated batch is skipped.
    """
    store = open_store(events.sparkSession, out_dir)
    done = store.note("batch")
    if done is not None and batch_id <= done:
        return
    applicable, refused = ops.split_events(base, events)
    applicable = applicable.withColumn("bucket", bucket_of(F.col("report_id"))).transform(cut_lineage)
    touched = applicable.select("report_id").distinct()
    logged = store.holding("events", touched).join(touched, "report_id", "left_semi").transform(cut_lineage)
    new = applicable.join(logged.select("event_id"), "event_id", "left_anti").transform(cut_lineage)
    changed = new.select(F.col("report_id").alias("id")).distinct()
    part = base.join(changed, "id", "left_semi").select(*REPORTS.fieldNames())
    every = logged.select(*_EVENTS.fieldNames()).unionByName(new)
    states = ops.apply_status(ops.apply_response_time(part, every), every).select("id", *STATE).withColumns(
        {"batch_id": F.lit(batch_id).cast("long"), "bucket": bucket_of(F.col("id"))}
    )
    refused = refused.withColumn("bucket", F.coalesce(bucket_of(F.col("report_id")), F.lit(0)))
    store.change().append("events", new).append("refused", refused).append("states", states).note("batch", batch_id).publish()
    store.compact("events", COMPACT_AFTER)
    _compact_states(store)


def _latest(states: DataFrame) -> DataFrame:
    """The last state of each report."""
    rest = [c for c in _STATES.fieldNames() if c != "id"]
    return states.groupBy("id").agg(F.max_by(F.struct(*rest), "batch_id").alias("_s")).select("id", "_s.*")


def _compact_states(store: Store) -> None:
    change = store.change()
    full = [int(p.removeprefix("bucket=")) for p, own in change.layout.get("states", {}).items() if len(own) > COMPACT_AFTER]
    if full:
        change.replace("states", _latest(change.read("states").filter(F.col("bucket").isin(full))), full).publish()


def start(
    events: DataFrame, base: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Apply a stream of status events to the reports ``base``.

    A re-delivered ``event_id`` is dropped within its micro-batch (a grouped
    dedup with partial aggregation) and against its report's stored events,
    however late the copy arrives; the stream keeps no state.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, base, out_dir)

    writer = events.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def snapshot(spark: SparkSession, out_dir: str, base: DataFrame) -> DataFrame:
    """The reports ``base`` as the stream's events have left them."""
    last = _latest(open_store(spark, out_dir).read("states")).select("id", F.struct(*STATE).alias("_now"))
    now = F.col("_now")
    return base.join(last, "id", "left").withColumns(
        {c: F.when(now.isNotNull(), now[c]).otherwise(F.col(c)) for c in STATE}
    ).select(*REPORTS.fieldNames())


def refused(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events that could not apply, with the reason."""
    return open_store(spark, out_dir).read("refused").drop("bucket")
