"""Per-minute request quotas over a streaming access log.

Lines may arrive in any time order, so nothing is finalised by an
event-time watermark.  Each micro-batch instead stores the lines it has
not seen before (lines are partitioned by the hour of ``ts``) and recounts
the hours it touched.  Exact repeated lines are recognised however late
they arrive, and a replayed micro-batch rewrites its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.timefn import minute_of
from civicflow.operators.monitoring import QUOTA
from civicflow.schemas import REQUEST_LOG
from civicflow.streaming.common import anti_join, overwrite_partitions, read_or_none, write_batch
from civicflow.session import cut_lineage

_LINE = REQUEST_LOG.fieldNames()


def _hour_key(c):
    return F.date_format(c, "yyyyMMddHH")


def apply_batch(lines: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store a micro-batch's new lines and recount the hours they fall in."""
    spark = lines.sparkSession
    batch = lines.select(*_LINE).dropDuplicates().withColumn("hour_key", _hour_key(F.col("ts")))
    batch = batch.transform(cut_lineage)
    hours = [r.hour_key for r in batch.select("hour_key").distinct().collect()]
    if not hours:
        return
    stored = read_or_none(spark, f"{out_dir}/lines")
    if stored is not None:
        earlier = stored.filter(F.col("hour_key").isin(*hours) & (F.col("batch_id") != batch_id))
        batch = anti_join(batch, earlier, _LINE)
    write_batch(batch, f"{out_dir}/lines", batch_id, ("hour_key",))
    all_lines = spark.read.parquet(f"{out_dir}/lines").filter(F.col("hour_key").isin(*hours))
    counts = all_lines.groupBy("hour_key", "ip", minute_of(F.col("ts")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("requests")
    ).transform(cut_lineage)
    overwrite_partitions(counts, f"{out_dir}/counts", "hour_key")


def start(log_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count distinct lines per (ip, clock minute) as the log streams in."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, out_dir)

    writer = log_stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def results(spark: SparkSession, out_dir: str, limit: int = QUOTA) -> DataFrame:
    """Current (ip, minute) counts over the quota."""
    counts = read_or_none(spark, f"{out_dir}/counts")
    if counts is None:
        return spark.createDataFrame([], "ip string, minute_start timestamp, requests long, excess long")
    over = counts.filter(F.col("requests") > limit)
    return over.select("ip", "minute_start", "requests", (F.col("requests") - F.lit(limit)).alias("excess"))
