"""Submission intake that verifies each accepted report and keeps its verdict.

Each micro-batch is stored by :mod:`civicflow.streaming.intake` first.  The
reports that it accepted are then judged, and their verdicts and audit rows
written under the batch's id, so a replayed batch replaces its own and
repeats none.  A report corrected by an earlier copy is judged again; only
the verdict on its current copy counts.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicflow.operators import lifecycle
from civicflow.operators.intake import to_reports
from civicflow.operators.verification import verdict_log
from civicflow.schemas import VERDICTS
from civicflow.session import cut_lineage
from civicflow.streaming import intake
from civicflow.streaming.common import write_batch


def verify_batch(spark: SparkSession, batch_id: int, out_dir: str, judge: Callable, model_version: str) -> None:
    """Judge the reports that a stored micro-batch accepted; log verdicts, and one audit row per accepted one."""
    reports = to_reports(intake.outcome_log(spark, out_dir).filter(F.col("batch_id") == batch_id))
    verdicts = verdict_log(judge(reports), datetime.now(timezone.utc)).transform(cut_lineage)
    write_batch(verdicts, f"{out_dir}/verdicts", batch_id)
    write_batch(lifecycle.audit_rows(reports, verdicts, model_version), f"{out_dir}/verifications", batch_id)


def start(
    submissions: DataFrame, out_dir: str, checkpoint: str, judge: Callable[[DataFrame], DataFrame], model_version: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run intake and verification over a stream of submissions.

    ``judge`` takes report rows and returns their verdicts, as
    :func:`civicflow.operators.inference.verify` does; a report that fails
    there has ``error`` set and stays pending.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        intake.apply_batch(batch, batch_id, out_dir)
        verify_batch(batch.sparkSession, batch_id, out_dir, judge, model_version)

    writer = submissions.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _judged(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted submissions with the verdict on their current copy."""
    verdicts = spark.read.schema(T.StructType([*VERDICTS.fields, T.StructField("batch_id", T.LongType())]))
    accepted = intake.current(intake.outcome_log(spark, out_dir)).filter(F.col("error").isNull())
    return accepted.select("submission_id", "report_id", "category", "batch_id").join(
        verdicts.parquet(f"{out_dir}/verdicts"), ["report_id", "batch_id"], "left"
    )


def outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Verification outcome of every accepted submission; ``ai_confidence`` is not rounded."""
    ok = F.col("verified")
    return _judged(spark, out_dir).select(
        "submission_id", "report_id", "category",
        F.when(ok, "verified").when(~ok, "rejected").otherwise("pending").alias("status"),
        F.when(ok, F.col("severity")).alias("severity"), F.when(ok, F.col("ai_confidence")).alias("ai_confidence"),
        F.when(~ok, F.col("reason")).alias("reason"),
    )


def stored_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reports stored by the stream, with their verdicts applied."""
    return lifecycle.apply_verdicts(
        intake.stored_reports(spark, out_dir), _judged(spark, out_dir).filter(F.col("verified").isNotNull())
    )
