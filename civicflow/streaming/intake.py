"""Continuous submission intake, and the hourly dashboard it keeps current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.timefn import hour_of, month_key
from civicflow.operators import dashboard
from civicflow.operators import intake as ops
from civicflow.schemas import REPORTS, SUBMISSIONS
from civicflow.session import cut_lineage
from civicflow.sources.versions import Store

#: Partition of refused submissions, beside one for each month of accepted reports.
REFUSED = "refused"
#: Changes to a partition after which it is rewritten as one.
COMPACT_AFTER = 32


def open_store(spark: SparkSession, out_dir: str) -> Store:
    """The stream's store: every outcome, by the month of its report, and the dashboard's hours."""
    outcome = ops.intake(spark.createDataFrame([], SUBMISSIONS)).schema
    outcome = T.StructType([*outcome.fields]).add("replaces", "timestamp").add("newly_accepted", "boolean")
    outcome = outcome.add("batch_id", "long").add("part", "string")
    return Store(spark, f"{out_dir}/store", {"outcomes": (outcome, "part"), "hours": (dashboard.HOURS, "month")},
                 {"outcomes": "submission_id"})


def start_dashboard(base_reports: DataFrame, out_dir: str) -> None:
    """Give the stream a dashboard to keep, which starts with the reports stored so far."""
    open_store(base_reports.sparkSession, out_dir).change().replace("hours", dashboard.hour_states(base_reports)).publish()


def outcome_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every outcome that the stream has stored, replaced ones included."""
    return open_store(spark, out_dir).read("outcomes").drop("part")


def current(log: DataFrame) -> DataFrame:
    """Stored outcomes that no earlier copy of the submission has replaced."""
    replaced = log.filter(F.col("replaces").isNotNull()).select("submission_id", F.col("replaces").alias("received_at"))
    return log.join(replaced, ["submission_id", "received_at"], "left_anti")


def apply_batch(batch: DataFrame, batch_id: int, out_dir: str, base_reports: DataFrame | None = None) -> None:
    """Store the outcomes of a micro-batch, by report month, and bring the dashboard up to date, in one switch.

    The batch is reduced to the earliest copy of each submission id (partially
    aggregated, so many copies of one id become one row per task).  Copies
    that are new, or earlier than the stored one, are added to the log;
    ``replaces`` is the arrival time of the copy that they correct.  Only
    stored changes whose key filters may hold the batch's ids are opened to
    find out.  Reports, refusals and the verification queue are read from this
    one log, so they never disagree.

    With ``base_reports``, the reports stored before the stream began, the
    dashboard's hours that gained or lost a report are recounted.  A batch that
    is repeated after a failure is either stored whole already, and skipped, or
    not at all.  Submissions without an id are left out.
    """
    spark = batch.sparkSession
    store = open_store(spark, out_dir)
    done = store.note("batch")
    if done is not None and batch_id <= done:
        return
    earliest = ops.earliest_submissions(batch.filter(F.col("submission_id").isNotNull())).transform(cut_lineage)
    known = store.holding("outcomes", earliest).join(earliest.select("submission_id"), "submission_id", "left_semi").groupBy(
        "submission_id"
    ).agg(F.min("received_at").alias("replaces"), F.bool_or(F.col("error").isNull()).alias("was_accepted"))
    changes = ops.intake(earliest).join(known, "submission_id", "left").filter(
        F.col("was_accepted").isNull() | (F.col("received_at") < F.col("replaces"))
    )
    ok = F.col("error").isNull()
    changes = changes.withColumns({
        "newly_accepted": ok & ~F.coalesce("was_accepted", F.lit(False)), "body": F.when(~ok, F.col("body")),
        "batch_id": F.lit(batch_id).cast("long"), "part": F.when(ok, F.col("report_month")).otherwise(REFUSED),
    }).drop("was_accepted").transform(cut_lineage)
    change = store.change().append("outcomes", changes).note("batch", batch_id)
    if base_reports is not None:
        times = changes.select(F.explode(F.array("received_at", "replaces")).alias("t")).filter(F.col("t").isNotNull())
        hours = times.select(hour_of(F.col("t")).alias("hour")).distinct().transform(cut_lineage)
        months = [r.month for r in hours.select(month_key(F.col("hour")).alias("month")).distinct().collect()]
        rows = base_reports.select(*REPORTS.fieldNames()).unionByName(ops.to_reports(current(change.read("outcomes"))))
        rows = rows.filter(F.col("report_month").isin(months)).withColumn("hour", hour_of(F.col("created_at")))
        recounted = dashboard.hour_states(rows.join(hours, "hour", "left_semi").drop("hour"))
        rest = change.read("hours").filter(F.col("month").isin(months)).join(hours, "hour", "left_anti")
        change.replace("hours", rest.select(*dashboard.HOURS.fieldNames()).unionByName(recounted), months)
    change.publish()
    store.compact("outcomes", COMPACT_AFTER)


def start(
    submissions: DataFrame, out_dir: str, checkpoint: str, base_reports: DataFrame | None = None, available_now: bool = True
) -> StreamingQuery:
    """Run intake over a stream of submissions, and keep a dashboard when given the reports before it.

    No state is kept in the stream itself: each micro-batch is compared with
    the stored outcomes, so a submission seen again, however late, is
    recognised by its stored row.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, out_dir, base_reports)

    writer = submissions.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current outcome of every submission seen by the stream."""
    return current(outcome_log(spark, out_dir)).select(*ops.OUTCOME_COLUMNS)


def to_verify(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every report handed to verification so far, once: as it was when first accepted."""
    return outcome_log(spark, out_dir).filter("newly_accepted").select(
        F.col("report_id").alias("id"), "category", "image_url", "description", "created_at"
    )


def refused(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined submissions, with their error and body, that no earlier copy has replaced."""
    standing = current(outcome_log(spark, out_dir)).filter(F.col("error").isNotNull())
    return standing.select("submission_id", "received_at", "error", "body")


def stored_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reports stored by the stream, one row per report."""
    return ops.to_reports(current(outcome_log(spark, out_dir)))


def dashboard_at(spark: SparkSession, out_dir: str, base_reports: DataFrame, as_of: str) -> DataFrame:
    """The dashboard kept by the stream, as it is at ``as_of``."""
    reports = base_reports.select(*REPORTS.fieldNames()).unionByName(stored_reports(spark, out_dir))
    return dashboard.dashboard_at(open_store(spark, out_dir).read("hours"), reports, as_of)
