"""The report table, its archive, hourly dashboard and verdicts as one store that changes in whole versions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.geo import curve_place
from civicflow.functions.timefn import hour_of, month_key
from civicflow.operators import dashboard, intake, lifecycle
from civicflow.operators.maintenance import cutoff_month, rotation_plan
from civicflow.schemas import REPORTS, SUBMISSIONS, STATUS_EVENTS, VERDICTS
from civicflow.session import cut_lineage
from civicflow.sources.versions import Store


def _dated(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("month", T.StringType())])


#: Live reports, archived ones, dashboard hours, and the staff events and verdicts that were applied.
TABLES = {
    "reports": (REPORTS, "report_month"),
    "archive": (REPORTS, "report_month"),
    "hours": (dashboard.HOURS, "month"),
    "events": (_dated(STATUS_EVENTS), "month"),
    "verdicts": (_dated(VERDICTS).add("content", "long"), "month"),
}


def open_store(spark: SparkSession, path: str, **options) -> Store:
    """The report store at ``path``, which may be empty.

    Within a month, reports lie in order of place, so a radius search skips
    most row groups by their coordinates; an id is found by Bloom filters.
    """
    by_place = [curve_place(F.col("lat"), F.col("lng"))]
    return Store(
        spark, path, TABLES, order={"reports": by_place, "archive": by_place},
        lookup={"reports": ["id"], "archive": ["id"]}, **options,
    )


def create_store(reports: DataFrame, path: str, **options) -> Store:
    """A store whose first version holds ``reports`` and their hourly dashboard."""
    store = open_store(reports.sparkSession, path, **options)
    store.change().replace("reports", reports).replace("hours", dashboard.hour_states(reports)).publish()
    return store


@dataclass
class Outcome:
    """What became of a batch of changes: an outcome per submission, refused events, and the version published."""

    submissions: DataFrame
    refused_events: DataFrame
    version: int


def apply_changes(
    store: Store, submissions: DataFrame | None = None, verdicts: DataFrame | None = None, events: DataFrame | None = None,
    stamp_times: bool = True,
) -> Outcome:
    """Merge new submissions, verdicts and staff events into the store and publish them as one version.

    Accepted submissions become reports, unless the live table or the archive
    has them.  Verdicts and events change live reports in order of time (see
    :func:`civicflow.operators.lifecycle.merge_changes`); with ``stamp_times``
    events also record response and resolution times.  Only months with a changed report get new
    files.  The dashboard takes back the old values of changed reports and adds
    the new ones.  What was applied is kept, so a repeated batch changes
    nothing, and a stopped one leaves the store as it was.  Later runs can reuse
    the stored verdicts.
    """
    spark = store.spark
    change = store.change()
    live = store.read("reports", change.base)
    outcomes = intake.intake(spark.createDataFrame([], SUBMISSIONS) if submissions is None else submissions).transform(cut_lineage)
    events, refused = lifecycle.split_events(live, spark.createDataFrame([], STATUS_EVENTS) if events is None else events)
    events = events.withColumn("month", month_key(F.col("event_time")))
    events = events.join(store.read("events", change.base).select("month", "event_id"), ["month", "event_id"], "left_anti")
    events = events.transform(cut_lineage)
    judged, _ = lifecycle.split_verdicts(live, spark.createDataFrame([], VERDICTS) if verdicts is None else verdicts)
    judged = judged.withColumns({"month": month_key(F.col("verified_at")), "content": F.xxhash64(*VERDICTS.fieldNames())})
    judged = judged.dropDuplicates().join(
        store.read("verdicts", change.base).select("month", "report_id", "content"), ["month", "report_id", "content"], "left_anti"
    ).transform(cut_lineage)
    known = live.select("id").unionByName(store.read("archive", change.base).select("id"))
    new = intake.to_reports(outcomes).join(known, "id", "left_anti").transform(cut_lineage)

    touched = events.select(F.col("report_id").alias("id")).unionByName(judged.select(F.col("report_id").alias("id"))).distinct()
    changed = live.select("id", "report_month").join(touched, "id", "left_semi").unionByName(
        new.select("id", "report_month")
    ).transform(cut_lineage)
    months = [r["report_month"] for r in changed.select("report_month").distinct().collect()]
    if not months:
        return Outcome(outcomes, refused, change.base)
    before = live.filter(F.col("report_month").isin(months))
    merged = lifecycle.merge_changes(before, judged, events)
    if stamp_times:
        times = lifecycle.apply_resolution(lifecycle.apply_response_time(before, events), events)
        merged = lifecycle.merge_changes(times, judged, events)
    change.replace("reports", merged.unionByName(new), months)

    after = change.read("reports").filter(F.col("report_month").isin(months))
    ids = changed.select("id")
    grown = new.select(hour_of(F.col("created_at")).alias("hour")).distinct()
    recounted = dashboard.reporters_by_hour(
        after.withColumn("hour", hour_of(F.col("created_at"))).join(grown, "hour", "left_semi")
    )
    hours = store.read("hours", change.base).filter(F.col("month").isin(months))
    change.replace("hours", dashboard.merge_changes(
        hours, before.join(ids, "id", "left_semi"), after.join(ids, "id", "left_semi"), recounted
    ), months)
    change.append("events", events).append("verdicts", judged)
    return Outcome(outcomes, refused, change.publish())


def dashboard_at(store: Store, as_of: str | datetime) -> DataFrame:
    """The hourly dashboard of the current version, read at ``as_of``."""
    version = store.version()
    return dashboard.dashboard_at(store.read("hours", version), store.read("reports", version), as_of)


def rotate(store: Store, as_of: str | datetime, keep_months: int = 24) -> DataFrame:
    """Move whole months before the cutoff from the live table to the archive, in one switch.

    The archive takes over the months' files, so nothing is copied and no
    report is ever in both tables or in neither.  A report stored late in an
    archived month stays live until the next rotation.  Returns the plan of
    months moved and kept.
    """
    change = store.change()
    plan = rotation_plan(store.read("reports", change.base), as_of, keep_months).transform(cut_lineage)
    old = [r["report_month"] for r in plan.filter(F.col("destination") == "archive").select("report_month").collect()]
    if old:
        change.move("reports", "archive", old).publish()
    return plan
