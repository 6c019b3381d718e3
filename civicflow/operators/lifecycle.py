"""Lifecycle changes applied to report snapshots.

Parquet files cannot be updated in place, so each operation takes a
snapshot and a batch of changes and returns the next snapshot.  Changes
that cannot apply are returned apart with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.timefn import minutes_between
from civicflow.operators.filters import live
from civicflow.operators.ranking import with_neighbour
from civicflow.schemas import STATUSES


def dedupe_events(events: DataFrame) -> DataFrame:
    """Status events with re-delivered copies (same ``event_id``) removed."""
    return events.dropDuplicates(["event_id"])


def split_events(reports: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(applicable, refused)`` staff status events.

    An event applies when its status is exactly one of the five statuses
    and its report id equals, exactly, the id of a live report.  Refused
    events carry ``reason``: ``invalid status`` or ``report not found``.
    """
    ev = dedupe_events(events)
    valid = F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))
    live_ids = live(reports).select(F.col("id").alias("report_id"))
    ok = ev.filter(valid)
    applicable = ok.join(live_ids, "report_id", "left_semi")
    refused = ev.filter(~valid).withColumn("reason", F.lit("invalid status")).unionByName(
        ok.join(live_ids, "report_id", "left_anti").withColumn("reason", F.lit("report not found"))
    )
    return applicable, refused


def _event_order() -> Column:
    return F.struct(F.col("event_time"), F.col("event_id"))


def apply_status(reports: DataFrame, applicable: DataFrame, stamp_resolution: bool = False) -> DataFrame:
    """Next snapshot: each report's last applicable event sets status and ``updated_at``.

    With ``stamp_resolution`` the time of resolution is recorded as well (see :func:`apply_resolution`).

    "Last" is the greatest ``(event_time, event_id)``, even when older than
    the stored ``updated_at``.  The per-report maximum is a ``max_by``
    aggregate with partial aggregation, so a report with many events is
    reduced inside each task before the shuffle.
    """
    if stamp_resolution:
        reports = apply_resolution(reports, applicable)
    last = applicable.groupBy("report_id").agg(
        F.max_by(F.struct("status", "event_time"), _event_order()).alias("_last")
    )
    joined = reports.join(last.withColumnRenamed("report_id", "id"), "id", "left")
    return joined.withColumn("status", F.coalesce(F.col("_last.status"), F.col("status"))).withColumn(
        "updated_at", F.coalesce(F.col("_last.event_time"), F.col("updated_at"))
    ).drop("_last").select(*reports.columns)


def replay_steps(reports: DataFrame, applicable: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each applicable event as a step ``(from_status -> status)`` in event order.

    The first event of a report starts from the stored status and has
    ``first`` set.  Events are ordered by ``(event_time, event_id)``.
    ``carry`` names further report columns to add.
    """
    base = reports.select(
        F.col("id").alias("report_id"), F.col("status").alias("_stored"), "created_at", *carry
    )
    ev = applicable.select("report_id", "event_id", "event_time", "status")
    ev = with_neighbour(ev, "report_id", ["event_time", "event_id"], "status", "_before")
    return ev.join(base, "report_id").withColumn("first", F.col("_before").isNull()).withColumn(
        "from_status", F.coalesce("_before", "_stored")
    ).drop("_before", "_stored")


def _minutes_open() -> Column:
    return F.round(minutes_between(F.col("created_at"), F.col("event_time")), 0).cast("int")


def apply_response_time(
    reports: DataFrame, applicable: DataFrame, start_statuses: tuple[str, ...] = ("pending",)
) -> DataFrame:
    """Next snapshot with ``response_time_minutes`` from direct steps into ``in_progress``.

    A step from one of ``start_statuses`` straight to ``in_progress`` stores
    the minutes since creation, rounded half away from zero; a later such
    step overwrites it.  Reports without one keep their stored value.
    """
    steps = replay_steps(reports, applicable).filter(
        F.col("from_status").isin(*start_statuses) & (F.col("status") == "in_progress")
    )
    last = steps.groupBy("report_id").agg(F.max_by(_minutes_open(), _event_order()).alias("_minutes"))
    joined = reports.join(last.withColumnRenamed("report_id", "id"), "id", "left")
    return joined.withColumn(
        "response_time_minutes",
        F.when(F.col("_minutes").isNotNull(), F.col("_minutes")).otherwise(F.col("response_time_minutes")),
    ).drop("_minutes").select(*reports.columns)


def apply_resolution(reports: DataFrame, applicable: DataFrame) -> DataFrame:
    """Next snapshot with ``resolved_at`` and ``resolved_time_minutes`` from steps into ``resolved``.

    A report that is resolved already is stamped only if it has no stamp
    yet.  A reopened report keeps its stamp until it is resolved again.
    """
    unstamped = F.col("first") & F.col("resolved_at").isNull()
    entered = ~F.col("from_status").eqNullSafe("resolved") | unstamped
    last = replay_steps(reports, applicable, ("resolved_at",)).filter((F.col("status") == "resolved") & entered).groupBy(
        F.col("report_id").alias("id")
    ).agg(F.max_by(F.struct(F.col("event_time").alias("at"), _minutes_open().alias("minutes")), _event_order()).alias("_stamp"))
    stamped = F.col("_stamp").isNotNull()
    return reports.join(last, "id", "left").withColumn(
        "resolved_at", F.when(stamped, F.col("_stamp.at")).otherwise(F.col("resolved_at"))
    ).withColumn(
        "resolved_time_minutes", F.when(stamped, F.col("_stamp.minutes")).otherwise(F.col("resolved_time_minutes"))
    ).select(*reports.columns)


def transition_counts(reports: DataFrame, applicable: DataFrame) -> DataFrame:
    """Number of applied steps per ``(from_status, to_status)`` pair."""
    steps = replay_steps(reports, applicable)
    return steps.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def admin_activity(events: DataFrame) -> DataFrame:
    """Per staff member and UTC day: distinct events, distinct reports and resolutions."""
    ev = dedupe_events(events).filter(F.col("admin_id").isNotNull())
    return ev.groupBy("admin_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("report_id").alias("reports"),
        F.count_if(F.col("status") == "resolved").alias("resolved"),
    )


def round_confidence(c: Column) -> Column:
    """A confidence rounded half up to two decimals, as DECIMAL(3,2)."""
    return F.round(c, 2).cast("decimal(3,2)")


def _verdict_order() -> Column:
    # At equal times an accepted verdict comes after a rejection, then
    # larger ai_confidence later.
    return F.struct(F.col("verified_at"), F.col("verified"), F.col("ai_confidence"))


def split_verdicts(reports: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(applicable, unmatched)`` verdicts: failures dropped, the rest split on live reports."""
    ok = verdicts.filter(F.col("error").isNull())
    live_ids = live(reports).select(F.col("id").alias("report_id"))
    return ok.join(live_ids, "report_id", "left_semi"), ok.join(live_ids, "report_id", "left_anti")


def apply_verdicts(reports: DataFrame, applicable: DataFrame) -> DataFrame:
    """Next snapshot after verdicts, applied per report in verdict order.

    The last verdict sets ``status`` (``verified`` or ``rejected``) and
    ``updated_at``; the last accepted verdict, if any, sets severity and
    ``ai_confidence``.  Both are ``max_by`` aggregates with partial
    aggregation.
    """
    order = _verdict_order()
    per_report = applicable.groupBy("report_id").agg(
        F.max_by(F.struct("verified", "verified_at"), order).alias("_last"),
        F.max_by(
            F.when(F.col("verified"), F.struct("severity", "ai_confidence")),
            F.when(F.col("verified"), order),
        ).alias("_acc"),
    )
    joined = reports.join(per_report.withColumnRenamed("report_id", "id"), "id", "left")
    has_acc = F.col("_acc").isNotNull()
    return (
        joined.withColumn(
            "status",
            F.when(F.col("_last").isNull(), F.col("status"))
            .when(F.col("_last.verified"), F.lit("verified"))
            .otherwise(F.lit("rejected")),
        )
        .withColumn("updated_at", F.coalesce(F.col("_last.verified_at"), F.col("updated_at")))
        .withColumn("severity", F.when(has_acc, F.col("_acc.severity")).otherwise(F.col("severity")))
        .withColumn(
            "ai_confidence",
            F.when(has_acc, round_confidence(F.col("_acc.ai_confidence"))).otherwise(F.col("ai_confidence")),
        )
        .drop("_last", "_acc")
        .select(*reports.columns)
    )


def merge_changes(reports: DataFrame, judged: DataFrame, events: DataFrame) -> DataFrame:
    """Next snapshot after verdicts and staff events together, in order of time.

    Both must apply (see :func:`split_verdicts` and :func:`split_events`).  The
    last change sets ``status`` and ``updated_at``, the last accepted verdict
    severity and ``ai_confidence``.  At equal times verdicts come first, in
    verdict order with the larger severity later, then events by id.
    """
    accepted = F.coalesce(F.col("verified"), F.lit(False))
    changes = judged.select(
        F.col("report_id").alias("id"), F.when(accepted, "verified").otherwise("rejected").alias("_status"),
        F.when(accepted, F.struct("severity", "ai_confidence")).alias("_scores"),
        F.struct(
            F.col("verified_at").alias("at"), F.lit(0).alias("kind"), accepted.alias("accepted"), "ai_confidence", "severity",
            F.lit(None).cast("long").alias("event_id"),
        ).alias("_order"),
    ).unionByName(events.select(
        F.col("report_id").alias("id"), F.col("status").alias("_status"),
        F.struct(
            F.col("event_time").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("boolean").alias("accepted"),
            F.lit(None).cast("double").alias("ai_confidence"), F.lit(None).cast("int").alias("severity"), "event_id",
        ).alias("_order"),
    ), allowMissingColumns=True)
    last = changes.groupBy("id").agg(
        F.max_by(F.struct(F.col("_status").alias("status"), F.col("_order.at").alias("at")), "_order").alias("_last"),
        F.max_by("_scores", F.when(F.col("_scores").isNotNull(), F.col("_order"))).alias("_scores"),
    )
    scored = F.col("_scores").isNotNull()
    return reports.join(last, "id", "left").withColumns({
        "status": F.coalesce(F.col("_last.status"), F.col("status")),
        "updated_at": F.coalesce(F.col("_last.at"), F.col("updated_at")),
        "severity": F.when(scored, F.col("_scores.severity")).otherwise(F.col("severity")),
        "ai_confidence": F.when(scored, round_confidence(F.col("_scores.ai_confidence"))).otherwise(F.col("ai_confidence")),
    }).select(*reports.columns)


def apply_verification(reports: DataFrame, accepted: DataFrame) -> DataFrame:
    """Next snapshot after accepted verdicts only: status ``verified``, severity, confidence.

    The same as :func:`apply_verdicts` restricted to accepted verdicts on
    live reports: whatever the previous status, the last accepted verdict
    sets all four fields.
    """
    live_ids = live(reports).select(F.col("id").alias("report_id"))
    acc = accepted.filter(F.col("verified") & F.col("error").isNull()).join(live_ids, "report_id", "left_semi")
    return apply_verdicts(reports, acc)


def response_share(reports: DataFrame, applicable: DataFrame, as_of: str, target_hours: int = 24) -> DataFrame:
    """Share of live reports that work began on within ``target_hours``, per category and week of creation.

    Counts reports created at least ``target_hours`` before ``as_of``.  Work
    began in time when the stored response time says so or an applicable
    event set ``in_progress`` by then.
    """
    target = F.expr(f"INTERVAL {int(target_hours)} HOURS")
    started = applicable.filter(F.col("status") == "in_progress").groupBy(F.col("report_id").alias("id")).agg(
        F.min("event_time").alias("_started")
    )
    due = live(reports).filter(F.col("created_at") <= F.lit(as_of).cast("timestamp") - target)
    in_time = F.coalesce(F.col("response_time_minutes") <= target_hours * 60, F.lit(False)) | F.coalesce(
        F.col("_started") <= F.col("created_at") + target, F.lit(False)
    )
    return due.join(started, "id", "left").groupBy(
        "category", F.to_date(F.date_trunc("week", "created_at")).alias("week")
    ).agg(F.count(F.lit(1)).alias("reports"), F.count_if(in_time).alias("in_time")).withColumn(
        "share", F.col("in_time") / F.col("reports")
    )


def audit_rows(reports: DataFrame, verdicts: DataFrame, model_version: str) -> DataFrame:
    """One verification-history row per distinct accepted verdict on a live report.

    The row id is a name-based UUID of the verdict's content, so the same
    verdict always yields the same id and re-running a batch can be made a
    no-op by skipping ids already stored.
    """
    acc = verdicts.filter(F.col("verified") & F.col("error").isNull()).dropDuplicates()
    acc = acc.join(live(reports).select(F.col("id").alias("report_id")), "report_id", "left_semi")
    # Times as microseconds: JSON text would cut them to milliseconds and merge ids.
    content = F.to_json(F.struct(*[
        (F.unix_micros(c) if kind == "timestamp" else F.col(c)).alias(c) for c, kind in verdicts.dtypes
    ]))
    h = F.sha2(content, 256)
    uid = F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
    return acc.select(
        uid.alias("id"), "report_id",
        round_confidence(F.col("ai_confidence")).alias("ai_confidence"),
        F.col("severity").alias("severity_score"),
        round_confidence(F.col("vision_confidence")).alias("vision_confidence"),
        round_confidence(F.col("llm_confidence")).alias("llm_confidence"),
        "detected_objects", F.lit(model_version).alias("model_version"), "process_time_ms",
        F.col("verified_at").alias("created_at"),
    )


def latest_per_report(verifications: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` newest verification rows per report; ties go to the smallest id.

    For ``n = 1`` this is a ``min_by`` aggregate (partial aggregation, no
    window over a hot report); otherwise a window whose ``row_number <= n``
    filter plans as a window group limit before and after the shuffle.
    """
    cols = ["report_id", "id", "created_at", "ai_confidence", "severity_score", "model_version"]
    if n == 1:
        key = F.struct((-F.unix_micros("created_at")).alias("t"), F.col("id"))
        best = verifications.groupBy("report_id").agg(F.min_by(F.struct(*cols[1:]), key).alias("_b"))
        return best.select("report_id", *[F.col(f"_b.{c}").alias(c) for c in cols[1:]])
    w = Window.partitionBy("report_id").orderBy(F.col("created_at").desc(), F.col("id").asc())
    return verifications.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= n).select(*cols)


def backlog(reports: DataFrame, verdicts: DataFrame, verifications: DataFrame) -> DataFrame:
    """Live pending reports that no successful verdict and no audit row has reached.

    Verdict and audit report ids are made distinct before the anti joins,
    so a report with very many verdicts is one row per task.
    """
    done = verdicts.filter(F.col("error").isNull()).select(F.col("report_id").alias("id")).distinct()
    audited = verifications.select(F.col("report_id").alias("id")).distinct()
    pending = live(reports).filter(F.col("status") == "pending").select("id", "category", "created_at")
    return pending.join(done, "id", "left_anti").join(audited, "id", "left_anti")


def reporter_accuracy(reports: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per reporter, how often each report's latest successful verdict accepted it.

    At equal latest times a report counts as accepted if any tied verdict
    accepted it.  Verdicts reduce to one row per report (partial
    aggregation), join to reports on id, then aggregate per user.
    """
    latest = verdicts.filter(F.col("error").isNull()).groupBy("report_id").agg(
        F.max_by(F.col("verified"), F.struct("verified_at", "verified")).alias("accepted")
    )
    owners = reports.select(F.col("id").alias("report_id"), "user_id")
    per_user = latest.join(owners, "report_id", "inner").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("judged"), F.count_if(F.col("accepted")).alias("accepted")
    )
    return per_user.select(
        "user_id", "judged", "accepted", (F.col("judged") - F.col("accepted")).alias("rejected"),
        (F.col("accepted") / F.col("judged")).alias("accuracy"),
    )


def status_history(reports: DataFrame, applicable: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Periods ``(report_id, status, valid_from, valid_to)`` of every live report; the current one is open.

    A report starts as ``pending`` when created; staff events and
    successful verdicts change it.  At one time verdicts come before staff
    events and rejections before acceptances.  Changes dated before the
    creation take effect at the creation.
    """
    judged, _ = split_verdicts(reports, verdicts)
    changes = applicable.select(
        "report_id", "status", F.col("event_time").alias("at"), F.lit(1).alias("kind"), F.col("event_id").alias("tie")
    ).unionByName(judged.select(
        "report_id", F.when(F.col("verified"), "verified").otherwise("rejected").alias("status"),
        F.col("verified_at").alias("at"), F.lit(0).alias("kind"),
        F.coalesce(F.col("verified"), F.lit(False)).cast("long").alias("tie"),
    ))
    born = live(reports).select(F.col("id").alias("report_id"), "created_at")
    start = born.select(
        "report_id", F.lit("pending").alias("status"), F.lit(None).cast("timestamp").alias("at"),
        F.lit(-1).alias("kind"), F.lit(0).cast("long").alias("tie"), F.col("created_at").alias("valid_from"),
    )
    # A time of NULL is the smallest, so the start gives way to any change at the same moment.
    moments = changes.join(born, "report_id").withColumn("valid_from", F.greatest("at", "created_at")).drop(
        "created_at"
    ).unionByName(start).groupBy("report_id", "valid_from").agg(
        F.max_by("status", F.struct("at", "kind", "tie")).alias("status")
    )
    periods = with_neighbour(moments, "report_id", ["valid_from"], "status", "_before").filter(
        ~F.col("_before").eqNullSafe(F.col("status"))
    ).drop("_before")
    return with_neighbour(periods, "report_id", ["valid_from"], "valid_from", "valid_to", later=True).select(
        "report_id", "status", "valid_from", "valid_to"
    )


def model_accuracy(reports: DataFrame, applicable: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per category, how often fresh verdicts agree with what staff decided afterwards.

    The staff decision is a report's last event other than ``pending``;
    ``rejected`` says that there was no real issue.
    """
    decision = applicable.filter(F.col("status") != "pending").groupBy("report_id").agg(
        F.max_by(F.struct("event_time", (F.col("status") != "rejected").alias("real")), _event_order()).alias("_d")
    )
    fresh = verdicts.filter(F.col("error").isNull() & ~F.col("from_cache")).dropDuplicates()
    judged = fresh.join(decision, "report_id").filter(F.col("_d.event_time") >= F.col("verified_at")).join(
        live(reports).select(F.col("id").alias("report_id"), "category"), "report_id"
    )
    accepts, real = F.coalesce(F.col("verified"), F.lit(False)), F.col("_d.real")
    return judged.groupBy("category").agg(
        F.count(F.lit(1)).alias("judged"),
        F.count_if(accepts & real).alias("right_accepts"), F.count_if(accepts & ~real).alias("wrong_accepts"),
        F.count_if(~accepts & ~real).alias("right_rejects"), F.count_if(~accepts & real).alias("wrong_rejects"),
    ).withColumn("accuracy", (F.col("right_accepts") + F.col("right_rejects")) / F.col("judged"))
