"""Verification from detector boxes and language-model replies.

Detector boxes become a per-report summary, the summary a vision verdict,
accepted reports get a severity from the model reply (or the keyword rules)
and a fused confidence.  Everything here is built-in expressions; the model
calls themselves live in :mod:`civicflow.operators.inference`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import severity as sev
from civicflow.functions.timefn import as_utc, ts_lit
from civicflow.operators.filters import live
from civicflow.schemas import VERDICTS

# Detector class ids and their names.
CLASS_NAMES = {
    0: "pothole", 1: "burst_pipe", 2: "flooding", 3: "illegal_dumping",
    4: "broken_manhole", 5: "cracked_sidewalk",
}
# Detected classes accepted for a claimed category other than itself (both ways).
RELATED = (("flooding", "burst_pipe"), ("pothole", "cracked_sidewalk"))
THRESHOLD = 0.6
# Weights of vision and text confidence in the fused confidence.
VISION_WEIGHT, TEXT_WEIGHT = 0.7, 0.3
NO_ISSUE = "No infrastructure issue detected with sufficient confidence (max: {})"


def class_name(class_id: Column) -> Column:
    """Name of a detector class id; NULL for unknown ids."""
    pairs = []
    for k, v in CLASS_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), class_id)


def label_detections(detections: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Kept boxes: known classes reaching ``threshold``, named, with their bbox."""
    named = detections.withColumn("class", class_name(F.col("class_id")))
    return named.filter(F.col("class").isNotNull() & (F.col("confidence") >= F.lit(threshold)))


def summarize_detections(detections: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per report present in ``detections``: best class, its confidence, count, object list.

    The best box has the highest confidence, the lowest ``det_idx`` among
    ties.  ``detected_objects`` is compact JSON of the kept boxes in
    ``det_idx`` order.  A report whose boxes are all dropped gives
    ``none``, 0.0, 0 and ``[]``.  One grouped aggregate over the boxes of
    one image (a detector returns a bounded number of boxes per image).
    """
    named = detections.withColumn("class", class_name(F.col("class_id")))
    kept = F.col("class").isNotNull() & (F.col("confidence") >= F.lit(threshold))
    box = F.struct(
        F.col("det_idx"),
        F.struct(
            F.col("class").alias("class"), F.col("confidence").alias("confidence"),
            F.array("x1", "y1", "x2", "y2").alias("bbox"),
        ).alias("obj"),
    )
    best_key = F.struct(F.col("confidence"), (-F.col("det_idx")).alias("neg_idx"))
    agg = named.groupBy("report_id").agg(
        F.max_by(F.when(kept, F.col("class")), F.when(kept, best_key)).alias("_best"),
        F.max(F.when(kept, F.col("confidence"))).alias("_conf"),
        F.count_if(kept).alias("_n"),
        F.collect_list(F.when(kept, box)).alias("_boxes"),
    )
    objects = F.transform(F.array_sort(F.col("_boxes")), lambda b: b["obj"])
    return agg.select(
        "report_id",
        F.coalesce(F.col("_best"), F.lit("none")).alias("primary_issue"),
        F.coalesce(F.col("_conf"), F.lit(0.0)).alias("confidence"),
        F.col("_n").cast("int").alias("detection_count"),
        F.to_json(objects).alias("detected_objects"),
    )


def matches_category(primary: Column, category: Column) -> Column:
    """The detected class equals the claimed category or is related to it."""
    cond = primary == category
    for a, b in RELATED:
        cond = cond | ((primary == a) & (category == b)) | ((primary == b) & (category == a))
    return cond


def vision_verdict(
    reports: DataFrame, summary: DataFrame, threshold: float = THRESHOLD, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Per report in ``reports``: valid, primary issue, confidence and rejection reason.

    Reports without a summary row count as ``none`` at 0.0.  ``carry`` names
    further report columns to add.
    """
    joined = reports.select(F.col("id").alias("report_id"), "category", *carry).join(summary, "report_id", "left")
    primary = F.coalesce(F.col("primary_issue"), F.lit("none"))
    conf = F.coalesce(F.col("confidence"), F.lit(0.0))
    enough = conf >= F.lit(threshold)
    valid = enough & F.coalesce(matches_category(primary, F.col("category")), F.lit(False))
    no_issue = F.format_string(NO_ISSUE.replace("{}", "%.2f"), conf)
    wrong = F.concat(F.lit("Detected "), primary, F.lit(" but expected "), F.coalesce(F.col("category"), F.lit("")))
    reason = F.when(valid, F.lit(None).cast("string")).when(~enough, no_issue).otherwise(wrong)
    return joined.select(
        "report_id", "category", valid.alias("valid"), primary.alias("primary_issue"), conf.alias("confidence"),
        F.coalesce(F.col("detection_count"), F.lit(0)).alias("detection_count"),
        F.coalesce(F.col("detected_objects"), F.lit("[]")).alias("detected_objects"), reason.alias("reason"), *carry,
    )


def rule_severity(reports: DataFrame) -> DataFrame:
    """Keyword-rule severity of every report."""
    s = sev.rule_score(F.col("description"), F.col("category"))
    return reports.select(F.col("id").alias("report_id"), s["score"].alias("score"), s["confidence"].alias("confidence"))


def severity_scoring(reports: DataFrame, replies: DataFrame) -> DataFrame:
    """Severity from each report's model reply when usable, else from the rules."""
    joined = reports.select(F.col("id").alias("report_id"), "description", "category").join(
        replies.select("report_id", "raw"), "report_id", "left"
    )
    s = F.col("severity")
    return sev.with_severity(joined).select(
        "report_id", *[s[c].alias(c) for c in ("score", "confidence", "reason", "key_factors", "source")]
    )


def fuse_confidence(vision: Column, text: Column) -> Column:
    """Fused confidence: 0.7 x vision + 0.3 x text, with no second threshold."""
    return F.lit(VISION_WEIGHT) * vision + F.lit(TEXT_WEIGHT) * text


VERDICT_COLUMNS = (
    "report_id", "verified", "severity", "ai_confidence", "vision_confidence", "llm_confidence",
    "primary_issue", "detection_count", "reason", "severity_reason",
)


def verdicts_from(judged: DataFrame) -> DataFrame:
    """Verdict rows, with ``detected_objects``, from vision results and severities.

    ``judged`` holds the columns of :func:`vision_verdict` and ``score``,
    ``llm_conf`` and ``severity_reason``, which are used for accepted reports
    only.  Rejected ones carry severity 0 and the vision confidence.
    """
    valid, vision = F.col("valid"), F.col("confidence")
    return judged.select(
        "report_id", valid.alias("verified"), F.when(valid, F.col("score")).otherwise(0).alias("severity"),
        F.when(valid, fuse_confidence(vision, F.col("llm_conf"))).otherwise(vision).alias("ai_confidence"),
        F.when(valid, vision).alias("vision_confidence"), F.when(valid, F.col("llm_conf")).alias("llm_confidence"),
        "primary_issue", "detection_count", "reason", F.when(valid, F.col("severity_reason")).alias("severity_reason"),
        "detected_objects",
    )


def verify_pending(reports: DataFrame, detections: DataFrame, replies: DataFrame) -> DataFrame:
    """One verdict per live pending report from its boxes and its model reply."""
    pending = live(reports).filter(F.col("status") == "pending")
    summary = summarize_detections(detections.join(
        pending.select(F.col("id").alias("report_id")), "report_id", "left_semi"))
    vision = vision_verdict(pending, summary, carry=("description",))
    scored = sev.with_severity(vision.join(replies.select("report_id", "raw"), "report_id", "left"))
    return verdicts_from(scored.withColumns({
        "score": F.col("severity.score"), "llm_conf": F.col("severity.confidence"),
        "severity_reason": F.col("severity.reason"),
    }))


def verdict_log(verdicts: DataFrame, verified_at: str | datetime, from_cache: bool = False) -> DataFrame:
    """Verdicts as rows of the stored verdict log; columns that they lack are NULL."""
    stamped = verdicts.withColumns({
        "verified_at": ts_lit(as_utc(verified_at)), "from_cache": F.lit(from_cache),
    })
    return stamped.select(*[
        (F.col(f.name) if f.name in stamped.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in VERDICTS
    ])


def verify_or_reuse(
    reports: DataFrame, verdicts: DataFrame, judge: Callable[[DataFrame], DataFrame], as_of: str | datetime,
    ttl_hours: int = 24,
) -> DataFrame:
    """A log row per live pending report: a recent verdict reused, else the answer of ``judge``.

    ``judge`` takes the reports without a verdict to reuse and returns their
    verdicts: :func:`verify_pending` over stored model results, or
    :func:`civicflow.operators.inference.verify`, which runs the models.
    """
    pending = live(reports).filter(F.col("status") == "pending")
    found = reuse_verdicts(pending, verdicts, as_of, ttl_hours).filter("reused")
    reused = found.select("report_id", F.lit(True).alias("verified"), "severity", "ai_confidence")
    rest = pending.join(found.select(F.col("report_id").alias("id")), "id", "left_anti")
    return verdict_log(reused, as_of, True).unionByName(verdict_log(judge(rest), as_of))


def reuse_verdicts(
    requests: DataFrame, verdicts: DataFrame, as_of: str | datetime, ttl_hours: int = 24
) -> DataFrame:
    """Reuse a recent accepted, freshly computed verdict per request.

    Prior verdicts are accepted, error-free, not themselves reused, and
    logged in ``(as_of - ttl, as_of]``.  The newest wins (ties: larger
    ai_confidence, then larger severity).  ``reused`` false means the
    report must be verified again.
    """
    end = as_utc(as_of)
    start = end - timedelta(hours=ttl_hours)
    prior = verdicts.filter(
        F.col("verified") & F.col("error").isNull() & ~F.col("from_cache")
        & (F.col("verified_at") > ts_lit(start)) & (F.col("verified_at") <= ts_lit(end))
    )
    best = prior.groupBy("report_id").agg(
        F.max_by(
            F.struct("verified_at", "severity", "ai_confidence"),
            F.struct("verified_at", "ai_confidence", "severity"),
        ).alias("_p")
    )
    joined = requests.select(F.col("id").alias("report_id")).join(best, "report_id", "left")
    return joined.select(
        "report_id", F.col("_p").isNotNull().alias("reused"), F.col("_p.verified_at").alias("verified_at"),
        F.col("_p.severity").alias("severity"), F.col("_p.ai_confidence").alias("ai_confidence"),
    )


def batch_summary(verdicts: DataFrame) -> DataFrame:
    """Total, successful and failed verdicts; a rejection is a success."""
    return verdicts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("error").isNull()).alias("successful"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
    )


def model_metrics(verdicts: DataFrame) -> DataFrame:
    """Inferences run, mean inference time (0.0 if none) and share of reused verdicts."""
    ran = ~F.col("from_cache") & F.col("error").isNull()
    return verdicts.agg(
        F.count_if(ran).alias("inference_count"),
        F.coalesce(F.avg(F.when(ran, F.col("inference_time_ms"))), F.lit(0.0)).alias("avg_inference_ms"),
        F.coalesce(F.try_divide(F.count_if(F.col("from_cache")), F.count(F.lit(1))), F.lit(0.0))
        .cast("double").alias("reuse_rate"),
    )


def verification_latency(verdicts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour of ``verified_at`` and reuse flag: verdicts, mean and approximate p50/p95 process time.

    Failed verdicts count in ``verdicts`` but their time is only used when
    logged.  Quantiles come from a mergeable sketch (rank error 1/accuracy).
    """
    return verdicts.groupBy(F.date_trunc("hour", F.col("verified_at")).alias("hour"), "from_cache").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.avg("process_time_ms").alias("mean_ms"),
        F.percentile_approx("process_time_ms", [0.5, 0.95], accuracy).alias("_q"),
    ).select("hour", "from_cache", "verdicts", "mean_ms", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"))
