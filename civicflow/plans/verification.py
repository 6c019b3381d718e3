"""Verification jobs over stored detector boxes, model replies and verdict logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.jsonfn import with_strict_object
from civicflow.functions.severity import parse_reply
from civicflow.operators import verification as ops
from civicflow.operators.filters import live
from civicflow.operators.replies import find_replies, keep_replies, open_replies, prompt_key
from civicflow.plans.dashboards import AS_OF
from civicflow.session import cut_lineage, scratch_path
from civicflow.sources import read_table

# Model version under which the logged replies are stored.
STORED_MODEL = "logged"


def box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report with detector boxes: best class, confidence, count and object list."""
    return ops.summarize_detections(read_table(spark, tables_dir, "detections"))


def image_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each live report's image shows the claimed kind of problem."""
    reports = live(read_table(spark, tables_dir, "reports"))
    summary = ops.summarize_detections(read_table(spark, tables_dir, "detections"))
    return ops.vision_verdict(reports, summary).select("report_id", "valid", "primary_issue", "confidence", "reason")


def keyword_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword-rule severity for every report."""
    return ops.rule_severity(read_table(spark, tables_dir, "reports"))


def reply_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity from each report's stored model reply, else from the keyword rules."""
    return ops.severity_scoring(read_table(spark, tables_dir, "reports"), read_table(spark, tables_dir, "llm_responses"))


def pending_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per live pending report from stored boxes and replies."""
    return ops.verify_pending(
        read_table(spark, tables_dir, "reports"), read_table(spark, tables_dir, "detections"),
        read_table(spark, tables_dir, "llm_responses"),
    ).select(*ops.VERDICT_COLUMNS)


def reusable_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each live pending report, a reusable recent verdict or a request to verify again."""
    requests = live(read_table(spark, tables_dir, "reports")).filter(F.col("status") == "pending")
    return ops.reuse_verdicts(requests, read_table(spark, tables_dir, "verdicts"), AS_OF, 24)


def verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, successful and failed verdicts in the log."""
    return ops.batch_summary(read_table(spark, tables_dir, "verdicts"))


def model_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inference count, mean inference time and reuse rate of the verdict log."""
    return ops.model_metrics(read_table(spark, tables_dir, "verdicts"))


def verification_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly verification process times from the verdict log, split by reuse."""
    return ops.verification_latency(read_table(spark, tables_dir, "verdicts"))


def waiting_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The severity prompts that waiting reports need, each once, with the stored reply that answers it.

    A prompt is a report's category, description and detected issue.  Usable
    replies are stored by prompt first, so that later runs find them too.
    """
    reports = read_table(spark, tables_dir, "reports")
    summary = ops.summarize_detections(read_table(spark, tables_dir, "detections"))
    asked = ["category", "description", "primary_issue"]

    def prompts(vision: DataFrame) -> DataFrame:
        text = vision.withColumn("description", F.coalesce("description", F.lit("")))
        return text.select("report_id", *asked, prompt_key(*map(F.col, asked)).alias("prompt"))

    replies = with_strict_object(read_table(spark, tables_dir, "llm_responses"), "raw", "_v")
    usable = replies.filter(parse_reply(F.col("_v")).isNotNull()).select("report_id", "raw")
    answered = prompts(ops.vision_verdict(reports, summary, carry=("description",))).join(usable, "report_id")
    store = open_replies(spark, scratch_path(spark, "replies"))
    keep_replies(store, answered.withColumnRenamed("report_id", "source"), STORED_MODEL, AS_OF)

    pending = live(reports).filter(F.col("status") == "pending")
    waiting = prompts(ops.vision_verdict(pending, summary, carry=("description",)).filter("valid"))
    waiting = waiting.groupBy("prompt", *asked).agg(F.count(F.lit(1)).alias("waiting")).transform(cut_lineage)
    found = with_strict_object(find_replies(store, waiting, STORED_MODEL, AS_OF), "raw", "_v")
    reply = parse_reply(F.col("_v"))
    found = found.select("prompt", F.col("source").alias("reply_from"), reply["score"].alias("score"), reply["confidence"].alias("confidence"))
    return waiting.join(found, "prompt", "left").drop("prompt")


_CLASS_CASE = """CASE class_id WHEN 0 THEN 'pothole' WHEN 1 THEN 'burst_pipe' WHEN 2 THEN 'flooding'
  WHEN 3 THEN 'illegal_dumping' WHEN 4 THEN 'broken_manhole' WHEN 5 THEN 'cracked_sidewalk' END"""

_SUMMARY_CTES = f"""
kept AS (
  SELECT * FROM (SELECT *, {_CLASS_CASE} AS cls FROM detections) d
  WHERE cls IS NOT NULL AND confidence >= 0.6
), best AS (
  SELECT * FROM (SELECT report_id, cls, confidence,
    row_number() OVER (PARTITION BY report_id ORDER BY confidence DESC, det_idx) AS rn FROM kept) b WHERE rn = 1
), objs AS (
  SELECT report_id, count(*) AS n,
    CAST(to_json(list({{'class': cls, 'confidence': confidence, 'bbox': [x1, y1, x2, y2]}} ORDER BY det_idx))
         AS VARCHAR) AS objs
  FROM kept GROUP BY 1
), summary AS (
  SELECT r.report_id, coalesce(b.cls, 'none') AS primary_issue, coalesce(b.confidence, 0.0) AS confidence,
    CAST(coalesce(o.n, 0) AS INTEGER) AS detection_count, coalesce(o.objs, '[]') AS detected_objects
  FROM (SELECT DISTINCT report_id FROM detections) r
  LEFT JOIN best b ON b.report_id = r.report_id LEFT JOIN objs o ON o.report_id = r.report_id
)
"""

_VISION_CTE = """
vision AS (
  SELECT r.id AS report_id, r.category, coalesce(s.primary_issue, 'none') AS primary_issue,
    coalesce(s.confidence, 0.0) AS confidence, coalesce(s.detection_count, 0) AS detection_count
  FROM {reports} r LEFT JOIN summary s ON s.report_id = r.id
), judged AS (
  SELECT *, confidence >= 0.6 AND (primary_issue = category
      OR (primary_issue = 'flooding' AND category = 'burst_pipe')
      OR (primary_issue = 'burst_pipe' AND category = 'flooding')
      OR (primary_issue = 'pothole' AND category = 'cracked_sidewalk')
      OR (primary_issue = 'cracked_sidewalk' AND category = 'pothole')) AS valid
  FROM vision
)
"""

_RULE_CTES = """
kw AS (
  SELECT id, category, lower(coalesce(description, '')) AS d FROM {reports}
), kw2 AS (
  SELECT id, category,
    contains(d, 'minor') OR contains(d, 'small') OR contains(d, 'cosmetic') OR contains(d, 'slight') AS minor,
    contains(d, 'emergency') OR contains(d, 'danger') OR contains(d, 'injury') OR contains(d, 'blocked')
      OR contains(d, 'flooding') OR contains(d, 'burst') AS urgent
  FROM kw
), rules AS (
  SELECT id AS report_id,
    CAST(CASE WHEN category IN ('burst_pipe', 'flooding') THEN greatest(s0, 4)
              WHEN category = 'illegal_dumping' THEN least(s0, 3) ELSE s0 END AS INTEGER) AS score,
    CAST(c AS DOUBLE) AS confidence
  FROM (SELECT id, category, CASE WHEN minor THEN 2 WHEN urgent THEN 4 ELSE 3 END AS s0,
               CASE WHEN minor OR urgent THEN 0.7 ELSE 0.6 END AS c FROM kw2) x
)
"""

_REPLY_CTES = """
rep AS (
  SELECT report_id, raw FROM llm_responses WHERE raw IS NOT NULL AND json_valid(raw)
), usable AS (
  SELECT report_id,
    CAST(json_extract(raw, '$.score') AS INTEGER) AS score,
    CAST(json_extract(raw, '$.confidence') AS DOUBLE) AS confidence,
    json_extract_string(raw, '$.reason') AS reason,
    CAST(json_extract(raw, '$.key_factors') AS VARCHAR) AS key_factors
  FROM rep
  WHERE json_type(raw) = 'OBJECT'
    AND json_type(raw, '$.score') IN ('BIGINT', 'UBIGINT')
    AND CAST(json_extract(raw, '$.score') AS HUGEINT) BETWEEN 1 AND 5
    AND json_type(raw, '$.confidence') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND CAST(json_extract(raw, '$.confidence') AS DOUBLE) BETWEEN 0 AND 1
    AND json_type(raw, '$.reason') = 'VARCHAR'
    AND json_type(raw, '$.key_factors') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(raw, '$.key_factors[*]'),
                                              lambda x: json_type(x) = 'VARCHAR')), true)
), scored AS (
  SELECT r.report_id,
    CASE WHEN u.report_id IS NOT NULL THEN u.score ELSE r.score END AS score,
    CASE WHEN u.report_id IS NOT NULL THEN u.confidence ELSE r.confidence END AS confidence,
    CASE WHEN u.report_id IS NOT NULL THEN u.reason ELSE 'Rule-based fallback scoring' END AS reason,
    CASE WHEN u.report_id IS NOT NULL THEN u.key_factors ELSE '["keyword_matching"]' END AS key_factors,
    CASE WHEN u.report_id IS NOT NULL THEN 'model' ELSE 'rules' END AS source
  FROM rules r LEFT JOIN usable u ON u.report_id = r.report_id
)
"""

# DuckDB statements of the verification jobs, used to test them.
BOX_SUMMARY_SQL = "WITH " + _SUMMARY_CTES + "SELECT * FROM summary"

IMAGE_VERDICTS_SQL = "WITH " + _SUMMARY_CTES + "," + _VISION_CTE.format(
    reports="(SELECT * FROM reports WHERE deleted_at IS NULL)"
) + """
SELECT report_id, valid, primary_issue, confidence,
  CASE WHEN valid THEN NULL
       WHEN confidence < 0.6 THEN 'No infrastructure issue detected with sufficient confidence (max: '
            || printf('%.2f', confidence) || ')'
       ELSE 'Detected ' || primary_issue || ' but expected ' || category END AS reason
FROM judged
"""

KEYWORD_SEVERITY_SQL = "WITH " + _RULE_CTES.format(reports="reports") + "SELECT * FROM rules"

REPLY_SEVERITY_SQL = "WITH " + _RULE_CTES.format(reports="reports") + "," + _REPLY_CTES + "SELECT * FROM scored"

PENDING_VERDICTS_SQL = (
    "WITH pend AS (SELECT * FROM reports WHERE deleted_at IS NULL AND status = 'pending'),"
    + _SUMMARY_CTES + "," + _VISION_CTE.format(reports="pend") + ","
    + _RULE_CTES.format(reports="pend") + "," + _REPLY_CTES
    + """
SELECT j.report_id, j.valid AS verified,
  CASE WHEN j.valid THEN s.score ELSE 0 END AS severity,
  CASE WHEN j.valid THEN 0.7 * j.confidence + 0.3 * s.confidence ELSE j.confidence END AS ai_confidence,
  CASE WHEN j.valid THEN j.confidence END AS vision_confidence,
  CASE WHEN j.valid THEN s.confidence END AS llm_confidence,
  j.primary_issue, j.detection_count,
  CASE WHEN j.valid THEN NULL
       WHEN j.confidence < 0.6 THEN 'No infrastructure issue detected with sufficient confidence (max: '
            || printf('%.2f', j.confidence) || ')'
       ELSE 'Detected ' || j.primary_issue || ' but expected ' || j.category END AS reason,
  CASE WHEN j.valid THEN s.reason END AS severity_reason
FROM judged j LEFT JOIN scored s ON s.report_id = j.report_id
"""
)

REUSABLE_VERDICTS_SQL = """
WITH prior AS (
  SELECT * FROM (
    SELECT report_id, verified_at, severity, ai_confidence,
      row_number() OVER (PARTITION BY report_id
        ORDER BY verified_at DESC, ai_confidence DESC NULLS LAST, severity DESC NULLS LAST) AS rn
    FROM verdicts
    WHERE verified AND error IS NULL AND NOT from_cache
      AND verified_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR
      AND verified_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
  ) x WHERE rn = 1
)
SELECT r.id AS report_id, p.report_id IS NOT NULL AS reused, p.verified_at, p.severity, p.ai_confidence
FROM reports r LEFT JOIN prior p ON p.report_id = r.id
WHERE r.deleted_at IS NULL AND r.status = 'pending'
"""

WAITING_PROMPTS_SQL = (
    "WITH " + _SUMMARY_CTES + "," + _VISION_CTE.format(reports="reports") + ", rules AS (SELECT NULL AS report_id, NULL AS score, NULL AS confidence),"
    + _REPLY_CTES + """,
p AS (
  SELECT j.*, coalesce(r.description, '') AS description, r.deleted_at IS NULL AND r.status = 'pending' AND j.valid AS waits
  FROM judged j JOIN reports r ON r.id = j.report_id
), known AS (
  SELECT DISTINCT ON (category, description, primary_issue) category, description, primary_issue, u.*
  FROM p JOIN usable u ON u.report_id = p.report_id ORDER BY category, description, primary_issue, u.report_id
)
SELECT p.category, p.description, p.primary_issue, count(*) AS waiting, any_value(k.report_id) AS reply_from,
  any_value(k.score) AS score, any_value(k.confidence) AS confidence
FROM p LEFT JOIN known k ON k.category = p.category AND k.description = p.description AND k.primary_issue = p.primary_issue
WHERE waits GROUP BY 1, 2, 3
""")

VERDICT_COUNTS_SQL = """
SELECT count(*) AS total, count(CASE WHEN error IS NULL THEN 1 END) AS successful,
       count(CASE WHEN error IS NOT NULL THEN 1 END) AS failed
FROM verdicts
"""

MODEL_COUNTERS_SQL = """
SELECT count(CASE WHEN NOT from_cache AND error IS NULL THEN 1 END) AS inference_count,
  coalesce(avg(CASE WHEN NOT from_cache AND error IS NULL THEN inference_time_ms END), 0.0) AS avg_inference_ms,
  coalesce(count(CASE WHEN from_cache THEN 1 END) / nullif(count(*), 0), 0.0) AS reuse_rate
FROM verdicts
"""
