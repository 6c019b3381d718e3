"""Submission intake: outcomes, quarantine, stored pending reports and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import intake as ops
from civicflow.session import scratch_path
from civicflow.sources import read_table
from civicflow.sources.sinks import append_reports


def run_intake(raw: DataFrame, out_dir: str) -> DataFrame:
    """Run intake over raw submissions and store its results under ``out_dir``.

    ``outcomes/`` holds one row per submission id, ``quarantine/`` the
    refused submissions with their error and body, ``reports/`` the
    accepted pending reports by month (appended without duplicates) and
    ``receipts/`` the reply to each accepted submission.  Returns the
    outcomes as stored.
    """
    spark = raw.sparkSession
    ops.intake(raw).write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    outcomes.filter(F.col("error").isNotNull()).select("submission_id", "received_at", "error", "body").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    append_reports(ops.to_reports(outcomes), f"{out_dir}/reports")
    ops.receipts(outcomes).write.mode("overwrite").parquet(f"{out_dir}/receipts")
    return outcomes.select(*ops.OUTCOME_COLUMNS)


def submission_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake of every stored submission into a new folder; one outcome per submission."""
    return run_intake(read_table(spark, tables_dir, "submissions"), scratch_path(spark, "submission_intake"))


# DuckDB statement of the intake job, used to test it.
SUBMISSION_OUTCOMES_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY received_at) AS rn FROM submissions
  ) x WHERE rn = 1
), p AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$."category"'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(body, '$."address"'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(body, '$."image_url"'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(body, '$."description"'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(body, '$."latitude"'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
    AND coalesce(json_type(body, '$."longitude"'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
    AND coalesce(json_type(body, '$."metadata"'), 'NULL') IN ('OBJECT', 'NULL') ELSE false END AS ok
  FROM f
), v AS (
  SELECT submission_id, received_at, user_id, ok,
    CASE WHEN ok THEN coalesce(json_extract_string(body, '$."category"'), '') END AS category,
    CASE WHEN ok THEN coalesce(json_extract_string(body, '$."image_url"'), '') END AS image_url,
    CASE WHEN ok THEN coalesce(json_extract_string(body, '$."description"'), '') END AS description,
    CASE WHEN ok THEN coalesce(CAST(json_extract(body, '$."latitude"') AS DOUBLE), 0) END AS latitude,
    CASE WHEN ok THEN coalesce(CAST(json_extract(body, '$."longitude"') AS DOUBLE), 0) END AS longitude
  FROM p
), e AS (
  SELECT *, CASE
    WHEN NOT ok THEN 'Invalid request body'
    WHEN category = '' THEN 'category is required'
    WHEN category NOT IN ('pothole', 'burst_pipe', 'illegal_dumping', 'flooding') THEN 'invalid category: ' || category
    WHEN latitude < -90 OR latitude > 90 THEN 'latitude must be between -90 and 90'
    WHEN longitude < -180 OR longitude > 180 THEN 'longitude must be between -180 and 180'
    WHEN image_url = '' THEN 'image URL is required'
    WHEN octet_length(encode(description)) < 5 THEN 'description must be at least 5 characters'
    WHEN user_id = '' THEN 'user_id is required'
    WHEN octet_length(encode(description)) > 500 THEN 'description must not exceed 500 characters'
  END AS error FROM v
)
SELECT submission_id, received_at, error,
  CASE WHEN error IS NULL THEN
    substr(sha256(submission_id), 1, 8) || '-' || substr(sha256(submission_id), 9, 4) || '-'
    || substr(sha256(submission_id), 13, 4) || '-' || substr(sha256(submission_id), 17, 4) || '-'
    || substr(sha256(submission_id), 21, 12) END AS report_id,
  CASE WHEN error IS NULL THEN coalesce(user_id, 'default-user-id') END AS user_id,
  CASE WHEN error IS NULL THEN category END AS category,
  CASE WHEN error IS NULL THEN round(latitude, 6) END AS lat,
  CASE WHEN error IS NULL THEN round(longitude, 6) END AS lng,
  CASE WHEN error IS NULL THEN description END AS description,
  CASE WHEN error IS NULL THEN 'pending' END AS status,
  CASE WHEN error IS NULL THEN received_at END AS created_at,
  CASE WHEN error IS NULL THEN strftime(received_at, '%Y_%m') END AS report_month
FROM e
"""
