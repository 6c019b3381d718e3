"""Declared schemas of the stored tables and of parsed submissions.

Reading with a declared schema means a file whose columns have other types
fails instead of being converted silently.
"""

from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)
CONFIDENCE = T.DecimalType(3, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REPORTS = _struct(
    ("id", _S), ("user_id", _S), ("category", _S), ("lat", _D), ("lng", _D),
    ("address", _S), ("image_url", _S), ("image_thumb_url", _S),
    ("description", _S), ("status", _S), ("severity", _I),
    ("ai_confidence", CONFIDENCE), ("response_time_minutes", _I),
    ("resolved_time_minutes", _I), ("metadata", _S), ("created_at", _TS),
    ("updated_at", _TS), ("resolved_at", _TS), ("deleted_at", _TS),
    ("report_month", _S),
)

USERS = _struct(
    ("id", _S), ("phone", _S), ("email", _S), ("name", _S), ("lat", _D),
    ("lng", _D), ("address", _S), ("impact_points", _I),
    ("verification_count", _I), ("accuracy_score", CONFIDENCE),
    ("verified", _B), ("last_active", _TS), ("created_at", _TS),
    ("updated_at", _TS), ("deleted_at", _TS),
)

SUBMISSIONS = _struct(
    ("submission_id", _S), ("user_id", _S), ("received_at", _TS), ("body", _S),
)

STATUS_EVENTS = _struct(
    ("event_id", _L), ("report_id", _S), ("status", _S), ("admin_id", _S),
    ("notes", _S), ("event_time", _TS),
)

DETECTIONS = _struct(
    ("report_id", _S), ("det_idx", _I), ("x1", _D), ("y1", _D), ("x2", _D),
    ("y2", _D), ("confidence", _D), ("class_id", _I),
)

LLM_RESPONSES = _struct(("report_id", _S), ("raw", _S))

VERDICTS = _struct(
    ("report_id", _S), ("verified", _B), ("severity", _I),
    ("ai_confidence", _D), ("vision_confidence", _D), ("llm_confidence", _D),
    ("detected_objects", _S), ("reason", _S), ("severity_reason", _S),
    ("process_time_ms", _I), ("from_cache", _B), ("inference_time_ms", _D),
    ("error", _S), ("verified_at", _TS),
)

VERIFICATIONS = _struct(
    ("id", _S), ("report_id", _S), ("ai_confidence", CONFIDENCE),
    ("severity_score", _I), ("vision_confidence", CONFIDENCE),
    ("llm_confidence", CONFIDENCE), ("detected_objects", _S),
    ("model_version", _S), ("process_time_ms", _I), ("created_at", _TS),
)

REQUEST_LOG = _struct(
    ("request_id", _S), ("ts", _TS), ("status", _I), ("latency_ms", _D),
    ("ip", _S), ("method", _S), ("path", _S), ("error", _S),
)

METRIC_SAMPLES = _struct(
    ("metric", _S), ("labels", _S), ("ts", _TS), ("value", _D),
)

STATEMENT_LOG = _struct(
    ("db", _S), ("query_text", _S), ("duration_ms", _D), ("row_count", _L),
    ("logged_at", _TS),
)

PROBES = _struct(
    ("probe_id", _S), ("lat", _D), ("lng", _D), ("radius_m", _I), ("k", _I),
    ("status", _S),
)

# A submission body as the intake decodes it.  Coordinates are doubles and
# metadata stays raw JSON text.
SUBMISSION_BODY = _struct(
    ("category", _S), ("latitude", _D), ("longitude", _D), ("address", _S),
    ("image_url", _S), ("description", _S), ("metadata", _S),
)

TABLES: dict[str, T.StructType] = {
    "reports": REPORTS,
    "users": USERS,
    "submissions": SUBMISSIONS,
    "status_events": STATUS_EVENTS,
    "detections": DETECTIONS,
    "llm_responses": LLM_RESPONSES,
    "verdicts": VERDICTS,
    "verifications": VERIFICATIONS,
    "request_log": REQUEST_LOG,
    "metric_samples": METRIC_SAMPLES,
    "statement_log": STATEMENT_LOG,
    "probes": PROBES,
}

# Value domains of the service.
CATEGORIES = ("pothole", "burst_pipe", "illegal_dumping", "flooding")
STATUSES = ("pending", "verified", "rejected", "in_progress", "resolved")
