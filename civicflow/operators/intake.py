"""Intake of raw JSON submissions: parse, validate, and turn into pending reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.jsonfn import with_strict_object
from civicflow.functions.timefn import month_key
from civicflow.schemas import CATEGORIES, REPORTS

INVALID_BODY = "Invalid request body"
DEFAULT_USER = "default-user-id"
MIN_DESCRIPTION_BYTES = 5
MAX_DESCRIPTION_BYTES = 500

_TEXT_FIELDS = ("category", "address", "image_url", "description")
_NUMBER_FIELDS = ("latitude", "longitude")
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$['{key}']", "variant")


def _typed_ok(field: Column, allowed: Column) -> Column:
    """A field that is absent, JSON null, or of an allowed type."""
    schema = F.schema_of_variant(field)
    return field.isNull() | (schema == "VOID") | allowed


def parse_submissions(raw: DataFrame) -> DataFrame:
    """Decode each submission body; ``body_ok`` is false for malformed bodies.

    A body must be one JSON object whose known keys (matched exactly) hold
    strings, numbers and an object for ``metadata``.  Missing or null text
    fields become ``''`` and missing coordinates 0.  The body is parsed once
    into a column and each field is read from that value.
    """
    names = [*_TEXT_FIELDS, *_NUMBER_FIELDS, "metadata"]
    parsed = with_strict_object(raw, "body", "_v")
    fields = parsed.select("*", *[_field(F.col("_v"), n).alias(f"_f_{n}") for n in names])
    typed = F.col("_v").isNotNull()
    values = {}
    for name in _TEXT_FIELDS:
        f = F.col(f"_f_{name}")
        typed = typed & _typed_ok(f, F.schema_of_variant(f) == "STRING")
        values[name] = F.coalesce(F.try_variant_get(f, "$", "string"), F.lit(""))
    for name in _NUMBER_FIELDS:
        f = F.col(f"_f_{name}")
        schema = F.schema_of_variant(f)
        typed = typed & _typed_ok(f, schema.isin(*_NUMBER_TYPES) | schema.startswith("DECIMAL"))
        values[name] = F.coalesce(F.try_variant_get(f, "$", "double"), F.lit(0.0))
    meta = F.col("_f_metadata")
    is_obj = F.coalesce(F.schema_of_variant(meta).startswith("OBJECT"), F.lit(False))
    typed = typed & _typed_ok(meta, is_obj)
    values["metadata"] = F.when(is_obj, F.to_json(meta))
    ok = F.coalesce(typed, F.lit(False))
    has_coords = (
        F.try_variant_get(F.col("_f_latitude"), "$", "double").isNotNull()
        & F.try_variant_get(F.col("_f_longitude"), "$", "double").isNotNull()
    )
    out = fields.select(
        *raw.columns, ok.alias("body_ok"), *[F.when(ok, c).alias(n) for n, c in values.items()],
        has_coords.alias("has_coords"),
    )
    return out


def validation_error(df: DataFrame, require_coords: bool = False) -> Column:
    """The first failing rule's message, or NULL when the submission is valid.

    Rules in order: category present, category known (exactly), latitude and
    longitude in range, image URL present, description at least 5 bytes,
    user id not empty, description at most 500 bytes.  Missing coordinates
    count as (0, 0) and pass, unless ``require_coords`` refuses them.
    """
    cat, desc = F.col("category"), F.col("description")
    first = F.when(~F.col("body_ok"), F.lit(INVALID_BODY))
    if require_coords:
        first = first.when(~F.col("has_coords"), F.lit("coordinates are required"))
    return (
        first
        .when(cat == "", F.lit("category is required"))
        .when(~cat.isin(*CATEGORIES), F.concat(F.lit("invalid category: "), cat))
        .when(~F.col("latitude").between(-90.0, 90.0), F.lit("latitude must be between -90 and 90"))
        .when(~F.col("longitude").between(-180.0, 180.0), F.lit("longitude must be between -180 and 180"))
        .when(F.col("image_url") == "", F.lit("image URL is required"))
        .when(F.octet_length(desc) < MIN_DESCRIPTION_BYTES, F.lit("description must be at least 5 characters"))
        .when(F.coalesce(F.col("user_id") == "", F.lit(False)), F.lit("user_id is required"))
        .when(F.octet_length(desc) > MAX_DESCRIPTION_BYTES, F.lit("description must not exceed 500 characters"))
    )


def report_id(key: Column) -> Column:
    """A UUID-shaped id derived from the submission id, so replays keep their id."""
    h = F.sha2(key, 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def earliest_submissions(raw: DataFrame) -> DataFrame:
    """One row per submission id: the copy with the earliest ``received_at``.

    A ``min_by`` aggregate, reduced inside each task before the shuffle.
    """
    cols = [c for c in raw.columns if c != "submission_id"]
    first = raw.groupBy("submission_id").agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_s"))
    return first.select("submission_id", *[F.col(f"_s.{c}").alias(c) for c in cols])


OUTCOME_COLUMNS = (
    "submission_id", "received_at", "error", "report_id", "user_id", "category", "lat", "lng",
    "description", "status", "created_at", "report_month",
)


def intake(raw: DataFrame, require_coords: bool = False) -> DataFrame:
    """One outcome per submission id, with the report fields of accepted ones.

    Carries ``address``, ``image_url`` and ``metadata`` as well, for storing.
    Refused rows keep only their id, arrival time and error.
    """
    parsed = parse_submissions(earliest_submissions(raw))
    checked = parsed.withColumn("error", validation_error(parsed, require_coords))
    ok = F.col("error").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return checked.select(
        "submission_id", "received_at", "error",
        keep(report_id(F.col("submission_id"))).alias("report_id"),
        keep(F.coalesce(F.col("user_id"), F.lit(DEFAULT_USER))).alias("user_id"),
        keep(F.col("category")).alias("category"),
        keep(F.round("latitude", 6)).alias("lat"),
        keep(F.round("longitude", 6)).alias("lng"),
        keep(F.col("description")).alias("description"),
        keep(F.lit("pending")).alias("status"),
        keep(F.col("received_at")).alias("created_at"),
        keep(month_key(F.col("received_at"))).alias("report_month"),
        keep(F.col("address")).alias("address"),
        keep(F.col("image_url")).alias("image_url"),
        keep(F.col("metadata")).alias("metadata"),
        "body",
    )


def to_reports(outcomes: DataFrame) -> DataFrame:
    """Report rows (the stored report layout) for accepted outcomes."""
    acc = outcomes.filter(F.col("error").isNull())
    none = {f.name: F.lit(None).cast(f.dataType) for f in REPORTS.fields}
    cols = {
        **none,
        "id": F.col("report_id"), "user_id": F.col("user_id"), "category": F.col("category"),
        "lat": F.col("lat"), "lng": F.col("lng"), "address": F.col("address"),
        "image_url": F.col("image_url"), "description": F.col("description"), "status": F.col("status"),
        "metadata": F.col("metadata"), "created_at": F.col("created_at"), "updated_at": F.col("created_at"),
        "report_month": F.col("report_month"),
    }
    return acc.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in REPORTS.fields])


def receipts(outcomes: DataFrame) -> DataFrame:
    """The reply to each accepted submission: message, report id, status and time."""
    return outcomes.filter(F.col("error").isNull()).select(
        F.lit("Report submitted successfully").alias("message"), "report_id", "status", "created_at"
    )
