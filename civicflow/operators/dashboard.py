"""The hourly dashboard as sums per creation hour that can be added, taken back and read at any time.

An open report's age grows by itself, and hours leave the thirty-day window.  So
what is stored for an hour doesn't depend on when it is read: the time that closed
reports took, and for the open ones their number and how far into the hour they
were created.  Their ages follow from these at the moment of reading.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.timefn import as_utc, hour_of, month_key, ts_lit

#: Sums that a changed report's old values are taken from and its new ones added to.
SUMS = (
    "reports", "resolved", "closed_micros", "open_reports", "open_offset_micros", "severity_sum", "severity_reports",
    "high_severity",
)

HOURS = T.StructType().add("hour", "timestamp")
for _name in (*SUMS, "reporters"):
    HOURS.add(_name, "long")
HOURS.add("month", "string")


def hour_sums(reports: DataFrame, sign: int = 1) -> DataFrame:
    """:data:`SUMS` of report rows by creation hour, negative with ``sign`` -1."""
    hour = hour_of(F.col("created_at"))
    is_open = F.col("resolved_at").isNull()
    micros = F.unix_micros("created_at")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(sign * value.cast("long")), F.lit(0))

    return reports.groupBy(hour.alias("hour")).agg(
        total(F.lit(1)).alias("reports"),
        total(F.col("status").eqNullSafe("resolved")).alias("resolved"),
        total(F.unix_micros("resolved_at") - micros).alias("closed_micros"),
        total(is_open).alias("open_reports"),
        total(F.when(is_open, micros - F.unix_micros(hour))).alias("open_offset_micros"),
        total(F.col("severity")).alias("severity_sum"),
        total(F.col("severity").isNotNull()).alias("severity_reports"),
        total(F.col("severity") >= 4).alias("high_severity"),
    )


def reporters_by_hour(reports: DataFrame) -> DataFrame:
    """Distinct reporters of each creation hour."""
    return reports.groupBy(hour_of(F.col("created_at")).alias("hour")).agg(F.count_distinct("user_id").alias("reporters"))


def hour_states(reports: DataFrame) -> DataFrame:
    """The stored form of every creation hour that has reports."""
    joined = hour_sums(reports).join(reporters_by_hour(reports), "hour")
    return joined.withColumn("month", month_key(F.col("hour"))).select(*HOURS.fieldNames())


def merge_changes(hours: DataFrame, before: DataFrame, after: DataFrame, recounted: DataFrame) -> DataFrame:
    """``hours`` with the old rows of changed reports taken back and their new rows added.

    ``recounted`` has the distinct reporters (see :func:`reporters_by_hour`) of
    the hours that gained or lost a report; in the others they stay.  Hours
    without reports vanish.
    """
    changes = hour_sums(before, -1).unionByName(hour_sums(after)).withColumn("reporters", F.lit(0).cast("long"))
    merged = hours.drop("month").unionByName(changes).groupBy("hour").agg(
        *[F.sum(name).alias(name) for name in (*SUMS, "reporters")]
    ).filter(F.col("reports") > 0)
    new = recounted.withColumnRenamed("reporters", "_new")
    return merged.join(new, "hour", "left").withColumn("reporters", F.coalesce("_new", "reporters")).withColumn(
        "month", month_key(F.col("hour"))
    ).select(*HOURS.fieldNames())


def dashboard_at(hours: DataFrame, reports: DataFrame, as_of: str | datetime, days: int = 30) -> DataFrame:
    """The dashboard as it is at ``as_of``, equal to one built from all reports at that time.

    The window's edge cuts through one hour.  Of that hour only the reports
    created after the edge count, and they are read from ``reports``.
    """
    edge = as_utc(as_of) - timedelta(days=days)
    cut = edge.replace(minute=0, second=0, microsecond=0)
    created, month = F.col("created_at"), cut.strftime("%Y_%m")
    rest = reports.filter(
        (F.col("report_month") == month) & (created > ts_lit(edge)) & (created < ts_lit(cut + timedelta(hours=1)))
    )
    whole = hours.filter((F.col("month") >= month) & (F.col("hour") > ts_lit(cut)))
    age = F.col("open_reports") * (F.unix_micros(ts_lit(as_of)) - F.unix_micros("hour")) - F.col("open_offset_micros")
    return whole.unionByName(hour_states(rest)).select(
        "hour", F.col("reports").alias("total_reports"), F.col("resolved").alias("resolved_reports"),
        ((F.col("closed_micros") + age) / F.col("reports") / F.lit(60_000_000.0)).alias("avg_resolution_time"),
        F.try_divide(F.col("severity_sum").cast("double"), "severity_reports").alias("avg_severity"),
        F.col("reporters").alias("unique_reporters"), F.col("high_severity").alias("high_severity_count"),
    )
