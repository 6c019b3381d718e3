"""Row filters and parameter handling shared by the report queries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import geo
from civicflow.functions.timefn import as_utc, ts_lit
from civicflow.schemas import STATUSES


def live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.filter(F.col("deleted_at").isNull())


def check_status(status: str | None) -> str | None:
    """An optional status filter; a value outside the five statuses is an error."""
    if status is not None and status not in STATUSES:
        raise ValueError(f"invalid status: {status}")
    return status


def with_status(df: DataFrame, status: str | None = None) -> DataFrame:
    """Equality filter on ``status`` when one is given."""
    status = check_status(status)
    if status is None:
        return df
    return df.filter(F.col("status") == F.lit(status))


def trailing(
    df: DataFrame, days: int, as_of: str | datetime, ts_col: str = "created_at",
    month_col: str | None = "report_month",
) -> DataFrame:
    """Rows with ``ts_col > as_of - days``: strict, and with no upper bound.

    The matching ``report_month`` lower bound is added as well, so a table
    partitioned by month lists only the months that can hold such rows.
    """
    start = as_utc(as_of) - timedelta(days=days)
    cond = F.col(ts_col) > ts_lit(start)
    if month_col is not None and month_col in df.columns:
        cond = cond & (F.col(month_col) >= F.lit(start.strftime("%Y_%m")))
    return df.filter(cond)


def reset_param(value: Column, lo: int, hi: int, default: int) -> Column:
    """``value`` when it lies in ``[lo, hi]``, else ``default`` (NULL included).

    Out-of-range parameters are reset, not clamped: 20000 becomes the
    default, not the upper bound.
    """
    return F.when(value.between(lo, hi), value).otherwise(F.lit(default)).cast("int")


def reset_value(value: int | None, lo: int, hi: int, default: int) -> int:
    """Driver-side form of :func:`reset_param` for scalar parameters."""
    return value if value is not None and lo <= value <= hi else default


def normalize_probes(probes: DataFrame) -> DataFrame:
    """Search requests with radius reset to 1000 m and limit to 50 when out of range."""
    return probes.withColumn(
        "radius_m", reset_param(F.col("radius_m"), 1, 10000, 1000)
    ).withColumn("k", reset_param(F.col("k"), 1, 100, 50))


def within_radius(
    df: DataFrame, lat: float, lng: float, radius_m: float,
    lat_col: str = "lat", lng_col: str = "lng", out: str = "distance_meters",
) -> DataFrame:
    """Rows within ``radius_m`` metres of a point, with their distance.

    A bounding box made of plain comparisons comes first so that Parquet
    skips row groups; the exact spherical distance decides.
    """
    box = geo.bounding_box(lat, lng, radius_m)
    dist = geo.distance_m(F.col(lat_col), F.col(lng_col), F.lit(lat), F.lit(lng))
    return (
        df.filter(geo.in_box(box, lat_col, lng_col))
        .withColumn(out, dist)
        .filter(F.col(out) <= F.lit(float(radius_m)))
    )
