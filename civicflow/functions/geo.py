"""Great-circle distance, bounding boxes and point text.

Coordinates are WGS84 degrees held in two double columns.  Distances are
haversine distances on a sphere of radius 6371008.7714 m, the mean earth
radius used by the store's spherical distance function.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.7714


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def distance_m(lat1, lng1, lat2, lng2) -> Column:
    """Haversine distance in metres between two points.

    The usual clamp of the haversine term to 1 is written with ``when``,
    because ``least`` skips NULLs and would turn a NULL coordinate into
    half the earth's circumference.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lng2)) - F.radians(_col(lng1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


@dataclass(frozen=True)
class BoundingBox:
    """Latitude band and longitude range that contain a search circle.

    ``lng_ranges`` is empty when every longitude is needed (the circle
    contains a pole), otherwise one or two ranges (two when the circle
    crosses the antimeridian).
    """

    lat_lo: float
    lat_hi: float
    lng_ranges: tuple[tuple[float, float], ...]


def bounding_box(lat: float, lng: float, radius_m: float) -> BoundingBox:
    """Box around a circle of ``radius_m`` metres, with a small safety margin.

    With angular radius d = radius / R the latitude band is lat +- d and the
    longitude half-width is asin(sin d / cos lat).  The exact distance test
    follows the box, so the margin only keeps boundary points.
    """
    eps = 1e-9
    d = min(max(radius_m, 0.0) / EARTH_RADIUS_M, math.pi)
    d_deg = math.degrees(d)
    lat_lo, lat_hi = lat - d_deg - eps, lat + d_deg + eps
    if lat_hi >= 90.0 or lat_lo <= -90.0 or d >= math.pi / 2:
        return BoundingBox(max(lat_lo, -90.0), min(lat_hi, 90.0), ())
    ratio = math.sin(d) / math.cos(math.radians(lat))
    if ratio >= 1.0:
        return BoundingBox(lat_lo, lat_hi, ())
    half = math.degrees(math.asin(ratio)) + eps
    lo, hi = lng - half, lng + half
    if lo < -180.0:
        return BoundingBox(lat_lo, lat_hi, ((lo + 360.0, 180.0), (-180.0, hi)))
    if hi > 180.0:
        return BoundingBox(lat_lo, lat_hi, ((lo, 180.0), (-180.0, hi - 360.0)))
    return BoundingBox(lat_lo, lat_hi, ((lo, hi),))


def in_box(box: BoundingBox, lat: str = "lat", lng: str = "lng") -> Column:
    """Predicate for a bounding box; plain comparisons, so Parquet can use it."""
    cond = F.col(lat).between(box.lat_lo, box.lat_hi)
    if box.lng_ranges:
        lng_cond = None
        for lo, hi in box.lng_ranges:
            part = F.col(lng).between(lo, hi)
            lng_cond = part if lng_cond is None else (lng_cond | part)
        cond = cond & lng_cond
    return cond


def _spread(cell: Column) -> Column:
    """The low 16 bits of ``cell``, each moved to twice its place."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        cell = cell.bitwiseOR(F.shiftleft(cell, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return cell


def curve_place(lat: Column, lng: Column) -> Column:
    """Place of a point on a Z-shaped curve through a grid of 65,536 x 65,536 cells.

    Points next to each other on the curve are mostly near each other on the
    ground, so files sorted by it hold small areas.
    """
    def cell(share: Column) -> Column:
        return F.least(F.greatest(F.floor(share * 65536), F.lit(0)), F.lit(65535)).cast("long")

    return _spread(cell((lng + 180.0) / 360.0)).bitwiseOR(F.shiftleft(_spread(cell((lat + 90.0) / 180.0)), 1))


def _trim_number(c: Column) -> Column:
    text = F.regexp_replace(F.format_string("%.6f", c), r"\.?0+$", "")
    return F.when(text == "-0", F.lit("0")).otherwise(text)


def point_wkt(lat, lng) -> Column:
    """``POINT(<lng> <lat>)``, longitude first, six decimals without trailing zeros."""
    lat_c, lng_c = _col(lat), _col(lng)
    text = F.concat(F.lit("POINT("), _trim_number(lng_c), F.lit(" "), _trim_number(lat_c), F.lit(")"))
    return F.when(lat_c.isNull() | lng_c.isNull(), F.lit(None).cast("string")).otherwise(text)


def format_coords(lat, lng) -> Column:
    """``"lat,lng"`` at six decimals, the submission's coordinate text."""
    return F.format_string("%.6f,%.6f", _col(lat), _col(lng))


def parse_coords(text) -> Column:
    """Struct of ``lat`` and ``lng`` from ``"lat,lng"`` text; NULL fields when malformed."""
    parts = F.split(_col(text), ",")
    return F.struct(
        F.trim(F.get(parts, 0)).try_cast("double").alias("lat"),
        F.trim(F.get(parts, 1)).try_cast("double").alias("lng"),
    )
