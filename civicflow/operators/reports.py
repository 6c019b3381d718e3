"""Lookups, pages, queues and joins over reports and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import geo
from civicflow.operators.filters import live, within_radius
from civicflow.operators.ranking import global_rank

DETAIL_COLUMNS = (
    "id", "user_id", "category", "coords", "address", "image_url", "image_thumb_url",
    "description", "status", "severity", "ai_confidence", "metadata", "created_at",
    "updated_at", "resolved_at",
)


def detail_shape(reports: DataFrame) -> DataFrame:
    """The report detail shape, with the location as ``POINT(lng lat)`` text."""
    return reports.withColumn("coords", geo.point_wkt(F.col("lat"), F.col("lng"))).select(*DETAIL_COLUMNS)


def by_id(reports: DataFrame, ids: DataFrame, id_col: str = "report_id") -> DataFrame:
    """Live reports whose id equals, exactly, one of ``ids``; unknown ids give no row.

    A left-semi join, so repeated ids in ``ids`` never repeat a report.  The
    ids are made distinct first (partial aggregation), so an id repeated
    very many times is one row per task before the join.
    """
    keys = ids.select(F.col(id_col).alias("id")).distinct()
    return live(reports).join(keys, "id", "left_semi")


def user_history(reports: DataFrame, users: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """A page of each user's live reports, newest first; ``rank`` counts within the page.

    The ``row_number <= offset + limit`` filter plans as a window group
    limit that also runs before the shuffle, so a user with very many
    reports sends only a page's worth of rows per task.
    """
    mine = live(reports).join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").asc())
    numbered = mine.withColumn("_n", F.row_number().over(w)).filter(
        (F.col("_n") > offset) & (F.col("_n") <= offset + limit)
    )
    return numbered.select(
        "user_id", (F.col("_n") - offset).cast("int").alias("rank"), "id", "category", "description",
        "status", "severity", F.col("image_thumb_url").alias("image_url"), "created_at", "updated_at",
    )


def work_queue(reports: DataFrame, statuses: tuple[str, ...] = ("pending", "verified")) -> DataFrame:
    """Live reports waiting for action: most severe first (NULLs last), then oldest."""
    waiting = live(reports).filter(F.col("status").isin(*statuses)).select(
        "id", "status", "severity", "created_at"
    )
    order = [F.col("severity").desc_nulls_last(), F.col("created_at").asc(), F.col("id").asc()]
    ranked = global_rank(waiting, order, "rank")
    return ranked.select("rank", "id", "status", "severity", "created_at")


def open_high_severity(reports: DataFrame) -> DataFrame:
    """Live reports of severity 4 or 5 that are not resolved; rejected ones qualify."""
    return live(reports).filter((F.col("severity") >= 4) & (F.col("status") != "resolved")).select(
        "id", "severity", "status", "lat", "lng", "created_at"
    )


def leaderboard(users: DataFrame, k: int = 100) -> DataFrame:
    """Live users by impact points (descending, NULLs first), then id."""
    order = [F.col("impact_points").desc_nulls_first(), F.col("id").asc()]
    top = live(users).select("id", "name", "impact_points").orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "id", "name", "impact_points")


def find_users(
    users: DataFrame, phone: str | None = None, email: str | None = None,
    verified: bool | None = None, near: tuple[float, float, float] | None = None,
) -> DataFrame:
    """Live users by exact phone or email, verification flag, or home location.

    ``near`` is ``(lat, lng, radius_m)``; users without a home point never
    match it.  With ``near`` the result carries ``distance_meters``.
    """
    out = live(users)
    if phone is not None:
        out = out.filter(F.col("phone") == F.lit(phone))
    if email is not None:
        out = out.filter(F.col("email") == F.lit(email))
    if verified is not None:
        out = out.filter(F.col("verified") == F.lit(verified))
    if near is None:
        return out.select("id", "name", "phone")
    lat, lng, radius = near
    out = within_radius(out.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()), lat, lng, radius)
    return out.select("id", "name", "phone", "distance_meters")


def with_reporter(reports: DataFrame, users: DataFrame) -> DataFrame:
    """Each live report with its reporter's name, phone and impact points.

    Soft-deleted users still match; reports without a matching user keep
    NULLs.  The join is planned by adaptive execution: users are broadcast
    only when their measured size is under the broadcast threshold, and a
    hot reporter's partition is split by the skew-join rule otherwise.
    """
    people = users.select(F.col("id").alias("user_id"), "name", "phone", "impact_points")
    return live(reports).select("id", "user_id").join(people, "user_id", "left").select(
        "id", "user_id", "name", "phone", "impact_points"
    )
