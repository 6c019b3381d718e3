"""Near-duplicate report pairs and the incidents they chain into."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import geo
from civicflow.operators.filters import live
from civicflow.operators.ranking import global_rank
from civicflow.session import cut_lineage

PAIR_RADIUS_M = 50.0
PAIR_HOURS = 24


def _in_cubes(df: DataFrame, cube: float) -> DataFrame:
    """Add earth-centred coordinates in metres, on the sphere of the distance function, and the cube they lie in."""
    lat, lng = F.radians("lat"), F.radians("lng")
    r = F.lit(geo.EARTH_RADIUS_M)
    df = df.withColumn("_x", r * F.cos(lat) * F.cos(lng)).withColumn(
        "_y", r * F.cos(lat) * F.sin(lng)
    ).withColumn("_z", r * F.sin(lat))
    for axis in ("_x", "_y", "_z"):
        df = df.withColumn(f"{axis}c", F.floor(F.col(axis) / F.lit(cube)).cast("long"))
    return df


def _nearer(value: str, cell: str, size: float) -> Column:
    """A value's own cell and the neighbour it lies closer to."""
    offset = F.col(value) - F.col(cell) * F.lit(size)
    return F.array(F.col(cell), F.when(offset < F.lit(size / 2), F.col(cell) - 1).otherwise(F.col(cell) + 1))


def _near_cubes(df: DataFrame, cube: float) -> DataFrame:
    """One row for each of the eight cubes that can hold points within half a cube."""
    for axis in "xyz":
        df = df.withColumn(f"_k{axis}", F.explode(_nearer(f"_{axis}", f"_{axis}c", cube)))
    return df


def duplicate_pairs(
    reports: DataFrame, radius_m: float = PAIR_RADIUS_M, hours: int = PAIR_HOURS
) -> DataFrame:
    """Pairs of live reports of one category within ``radius_m`` and ``hours``.

    A chord is never longer than its arc, so two reports within the radius
    differ by at most the radius along each earth-centred axis.  Space is cut
    into cubes of twice the radius and time into buckets of twice the
    window.  Each report keeps its own cube and bucket as the key it is
    found by, and looks in its own and the nearer neighbour along each axis
    and in time (2 x 2 x 2 x 2 = 16 keys).  Every candidate pair therefore
    meets exactly once with ``id_a < id_b``; the exact distance and time
    gap then decide.  Poles and the antimeridian need no special case.
    """
    cube = 2.0 * radius_m
    span_us = 2 * hours * 3600 * 1_000_000
    base = live(reports).select("id", "category", "lat", "lng", F.unix_micros("created_at").alias("_t"))
    keyed = _in_cubes(base, cube).withColumn("_tc", F.floor(F.col("_t") / F.lit(span_us)).cast("long"))
    probes = _near_cubes(keyed, cube).withColumn("_kt", F.explode(_nearer("_t", "_tc", float(span_us)))).select(
        F.col("id").alias("id_a"), "category", F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"),
        F.col("_t").alias("t_a"), "_kx", "_ky", "_kz", "_kt",
    )
    targets = keyed.select(
        F.col("id").alias("id_b"), "category", F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b"),
        F.col("_t").alias("t_b"), F.col("_xc").alias("_kx"), F.col("_yc").alias("_ky"),
        F.col("_zc").alias("_kz"), F.col("_tc").alias("_kt"),
    )
    cand = probes.join(targets, ["category", "_kx", "_ky", "_kz", "_kt"], "inner").filter(
        F.col("id_a") < F.col("id_b")
    )
    gap_us = F.abs(F.col("t_a") - F.col("t_b"))
    dist = geo.distance_m(F.col("lat_a"), F.col("lng_a"), F.col("lat_b"), F.col("lng_b"))
    pairs = cand.withColumn("distance_meters", dist).filter(
        (F.col("distance_meters") <= F.lit(radius_m)) & (gap_us <= F.lit(hours * 3600 * 1_000_000))
    )
    return pairs.select(
        "id_a", "id_b", "category", "distance_meters",
        (gap_us / F.lit(3_600_000_000.0)).alias("hours_apart"),
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst``.  Uses
    the alternating large-star / small-star rounds of Kiveris et al.
    (SoCC 2014), which converge in a logarithmic number of rounds and only
    ever group by one endpoint (partial ``min`` aggregates), so a node of
    very high degree is never gathered into one task.  Each round is
    checkpointed to cut the lineage.  Raises if ``max_rounds`` pass
    without convergence rather than returning a partial answer.
    """
    e = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).filter(F.col("u") != F.col("v")).distinct().transform(cut_lineage)
    for _ in range(max_rounds):
        # Large star: every neighbour larger than u links to u's smallest neighbour-or-self.
        sym = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = sym.filter(F.col("v") > F.col("u")).join(m, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")
        )
        large = large.filter(F.col("u") != F.col("v")).distinct()
        # Small star: u and its smaller neighbours all link to the smallest of them.
        ms = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(ms, "u").select(F.col("v").alias("u"), "m").unionByName(
            ms.select("u", "m")
        ).filter(F.col("u") != F.col("m")).select(
            F.greatest("u", "m").alias("u"), F.least("u", "m").alias("v")
        ).distinct().transform(cut_lineage)
        changed = (
            small.withColumn("_new", F.lit(True)).join(e.withColumn("_old", F.lit(True)), ["u", "v"], "full_outer")
            .filter(F.col("_new").isNull() | F.col("_old").isNull()).limit(1).count()
        )
        e = small
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    root = e.groupBy("u").agg(F.min("v").alias("root"))
    labelled = nodes.select("id").join(root.withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce("root", "id").alias("cluster_id")
    )
    return labelled


def incident_links(reports: DataFrame, radius_m: float = PAIR_RADIUS_M, hours: int = PAIR_HOURS) -> DataFrame:
    """Links ``(src, dst)`` that join live reports into the same groups as all near-duplicate pairs would.

    Time is cut into spans of ``hours``.  Reports of one category at one
    point in one span are all near duplicates, so each links to the smallest
    id among them.  Two such groups hold a near-duplicate pair when their
    points are within the radius and they share a span or the later one
    starts within ``hours`` of the earlier one's end.  Thousands of reports
    at one point thus give as many links, not as many as there are pairs.
    Reports without category, position or time have no link.
    """
    span_us, cube = hours * 3600 * 1_000_000, 2.0 * radius_m
    spot = ["category", "lat", "lng", "_span"]
    placed = live(reports).select("id", "category", "lat", "lng", F.unix_micros("created_at").alias("_t")).dropna()
    placed = placed.withColumn("_span", F.floor(F.col("_t") / F.lit(span_us)).cast("long"))
    groups = placed.groupBy(*spot).agg(F.min("id").alias("head"), F.min("_t").alias("begin"), F.max("_t").alias("end"))
    inside = placed.join(groups, spot).select(F.col("id").alias("src"), F.col("head").alias("dst"))

    cubed = _in_cubes(groups, cube)
    earlier = _near_cubes(cubed, cube).withColumn("_kt", F.explode(F.array(F.col("_span"), F.col("_span") + 1))).select(
        F.col("head").alias("src"), "category", F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"), "end",
        "_kx", "_ky", "_kz", "_kt",
    )
    later = cubed.select(
        F.col("head").alias("dst"), "category", F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b"), "begin",
        F.col("_xc").alias("_kx"), F.col("_yc").alias("_ky"), F.col("_zc").alias("_kz"), F.col("_span").alias("_kt"),
    )
    # Within one span the gap is below the limit anyway, and so passes the same test.
    between = earlier.join(later, ["category", "_kx", "_ky", "_kz", "_kt"]).filter(
        (F.col("src") != F.col("dst")) & (F.col("begin") - F.col("end") <= F.lit(span_us))
        & (geo.distance_m(F.col("lat_a"), F.col("lng_a"), F.col("lat_b"), F.col("lng_b")) <= F.lit(radius_m))
    ).select("src", "dst")
    return inside.filter(F.col("src") != F.col("dst")).unionByName(between)


def incident_clusters(reports: DataFrame) -> DataFrame:
    """Live reports grouped into incidents: components of the near-duplicate pairs.

    ``cluster_id`` is the smallest id of the component and ``cluster_size``
    its number of reports (a grouped count joined back, not a window over
    one possibly huge incident).
    """
    nodes = live(reports).select("id")
    pairs = incident_links(reports)
    labels = connected_components(nodes, pairs)
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")


def dispatch_queue(reports: DataFrame) -> DataFrame:
    """Incidents with waiting reports, most urgent first, so that a crew visits each problem once.

    A report waits while its status is ``pending`` or ``verified``.  An
    incident is placed by its lead, the waiting report with the highest
    severity, then the oldest, then the smallest id.
    """
    labels = incident_clusters(reports).select("id", "cluster_id").distinct()
    waits = F.coalesce(F.col("status").isin("pending", "verified"), F.lit(False))
    urgency = F.struct(F.col("severity").isNull(), -F.col("severity"), F.col("created_at"), F.col("id"))
    lead = F.struct(F.col("id").alias("report_id"), "category", "lat", "lng", "severity", "created_at")
    queue = live(reports).join(labels, "id").groupBy("cluster_id").agg(
        F.min_by(F.when(waits, lead), F.when(waits, urgency)).alias("lead"),
        F.count_if(waits).alias("waiting"), F.count(F.lit(1)).alias("reports"),
        F.count_distinct("user_id").alias("reporters"), F.min("created_at").alias("first_reported"),
    ).filter(F.col("waiting") > 0).select("cluster_id", "lead.*", "waiting", "reports", "reporters", "first_reported")
    order = [F.col("severity").desc_nulls_last(), F.col("created_at"), F.col("report_id")]
    return global_rank(queue, order).select(
        "rank", "cluster_id", "report_id", "category", "lat", "lng", "severity", "waiting", "reports", "reporters",
        "first_reported",
    )
