import random

from pyspark.sql import functions as F

import pytest

from civicflow.operators.incidents import connected_components, duplicate_pairs, incident_clusters, incident_links
from civicflow.plans import incidents as jobs
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [(jobs.near_duplicates, jobs.NEAR_DUPLICATES_SQL),
                                     (jobs.incidents, jobs.INCIDENTS_SQL),
                                     (jobs.incident_queue, jobs.INCIDENT_QUEUE_SQL)], ids=["pairs", "clusters", "queue"])
def test_matches_brute_force(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), sql, d)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(220)]
    # A long chain and a big star, the worst shapes for label propagation.
    edges += [(nodes[i], nodes[i + 1]) for i in range(100, 160)]
    edges += [(nodes[200], n) for n in nodes[201:260]]
    ndf = spark.createDataFrame([(n,) for n in nodes], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.cluster_id for r in connected_components(ndf, edf).collect()}
    assert got == _union_find(nodes, edges)


def test_pairs_across_antimeridian_and_pole(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("a", "pothole", 0.0, 179.99980, t), ("b", "pothole", 0.0, -179.99980, t),
        ("c", "pothole", 89.99990, 0.0, t), ("d", "pothole", 89.99990, 180.0, t),
        ("e", "flooding", 10.0, 10.0, t), ("f", "flooding", 10.0, 10.0, t + dt.timedelta(hours=24)),
        ("g", "flooding", 10.0, 10.0, t + dt.timedelta(hours=48, seconds=1)),
    ]
    df = spark.createDataFrame(rows, "id string, category string, lat double, lng double, created_at timestamp")
    df = df.withColumn("deleted_at", F.lit(None).cast("timestamp"))
    got = sorted((r.id_a, r.id_b) for r in duplicate_pairs(df).collect())
    # f and g are 24 h and one second apart.
    assert got == [("a", "b"), ("c", "d"), ("e", "f")]


def test_busy_spots_need_few_links_and_give_the_same_incidents(spark):
    # Made-up reports: 1500 at one point over three days, and others a few metres or hours apart.
    busy = spark.range(1500).selectExpr(
        "format_string('a%04d', id) id", "'pothole' category", "10.0D lat", "20.0D lng",
        "timestamp_seconds(1700000000 + id * 170) created_at", "cast(null as timestamp) deleted_at")
    assert incident_links(busy).count() < 2 * 1500
    rnd = random.Random(5)
    rows = [(f"b{i:03d}", rnd.choice(["pothole", "flooding", None]), 10.0 + rnd.choice([0, 3e-4, 6e-4, 12e-4]),
             rnd.choice([20.0, 20.0004, None]), rnd.randrange(0, 30 * 86400, 3600)) for i in range(250)]
    spread = spark.createDataFrame(rows, "id string, category string, lat double, lng double, s long").selectExpr(
        "id", "category", "lat", "lng", "timestamp_seconds(1700000000 + s) created_at", "cast(null as timestamp) deleted_at")
    pairs = [(r.id_a, r.id_b) for r in duplicate_pairs(spread).collect()]
    got = {r.id: r.cluster_id for r in incident_clusters(spread).collect()}
    assert got == _union_find([r[0] for r in rows], pairs)
