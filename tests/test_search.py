import math

from civicflow.functions import geo


def test_distance_known_values(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (0.0, 179.5, 0.0, -179.5), (None, 0.0, 1.0, 0.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.distance_m("a", "b", "c", "d")).collect()]
    assert math.isclose(got[0], 111195.080, abs_tol=1e-3)
    assert math.isclose(got[1], 111195.080, abs_tol=1e-3)
    assert got[2] is None


def _haversine(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 2 * geo.EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))
