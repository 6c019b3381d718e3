"""Property tests of the Column helpers against plain Python definitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civicflow.functions import geo

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _python_point(lat, lng):
    def num(x):
        t = ("%.6f" % x).rstrip("0").rstrip(".")
        return "0" if t == "-0" else t
    return f"POINT({num(lng)} {num(lat)})"


coords = st.tuples(
    st.integers(-90_000_000, 90_000_000).map(lambda v: v / 1e6),
    st.integers(-180_000_000, 180_000_000).map(lambda v: v / 1e6),
)


@SETTINGS
@given(st.lists(coords, min_size=1, max_size=60))
def test_point_text_matches_python(spark, points):
    df = spark.createDataFrame(points, "lat double, lng double")
    got = [r[0] for r in df.select(geo.point_wkt("lat", "lng")).collect()]
    assert got == [_python_point(lat, lng) for lat, lng in points]
