import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.operators import images


def _board(a, b, n=8):
    i, j = np.indices((n, n))
    return np.where((i + j) % 2 == 0, a, b).astype(np.uint8)


@pytest.mark.parametrize("a,b,blur,bright,label", [
    (0, 0, 0, 0, "blurry"), (100, 102, 64, 101, "blurry"), (0, 60, 57600, 30, "dark"),
    (0, 100, 160000, 50, "good"), (200, 250, 40000, 225, "overexposed"),
])
def test_checkerboard_vectors(a, b, blur, bright, label):
    g = _board(a, b)
    assert images.laplacian_variance(g) == blur
    assert g.mean() == bright
    assert images.quality_label(images.laplacian_variance(g), g.mean()) == label


def test_quality_over_spark_images(spark):
    # Made-up images: a grey checkerboard, a BGR image and an undecodable one.
    g = _board(0, 100)
    bgr = np.dstack([_board(0, 100)] * 3)
    rows = [
        ("g", {"origin": "g", "height": 8, "width": 8, "nChannels": 1, "mode": 0, "data": g.tobytes()}),
        ("c", {"origin": "c", "height": 8, "width": 8, "nChannels": 3, "mode": 16, "data": bgr.tobytes()}),
        ("x", {"origin": "x", "height": -1, "width": -1, "nChannels": -1, "mode": -1, "data": b""}),
    ]
    df = spark.createDataFrame(rows, f"report_id string, image {images.IMAGE_STRUCT.simpleString()}")
    got = {r.report_id: r for r in images.image_quality(df).collect()}
    assert (got["g"].blur_score, got["g"].quality) == (160000.0, "good")
    assert got["c"].brightness == 50.0
    assert got["x"].quality is None
