"""Image decoding layout and image-quality scores.

Images travel in Spark's image layout: a struct of ``origin``, ``height``,
``width``, ``nChannels``, ``mode`` and ``data`` (row-major bytes, BGR order
for colour), as produced by ``spark.read.format("image")``.  A height of -1
marks an image that could not be decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE_STRUCT = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

# Thresholds of the image-quality labels, checked in this order.
BLUR_LIMIT = 100.0
DARK_LIMIT = 50.0
BRIGHT_LIMIT = 200.0


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode image files with Spark's image source (corrupt files keep height -1)."""
    return spark.read.format("image").option("dropInvalid", "false").load(path)


def to_array(image) -> np.ndarray | None:
    """A ``(height, width, channels)`` uint8 array from an image struct, or None."""
    if image is None:
        return None
    h, w, c, data = image["height"], image["width"], image["nChannels"], image["data"]
    if h is None or h <= 0 or w is None or w <= 0 or not c or data is None or len(data) != h * w * c:
        return None
    return np.frombuffer(bytes(data), dtype=np.uint8).reshape(h, w, c)


def grey(arr: np.ndarray) -> np.ndarray:
    """Grey levels of a BGR or grey image: 0.299 R + 0.587 G + 0.114 B rounded to a byte.

    Uses the common fixed-point form with 14 fractional bits.
    """
    if arr.shape[2] == 1:
        return arr[:, :, 0]
    b, g, r = (arr[:, :, i].astype(np.int64) for i in range(3))
    return ((r * 4899 + g * 9617 + b * 1868 + (1 << 13)) >> 14).astype(np.uint8)


def laplacian_variance(g: np.ndarray) -> float:
    """Population variance of the image filtered with [[0,1,0],[1,-4,1],[0,1,0]].

    Borders are mirrored without repeating the edge pixel.
    """
    x = g.astype(np.float64)
    if min(x.shape) < 2:
        return 0.0
    p = np.pad(x, 1, mode="reflect")
    lap = p[:-2, 1:-1] + p[2:, 1:-1] + p[1:-1, :-2] + p[1:-1, 2:] - 4.0 * p[1:-1, 1:-1]
    return float(lap.var())


def quality_label(blur: float, brightness: float) -> str:
    if blur < BLUR_LIMIT:
        return "blurry"
    if brightness < DARK_LIMIT:
        return "dark"
    if brightness > BRIGHT_LIMIT:
        return "overexposed"
    return "good"


QUALITY_SCHEMA = "report_id string, blur_score double, brightness double, quality string"


def image_quality(images: DataFrame, id_col: str = "report_id", image_col: str = "image") -> DataFrame:
    """Blur score, brightness and label per image; undecodable images get NULLs.

    Runs in Python workers over Arrow batches, one image at a time with NumPy.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rid, img in zip(pdf[id_col], pdf[image_col]):
                arr = to_array(img)
                if arr is None:
                    out.append((rid, None, None, None))
                    continue
                g = grey(arr)
                blur, bright = laplacian_variance(g), float(g.mean())
                out.append((rid, blur, bright, quality_label(blur, bright)))
            yield pd.DataFrame(out, columns=["report_id", "blur_score", "brightness", "quality"])

    return images.select(F.col(id_col), F.col(image_col)).mapInPandas(score, QUALITY_SCHEMA)
