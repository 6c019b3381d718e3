"""Bloom filters of key columns, one for each task that writes rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "bits binary"
#: Bits per key and how many of them a key sets: about one key in 2,000 is taken for another.
BITS_PER_KEY = 16
PROBES = 6
#: More keys than this are not sent to the filters; every change then may hold them.
MOST_KEYS = 4_000_000


def _places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bits of each key, in a filter of ``size`` bits."""
    first, step = hashes.view(np.uint64), (hashes.view(np.uint64) >> np.uint64(32)) | np.uint64(1)
    return (first[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(size)


def build(rows: DataFrame, key: str) -> DataFrame:
    """A filter of the keys in each partition of ``rows``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = np.concatenate([np.zeros(0, np.int64), *[b.column(0).to_numpy() for b in batches]])
        if len(hashes):
            marks = np.zeros(-(-len(hashes) * BITS_PER_KEY // 8) * 8, bool)
            marks[_places(hashes, len(marks))] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(marks).tobytes()], pa.binary())], names=["bits"])

    return rows.select(F.xxhash64(key)).mapInArrow(fill, SCHEMA)


def may_hold(filters: DataFrame, name: str, wanted: DataFrame, key: str) -> set[str]:
    """The values of column ``name`` in ``filters`` (see :func:`build`) whose filter may hold a key of ``wanted``."""
    found = wanted.select(F.xxhash64(key).alias("h")).distinct().limit(MOST_KEYS + 1).toArrow()["h"].to_numpy()
    if len(found) > MOST_KEYS:
        return {r[0] for r in filters.select(name).distinct().collect()}
    hashes = filters.sparkSession.sparkContext.broadcast(np.ascontiguousarray(found))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = []
            for bits in batch.column(1):
                marks = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8)).astype(bool)
                hit.append(bool(marks[_places(hashes.value, len(marks))].all(axis=1).any()))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(hit, pa.bool_()))], names=[name])

    return {r[0] for r in filters.select(name, "bits").mapInArrow(probe, f"{name} string").distinct().collect()}
