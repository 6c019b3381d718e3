"""Fill-in-the-middle texts against a plain version, and the set of code-point offsets against decoding."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import fill_in_middle as fim

RNG = np.random.default_rng(9)
#: Made-up texts: null, empty, one character, marks and near marks, and long ones that need each kind of container.
TEXTS = [
    None, "", "x", "é", "a <P> b", "<<S", "end <", "\\1 $2 {3}\n", "line\r\nline\n", "x" * 200_000, "é" * 70_000,
    "".join(RNG.choice(["a", "ß", "東", "😀"], 90_000)), "東" * 30_000 + "a" * 66_000, *["some text that is cut " * 3] * 40,
]


def plain(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rewritten_texts_match_the_plain_version_and_read_back(spark):
    rows = [(i + 100 * k, t, "x", k) for k in range(2) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 3), (7, TEXTS[7], "y", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(4)
    made = fim.fill_in_middle(docs)
    got = made.withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [t for t in TEXTS[1:14]])
def test_offsets_match_decoding(text):
    data = np.frombuffer(text.encode(), np.uint8)
    marks = fim.Boundaries(data)
    ends = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    for nth in {0, len(text), len(text) // 2, *RNG.integers(0, len(text) + 1, 200).tolist()}:
        assert marks.select(nth) == ends[nth]


def test_each_kind_of_container_is_used():
    kinds = {type(c) for t in TEXTS[9:13] for c in fim.Boundaries(np.frombuffer(t.encode(), np.uint8)).containers}
    sparse = np.zeros(fim.CONTAINER_BYTES, bool)
    sparse[::37] = True
    assert kinds | {type(fim.container(sparse)[0])} == {fim.Runs, fim.Offsets, fim.Bitmap}
