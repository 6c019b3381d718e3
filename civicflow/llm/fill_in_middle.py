"""Fill-in-the-middle documents: a text cut at two places and written in another order.

A model that reads the text before and after a gap, and then the gap's own text,
learns to fill gaps.  The cuts fall between code points.  Where code points begin
in a UTF-8 text is kept as a set of byte offsets in containers, one for every
65,536 bytes, of whichever kind is smallest: an array of offsets, a bitmap, or
runs.  Plain ASCII is a single run.  With the number of code points before each
container, the byte offset of the n-th one takes a search for the container and
a selection inside it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.textarrow import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of documents left as they are, and of the others those whose suffix comes first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

CONTAINER_BYTES = 1 << 16


@dataclass
class Runs:
    """Ranges of offsets: where each starts and how many offsets come before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, nth: int) -> int:
        run = int(np.searchsorted(self.before, nth, side="right")) - 1
        return int(self.starts[run]) + nth - int(self.before[run])


@dataclass
class Offsets:
    """Few offsets, each as it is."""

    values: np.ndarray

    def select(self, nth: int) -> int:
        return int(self.values[nth])


@dataclass
class Bitmap:
    """One bit per byte of text, and the number of set bits before each 64 of them."""

    words: np.ndarray
    before: np.ndarray

    def select(self, nth: int) -> int:
        word = int(np.searchsorted(self.before, nth, side="right")) - 1
        bits = np.flatnonzero(np.unpackbits(self.words[word], bitorder="little"))
        return 64 * word + int(bits[nth - int(self.before[word])])


def container(begins: np.ndarray) -> tuple[Runs | Offsets | Bitmap, int]:
    """The smallest container of the offsets marked in ``begins``, and their number."""
    edges = np.flatnonzero(np.diff(begins, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    count = int((ends - starts).sum())
    if 4 * len(starts) <= min(2 * count, CONTAINER_BYTES // 8):
        return Runs(starts, np.cumsum(ends - starts) - (ends - starts)), count
    if 2 * count <= CONTAINER_BYTES // 8:
        return Offsets(np.flatnonzero(begins).astype(np.uint16)), count
    words = np.packbits(np.pad(begins, (0, -len(begins) % 64)), bitorder="little").reshape(-1, 8)
    held = np.bitwise_count(words).sum(axis=1, dtype=np.int64)
    return Bitmap(words, np.cumsum(held) - held), count


class Boundaries:
    """The byte offsets at which the code points of a UTF-8 text begin."""

    def __init__(self, data: np.ndarray):
        begins = (data & 0xC0) != 0x80
        self.size = len(data)
        self.containers, counts = [], []
        for start in range(0, len(data), CONTAINER_BYTES):
            held, count = container(begins[start : start + CONTAINER_BYTES])
            self.containers.append(held)
            counts.append(count)
        self.through = np.cumsum(counts)

    def select(self, nth: int) -> int:
        """Byte offset of code point ``nth``, counted from 0; past the last one, the end of the text."""
        at = int(np.searchsorted(self.through, nth, side="right"))
        if at == len(self.containers):
            return self.size
        return at * CONTAINER_BYTES + self.containers[at].select(nth - (int(self.through[at - 1]) if at else 0))


def cut_offsets(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> pa.Array:
    """Byte offsets ``first`` and ``second`` of the given numbers of code points in each text (null: empty)."""
    found, row = np.zeros((2, len(texts)), np.int64), 0
    for part in slices(texts):
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        for begin, end in zip(ends[:-1], ends[1:]):
            marks = Boundaries(data[begin:end])
            found[:, row] = marks.select(int(first[row])), marks.select(int(second[row]))
            row += 1
    return pa.StructArray.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["first", "second"])


@F.arrow_udf(T.StructType().add("first", "long").add("second", "long"))
def byte_offsets(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """:func:`cut_offsets` of a text column."""
    return cut_offsets(texts, first.to_numpy(), second.to_numpy())


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """Rewrite every text of ``docs`` (``doc_id``, ``text``) for fill-in-the-middle training.

    Returns ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  ``psm`` has prefix, suffix and middle in
    this order behind their marks, ``spm`` suffix, prefix and middle; ``plain``
    is the text itself and has no cuts.  Form and cuts follow from ``seed`` and
    the id alone, so a repeated run gives the same output.

    Empty texts, texts that hold a mark, and a share of the others stay plain.
    A null text counts as empty and a null id as one without digits.  Repeated
    rows are each rewritten, and other columns are left out.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest")).select(
        "doc_id", "text", F.length("text").cast("bigint").alias("n"), F.array(*drawn).alias("h")
    )
    h, n = F.col("h"), F.col("n")
    ends = [h[0] % (n + 1), h[1] % (n + 1)]
    rows = rows.select(
        "doc_id", "text", "n", F.least(*ends).alias("first"), F.greatest(*ends).alias("second"),
        F.when((n == 0) | marked | (h[2] % 100 >= 100 - plain_percent), "plain")
        .when(h[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
    )
    rows = rows.withColumn("at", byte_offsets("text", "first", "second"))
    data, cut, plain = text.cast("binary"), F.col("at"), F.col("form") == "plain"

    def part(start: Column, end: Column | None = None) -> Column:
        size = F.lit(2**31 - 1) if end is None else (end - start).cast("int")
        return F.substring(data, (start + 1).cast("int"), size).cast("string")

    prefix, middle, suffix = part(F.lit(0), cut["first"]), part(cut["first"], cut["second"]), part(cut["second"])
    return rows.select(
        "doc_id", "n", "form", F.when(~plain, F.col("first")).alias("prefix_chars"),
        F.when(~plain, F.col("second") - F.col("first")).alias("middle_chars"),
        F.when(plain, text)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, read back from its output."""
    psm = f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)"
    spm = f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)"
    return (
        F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1")).otherwise(output)
    )


def rewritten_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of every stored document's rewritten text, and of the text read back from it."""
    made = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
