"""SimHash near-copy groups: 64-bit fingerprints linked at a small bit distance.

A text's fingerprint takes, bit by bit, the majority over the hashes of its
word shingles, so texts that share most shingles differ in few bits.
Fingerprints within ``MAX_BITS`` differing bits are linked, and documents
connected through links form one group.

Links are searched without comparing everything with everything.  The 64
bits are cut into four quarters; two fingerprints that differ in at most two
bits agree on at least two quarters, so they meet in one of six buckets that
are keyed by a pair of quarters.  A bucket with very many different
fingerprints is split the same way on its remaining bits, twice if need be;
after that at most 256 different fingerprints can share a bucket.  Nothing is
capped or skipped on the way.

Inside buckets, distances are counted bit-sliced: the fingerprints of a whole
block are stored as vertical bit planes, one machine word holds the same bit
of 64 of them, and carry-save counters add up the differing bits of 64 pairs
at a time.  Words whose pairs all exceed the distance are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.textarrow import joined_words, slices, split_words
from civicflow.operators.incidents import connected_components
from civicflow.session import cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
#: Different fingerprints in a bucket above which it is split on further bits.
SPLIT_BUCKET = 1024
#: Bits that each of the three splits takes for a quarter: 64, then 32, then 16 bits remain.
QUARTER_BITS = (16, 8, 4)


def text_fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> pa.Array:
    """SimHash fingerprint of each text as a signed 64-bit integer.

    A-Z are lower-cased.  A text with fewer words than a shingle is hashed
    whole; one without words, or null, gets zero.
    """
    digest = xxhash.xxh64_intdigest
    out = []
    for part in slices(texts):
        w = split_words(pc.ascii_lower(part))
        prints = np.zeros(len(part), np.uint64)
        if len(w.doc):
            buffer, starts, ends = joined_words(w)
            filled = np.flatnonzero(w.counts)
            per_text = np.maximum(w.counts[filled] - shingle + 1, 1)
            opening = np.cumsum(per_text) - per_text
            head = np.repeat(w.first[filled] - opening, per_text) + np.arange(per_text.sum())
            tail = np.minimum(head + shingle - 1, np.repeat(w.first[filled] + w.counts[filled] - 1, per_text))
            hashes = np.fromiter(
                (digest(buffer[a:b], HASH_SEED) for a, b in zip(starts[head].tolist(), ends[tail].tolist())),
                np.uint64, len(head),
            )
            found = np.zeros(len(filled), np.uint64)
            for bit in range(64):
                plane = ((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)
                ones = np.add.reduceat(plane, opening, dtype=np.int64)
                found |= (2 * ones > per_text).astype(np.uint64) << np.uint64(bit)
            prints[filled] = found
        out.append(pa.array(prints.view(np.int64)))
    return pa.concat_arrays(out) if out else pa.array([], pa.int64())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column, as ``bigint``."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return text_fingerprints(texts)

    return prints(text)


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """Bit vectors (packed little-endian along the last axis) moved down by ``by`` places."""
    words, bits = divmod(by, 64)
    out = np.zeros_like(planes)
    rest = planes[:, words:]
    out[:, : rest.shape[1]] = rest >> np.uint64(bits)
    if bits:
        out[:, : rest.shape[1] - 1] |= rest[:, 1:] << np.uint64(64 - bits)
    return out


def close_neighbours(prints: np.ndarray, buckets: np.ndarray, radius: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``radius`` (up to 2) bits of each other in the same bucket.

    ``buckets`` numbers the bucket of each fingerprint and is sorted.  All
    pairs that lie the same number of places apart are compared at once.
    """
    n = len(prints)
    width = -(-n // 64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.zeros((64, width * 8), np.uint8)
    packed[:, : -(-n // 8)] = np.packbits(bits, axis=0, bitorder="little").T
    planes = packed.view(np.uint64)
    left, right = [], []
    for apart in range(1, n):
        same = buckets[apart:] == buckets[:-apart]
        if not same.any():
            break
        valid = np.zeros(width * 8, np.uint8)
        marks = np.packbits(same, bitorder="little")
        valid[: len(marks)] = marks
        valid = valid.view(np.uint64)
        active = np.flatnonzero(valid)
        near = valid[active]
        reach = slice(active[0], min(width, active[-1] + apart // 64 + 2))
        differs = (planes[:, reach] ^ _shifted(planes[:, reach], apart))[:, active - active[0]]
        ones, twos = np.zeros_like(near), np.zeros_like(near)
        for start in range(0, 64, 16):
            for plane in differs[start : start + 16]:
                carry = ones & plane
                ones ^= plane
                near &= ~(twos & carry)
                twos ^= carry
                near &= ~(ones & twos) if radius == 2 else ~twos if radius == 1 else ~(ones | twos)
            alive = near != 0
            if not alive.all():
                active, near, ones, twos, differs = active[alive], near[alive], ones[alive], twos[alive], differs[:, alive]
            if not len(active):
                break
        if len(active):
            hits = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            word, place = np.nonzero(hits.reshape(-1, 64))
            first = active[word] * 64 + place
            left.append(first)
            right.append(first + apart)
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index connected to each of ``n`` items by the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each bucket, as one link from each member to its group's first.

    Batches come sorted by bucket; the bucket at a batch's end waits for the next batch.
    """
    names = ["kind", "bucket", "print"]

    def links(cols: list[np.ndarray]) -> pa.RecordBatch:
        kind, bucket, prints = cols
        fresh = np.ones(len(prints), bool)
        fresh[1:] = (kind[1:] != kind[:-1]) | (bucket[1:] != bucket[:-1])
        number = np.cumsum(fresh)
        shared = np.bincount(number)[number] > 1
        prints, number = prints[shared], number[shared]
        a, b = close_neighbours(np.ascontiguousarray(prints).view(np.uint64), number)
        root = _spanning(len(prints), a, b)
        linked = root != np.arange(len(prints))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[linked]), pa.array(prints[root[linked]])], names=["src", "dst"]
        )

    held: list[np.ndarray] | None = None
    for batch in batches:
        cols = [batch.column(batch.schema.get_field_index(x)).to_numpy(zero_copy_only=False) for x in names]
        if held is not None:
            cols = [np.concatenate(x) for x in zip(held, cols)]
        if not len(cols[0]):
            continue
        last = (cols[0] == cols[0][-1]) & (cols[1] == cols[1][-1])
        cut = int(np.argmax(last))
        held = [x[cut:] for x in cols]
        if cut:
            yield links([x[:cut] for x in cols])
    if held is not None:
        yield links(held)


def _keys(width: int, parent: Column | None = None) -> Column:
    """Six buckets per fingerprint: each pair of the four lowest-lying quarters still free at this split.

    A later split packs the bits its parent bucket left free into ``free``.
    """
    quarters = [F.shiftrightunsigned("free", i * width).bitwiseAND((1 << width) - 1) for i in range(4)]
    out = []
    for number, (i, j) in enumerate(combinations(range(4), 2)):
        k, m = sorted({0, 1, 2, 3} - {i, j})
        chosen = F.shiftleft(quarters[i], width).bitwiseOR(quarters[j])
        rest = F.shiftleft(quarters[k], width).bitwiseOR(quarters[m])
        kind = F.lit(number) if parent is None else F.col("kind") * 6 + number
        bucket = chosen if parent is None else F.shiftleft("bucket", 2 * width).bitwiseOR(chosen)
        out.append(F.struct(kind.cast("int").alias("kind"), bucket.alias("bucket"), rest.alias("free")))
    return F.array(*out)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints within ``MAX_BITS`` bits of each other.

    ``prints`` has one distinct ``print`` per row.  Between members of a
    group only enough links are returned to connect it, at most one per
    fingerprint and bucket.
    """
    keyed = prints.select("print", F.col("print").alias("free")).select(
        "print", F.inline(_keys(QUARTER_BITS[0]))
    )
    parts = []
    for width in (*QUARTER_BITS[1:], None):
        crowded = None
        if width:
            crowded = (
                keyed.groupBy("kind", "bucket").count().filter(F.col("count") > SPLIT_BUCKET)
                .select("kind", "bucket").transform(cut_lineage)
            )
            if crowded.isEmpty():
                crowded = None
        settled = keyed if crowded is None else keyed.join(crowded, ["kind", "bucket"], "left_anti")
        parts.append(
            settled.select("kind", "bucket", "print").repartition("kind", "bucket")
            .sortWithinPartitions("kind", "bucket").mapInArrow(_bucket_links, "src bigint, dst bigint")
        )
        if crowded is None:
            break
        keyed = keyed.join(crowded, ["kind", "bucket"], "left_semi").select(
            "print", F.inline(_keys(width, parent=F.col("bucket")))
        )
    links = parts[0]
    for more in parts[1:]:
        links = links.unionByName(more)
    return links


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest document id that links reach, the row's
    own included.  Texts without words share the fingerprint zero and are
    grouped like any others.  Rows with a null id are grouped too, but never
    name a group unless all its ids are null.  Only ids and fingerprints are
    shuffled, and copies meet as one fingerprint.
    """
    prints = docs.select(
        F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("print")
    ).transform(cut_lineage)
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).transform(cut_lineage)
    members = connected_components(distinct.select(F.col("print").alias("id")), fingerprint_links(distinct))
    named = distinct.join(members.withColumnRenamed("id", "print"), "print")
    smallest = named.groupBy("cluster_id").agg(F.min("first_id").alias("component_id"))
    groups = named.select("print", "cluster_id").join(smallest, "cluster_id").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: of each group, the row with the smallest id stays.

    Rows that repeat that id count as copies too, so one of them stays.
    Rows without an id can't be told apart and are kept.
    """
    groups = near_copy_groups(docs, id_col, text_col)
    firsts = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    named = docs.filter(F.col(id_col).isNotNull()).join(firsts, id_col, "left_semi").dropDuplicates([id_col])
    return named.select(*docs.columns).unionByName(docs.filter(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of every stored document."""
    return near_copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
