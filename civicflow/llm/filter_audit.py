"""What each quality filter removes, alone and in every order with the others.

Two of the five filters need a document's words: how many there are and how many
differ.  They are read off a sparse document-term matrix.  Its columns are the
terms of the whole corpus, numbered by a dictionary that every task can apply on
its own: a term's number is its 63-bit hash, except for the few terms that share
their hash with another one, which the corpus-wide dictionary finds and numbers
apart.  Each task turns its texts into blocks of compressed sparse rows; a row's
sum is the document's word count and its number of entries the distinct words.

Which filters a document fails fits in five bits.  Documents are counted by these
bits, and every order of the filters is then worked out from those counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.textarrow import slices, split_words
from civicflow.session import cut_lineage

#: The filters: too few words, too few distinct words, too many capitals, symbols, copy of another document.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "#$%&*|"

HASH_BITS = 63
#: Terms with shared hashes that the dictionary may send to every task.  With 63 bits even a corpus of
#: 10^12 distinct terms is expected to have some 10^5 of them.
MOST_CLASHES = 1_000_000

_CAPITAL, _SYMBOL, _LATER = 1, 2, 4
_MARKS = np.zeros(256, np.uint8)
_MARKS[ord("A") : ord("Z") + 1] = _CAPITAL
_MARKS[[ord(c) for c in SYMBOLS]] = _SYMBOL
#: Bytes that continue a code point.
_MARKS[0x80:0xC0] = _LATER


def term_hashes(terms: pa.Array, bits: int = HASH_BITS) -> np.ndarray:
    """The hash of each term, cut to ``bits`` bits."""
    found = np.fromiter(map(xxhash.xxh3_64_intdigest, terms.to_pylist()), np.uint64, len(terms))
    return (found >> np.uint64(64 - bits)).astype(np.int64)


def term_clashes(docs: DataFrame, bits: int = HASH_BITS) -> dict[str, int]:
    """The corpus-wide dictionary's exceptions: terms of ``docs`` that share a hash, numbered below zero.

    Each task sends every term that it meets once.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.chunked_array([split_words(x).words.unique() for x in slices(batch.column(0))], pa.large_string()).unique()
            yield pa.RecordBatch.from_arrays([pa.array(term_hashes(own, bits)), own.cast(pa.string())], names=["hash", "term"])

    dictionary = docs.select("text").mapInArrow(terms, "hash bigint, term string").repartition("hash").distinct()
    shared = dictionary.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.collect_list("term").alias("terms")).filter("n > 1")
    found = [r["term"] for r in shared.select(F.explode("terms").alias("term")).limit(MOST_CLASHES + 1).collect()]
    if len(found) > MOST_CLASHES:
        raise ValueError(f"over {MOST_CLASHES} terms share a hash of {bits} bits")
    return {term: -1 - number for number, term in enumerate(sorted(found))}


@dataclass
class TermRows:
    """Rows of the document-term matrix: row ``i`` has the terms and counts from ``ends[i]`` up to ``ends[i + 1]``."""

    ends: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @property
    def sums(self) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(self.counts)])[self.ends])

    @property
    def entries(self) -> np.ndarray:
        return np.diff(self.ends)


def term_rows(texts: pa.Array, clashes: dict[str, int], bits: int = HASH_BITS) -> TermRows:
    """The matrix rows of some texts (without nulls), with corpus-wide term numbers."""
    w = split_words(texts)
    coded = w.words.dictionary_encode()
    numbers = term_hashes(coded.dictionary, bits)
    if clashes:
        numbers = np.array([clashes.get(t, n) for t, n in zip(coded.dictionary.to_pylist(), numbers.tolist())], np.int64)
    columns, place = np.unique(numbers, return_inverse=True)
    cells = np.sort(w.doc.astype(np.int64) * max(len(columns), 1) + place[coded.indices.to_numpy()])
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    row, column = np.divmod(cells[first], max(len(columns), 1))
    ends = np.searchsorted(row, np.arange(len(texts) + 1))
    return TermRows(ends, columns[column], np.diff(first, append=len(cells)))


def text_failures(texts: pa.Array, clashes: dict[str, int], bits: int = HASH_BITS) -> np.ndarray:
    """Bits of the filters that look at one text only; null is empty."""
    failed = [np.zeros(0, np.int32)]
    for part in slices(texts):
        rows = term_rows(part, clashes, bits)
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        marks = _MARKS[np.frombuffer(part.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]

        def count(mark: int) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(marks == mark), ends - ends[0]))

        points = np.diff(ends) - count(_LATER)
        failed.append(
            (rows.sums < LEAST_WORDS)
            + 2 * (100 * rows.entries < LEAST_DISTINCT_PERCENT * rows.sums)
            + 4 * (100 * count(_CAPITAL) > MOST_CAPITALS_PERCENT * points)
            + 8 * (count(_SYMBOL) > 0).astype(np.int32)
        )
    return np.concatenate(failed).astype(np.int32)


def document_failures(docs: DataFrame, part: str, bits: int = HASH_BITS) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` (bit ``i`` for filter ``i`` of :data:`FILTERS`) of each row of ``docs``.

    A copy is a document with exactly the text of one with a smaller id; a null
    id is never one.  A null text counts as empty, and a null part as ''.
    """
    clashes = docs.sparkSession.sparkContext.broadcast(term_clashes(docs, bits))

    @F.arrow_udf("int")
    def failures(texts: pa.Array) -> pa.Array:
        return pa.array(text_failures(texts, clashes.value, bits))

    rows = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_hash"), failures("text").alias("failed"),
    ).transform(cut_lineage)
    # Joined by id, so that a text with very many copies is no hot key.
    first = rows.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["doc_id", "text_hash"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed")
    )


def filter_orders(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of every filter at every step of every order, for each part of the corpus.

    ``failures`` comes from :func:`document_failures`.  ``labels`` says which
    documents are good (``quality`` 1) or toxic (``toxic`` 1); the others are
    neither.  Counts are zero where nothing happens, and a corpus without
    documents has no parts.  ``shapley`` sums what a filter removes over all orders.
    """
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("bad"),
    )
    sets = range(1 << len(FILTERS))
    tally = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("all"), F.count_if("good").alias("good"), F.count_if("bad").alias("bad")
    ).groupBy("part").agg(*[
        F.array(*[F.sum(F.when(F.col("failed") == s, F.col(kind)).otherwise(0)) for s in sets]).alias(kind)
        for kind in ("all", "good", "bad")
    ])
    steps = [
        (order_name, step + 1, 1 << order[step], sum(1 << f for f in order[:step]))
        for order in permutations(range(len(FILTERS))) for order_name in ["".join(FILTERS[f] for f in order)]
        for step in range(len(order))
    ]
    kind = "array<struct<filter_order string, step int, own int, before int>>"
    rows = tally.withColumn("_s", F.explode(F.from_json(F.lit(_as_json(steps)), kind))).select("part", "all", "good", "bad", "_s.*")
    own, before = F.col("own"), F.col("before")

    def total(counts: str, chosen, weight=lambda s: F.lit(1)) -> Column:
        """Documents of the failure sets that ``chosen`` picks."""
        weighted = F.transform(F.col(counts), lambda n, s: F.when(chosen(s), n * weight(s)).otherwise(F.lit(0)).cast("bigint"))
        return F.aggregate(weighted, F.lit(0).cast("bigint"), lambda a, b: a + b)

    def removed(s: Column) -> Column:
        return (s.bitwiseAND(own) != 0) & (s.bitwiseAND(before) == 0)

    # A document that fails k filters is removed by each of them in one k-th of the orders.
    orders = factorial(len(FILTERS))
    return rows.select(
        "part", "filter_order", "step",
        total("all", lambda s: s.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total("all", removed).alias("removed"),
        total("all", lambda s: (s.bitwiseAND(own) != 0) & (s.bitwiseAND(before) != 0)).alias("redundant"),
        total("all", lambda s: s == own).alias("unique_fails"),
        total("good", removed).alias("good_lost"), total("bad", removed).alias("toxic_lost"),
        total("all", lambda s: s.bitwiseAND(own) != 0, lambda s: orders / F.greatest(F.bit_count(s), F.lit(1))).alias("shapley"),
    )


def _as_json(steps: list[tuple[str, int, int, int]]) -> str:
    return "[" + ",".join(f'{{"filter_order":"{o}","step":{n},"own":{own},"before":{b}}}' for o, n, own, b in steps) + "]"


def document_filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction of the five filters over the stored documents, by language."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return filter_orders(document_failures(docs, "lang"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
