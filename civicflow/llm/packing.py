"""Packing of tokenized documents into training sequences of a fixed length.

Documents are packed by their lengths alone.  The number of pieces of each
length (a table of at most ``SEQUENCE_TOKENS`` rows, whatever the size of the
corpus) is all that the plan needs:

1. Patterns of a few lengths that fill a sequence exactly are enumerated, and
   non-negative least squares fits how often to repeat each so that together
   they use the lengths as they occur.
2. The repeat counts are rounded down, and what is left over is packed best
   fit, longest first, again by whole groups of equal lengths.

Each piece then finds its place from its length and its running number among
pieces of that length.  Only these small rows are joined; token ids never move.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicflow.llm.textarrow import slices, split_words
from civicflow.llm.vocabularies import encode_pieces, read_definition, tokenizer_from, trim_cache
from civicflow.session import cut_lineage

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
#: Id that closes every document.
END_ID = 0
#: Most copies of one length in an enumerated pattern, and sweeps of the least-squares fit.
PATTERN_COPIES = 4
FIT_SWEEPS = 40

#: Text encoded at once; the more, the fewer words are looked up again.
SLICE_BYTES = 1 << 22

#: Words whose ids need no more than the vocabulary's merges: letters without apostrophes, then punctuation.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*|()]*)")
#: Byte-level vocabularies write a printable byte as its own letter and the others as letters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + n for n, b in enumerate(_HIDDEN)}

_caches: dict[str, dict[str, bytes]] = {}


def _learn_pieces(tok: Tokenizer, cache: dict[str, bytes], pieces: list[str]) -> list[str]:
    """Add the ids of ``pieces`` to ``cache`` and return those that it lacked.

    A piece of plain letters and punctuation is the ids of its letters, in
    lower case, and of its punctuation.  Most pieces share their letters with
    others, and the vocabulary's merges alone give those ids, which takes a
    third of the time of the whole tokenizer.  All other pieces go through it.
    """
    fresh = [x for x in pieces if x not in cache]
    plain, whole = [], set()
    for x, match in zip(fresh, map(_PLAIN.fullmatch, fresh)):
        if match:
            word, marks = match.groups()
            plain.append((x, word.lower(), marks))
        else:
            whole.add(x)
    whole.update(marks for marks in {m for *_, m in plain} if marks not in cache)
    words = [x for x in {word for _, word, _ in plain} if x not in cache]
    cache.update(zip(whole, encode_pieces(tok, list(whole))))
    merges = tok.model.tokenize
    for x in words:
        letters = x if x.isascii() else x.encode().decode("latin-1").translate(_BYTE_LETTERS)
        cache[x] = array("I", [t.id for t in merges(letters)]).tobytes()
    for x, word, marks in plain:
        cache[x] = cache[word] + cache[marks]
    return [*{*fresh, *words, *whole}]


def encode_ids(texts: pa.Array, definition: str) -> Iterator[bytes]:
    """Token ids of each text as little-endian 32-bit integers, without special tokens; null is empty.

    The vocabulary drops white space and never merges across it, so each
    distinct word of a slice is looked up once and the ids are gathered.
    """
    tok = tokenizer_from(definition)
    cache = _caches.setdefault(definition, {})
    for part in slices(texts, SLICE_BYTES):
        w = split_words(part)
        coded = w.words.dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        fresh = _learn_pieces(tok, cache, pieces)
        known = [cache[x] for x in pieces]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        word = coded.indices.to_numpy()
        length = sizes[word]
        ends = np.cumsum(length)
        shift = (np.cumsum(sizes) - sizes)[word] - (ends - length)
        ids = np.frombuffer(b"".join(known), "<u4")[np.arange(length.sum()) + np.repeat(shift, length)].tobytes()
        bounds = 4 * np.append(0, ends)[np.append(0, np.cumsum(w.counts))]
        for begin, end in pairwise(bounds.tolist()):
            yield ids[begin:end]
        trim_cache(cache, fresh)


def cut_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Only documents longer than ``capacity`` are cut, into full pieces and a
    rest.  ``part`` and ``nth`` number the pieces of each length within the
    task that cut them.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, piece, start, length, crc, nth = [], [], [], [], [], []
            for row, ids in enumerate(encode_ids(batch.column(1), definition)):
                ids += END_ID.to_bytes(4, "little")
                for number, begin in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * begin : 4 * (begin + capacity)]
                    size = len(own) // 4
                    rows.append(row)
                    piece.append(number)
                    start.append(begin)
                    length.append(size)
                    crc.append(zlib.crc32(own))
                    nth.append(seen[size])
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                    pa.array(np.full(len(rows), part, np.int32)), pa.array(np.array(nth, np.int64)),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
    )


def _patterns(counts: np.ndarray) -> list[dict[int, int]]:
    """Exact fillings of a sequence by copies of one length and one more, of lengths that occur."""
    capacity = len(counts) - 1
    found = [{capacity: 1}] if counts[capacity] else []
    for copies in range(1, PATTERN_COPIES + 1):
        for a in range(1, capacity // copies + 1):
            rest = capacity - copies * a
            if counts[a] and rest and counts[rest] and (copies > 1 or a <= rest):
                pattern = {a: copies}
                pattern[rest] = pattern.get(rest, 0) + 1
                found.append(pattern)
    return found


def fit_patterns(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns with their repeat counts: non-negative least squares against ``counts``, rounded down.

    Solved by coordinate descent; each pattern touches two lengths at most.
    """
    patterns = _patterns(counts)
    left = counts.astype(float)
    repeats = np.zeros(len(patterns))
    for _ in range(FIT_SWEEPS):
        for j, pattern in enumerate(patterns):
            pull = sum(n * left[size] for size, n in pattern.items()) / sum(n * n for n in pattern.values())
            new = max(0.0, repeats[j] + pull)
            for size, n in pattern.items():
                left[size] -= n * (new - repeats[j])
            repeats[j] = new
    free = counts.copy()
    chosen = []
    for j in np.argsort(-repeats, kind="stable"):
        times = min([int(repeats[j] + 1e-6), *(int(free[size]) // n for size, n in patterns[j].items())])
        if times > 0:
            chosen.append((patterns[j], times))
            for size, n in patterns[j].items():
                free[size] -= n * times
    return chosen


def best_fit(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Best-fit decreasing over whole groups: equal pieces fill equally full sequences together."""
    capacity = len(counts) - 1
    open_room: list[int] = []
    groups: dict[int, list[tuple[dict[int, int], int]]] = {}
    done = []

    def put(pattern: dict[int, int], times: int, room: int) -> None:
        if not room:
            done.append((pattern, times))
        else:
            if room not in groups:
                insort(open_room, room)
                groups[room] = []
            groups[room].append((pattern, times))

    for size in range(capacity, 0, -1):
        todo = int(counts[size])
        while todo:
            at = bisect_left(open_room, size)
            if at == len(open_room):
                room, pattern, times = capacity, {}, -(-todo // (capacity // size))
            else:
                room = open_room[at]
                pattern, times = groups[room].pop()
                if not groups[room]:
                    del groups[room]
                    open_room.pop(at)
            each = min(room // size, -(-todo // times))
            used = min(times, todo // each)
            put({**pattern, size: pattern.get(size, 0) + each}, used, room - each * size)
            if used < times:
                put(pattern, times - used, room)
            todo -= used * each
    return done + [g for room in open_room for g in groups[room]]


def packing_plan(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Where pieces go, by length and running number.

    ``counts[n]`` is the number of pieces of length ``n``.  A row says that
    the pieces of ``length`` from number ``first`` on fill sequences from
    ``sequence`` on, ``each`` to a sequence, side by side from ``offset``.
    """
    fitted = fit_patterns(counts)
    rest = counts.copy()
    for pattern, times in fitted:
        for size, n in pattern.items():
            rest[size] -= n * times
    rows, sequence = [], 0
    used = np.zeros(len(counts), np.int64)
    for pattern, times in fitted + best_fit(rest):
        offset = 0
        for size, n in pattern.items():
            rows.append((size, used[size], sequence, n, offset))
            used[size] += n * times
            offset += n * size
        sequence += times if pattern else 0
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "sequence", "each", "offset"), table.T))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (from :func:`cut_documents`) with ``sequence_id`` and ``offset``."""
    pieces = pieces.transform(cut_lineage)
    tally = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")).transform(cut_lineage)
    counts = np.zeros(capacity + 1, np.int64)
    for row in tally.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = pieces.sparkSession.sparkContext.broadcast(packing_plan(counts))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = tally.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        p = plan.value
        length, number = length.to_numpy(), number.to_numpy()
        key = (p["length"] << 44) + p["first"]
        at = np.searchsorted(key, (length << 44) + number, side="right") - 1
        turn, slot = np.divmod(number - p["first"][at], p["each"][at])
        return pa.StructArray.from_arrays(
            [pa.array(p["sequence"][at] + turn), pa.array(p["offset"][at] + slot * length)],
            names=["sequence_id", "offset"],
        )

    placed = pieces.join(before, ["part", "length"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) in sequences of ``capacity`` tokens.

    A document without text is its end id alone.  Repeated rows are packed
    once each.  The rows of an empty table are none.
    """
    return pack(cut_documents(docs, definition, capacity), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every stored document in the training sequences."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_definition(VOCABULARY))
