"""Search for benchmark passages in documents, small edits included.

Edit distance is hard to search by, Hamming distance is easy.  The CGK
embedding turns one into the other: a walk over a text's words writes down the
word it stands on at every step, and a random bit of that word and step decides
whether it moves on.  Where two texts agree, walks from the same word write the
same.  Bit-sampling LSH then compares only a few sampled places of the records,
in several repetitions with walks and places of their own.

Walks start from every word, of the documents as of the items, so the records
of any window as long as an item are at hand, whatever the item's length.  With
a bound on the edits, a passage keeps a certain number of runs of untouched
words of a certain length, wherever the edits are.  From that follows how many
repetitions it takes and how many sampled records a passage shares with its item at a chance of ``RECALL`` or more;
windows that share fewer are passed over.  What is left are only candidates:
the item's edit distance to the place it was found in decides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.textarrow import joined_words, slices, split_words

#: Least share of an item's words that a passage keeps.
SIMILARITY = 0.8
#: Least chance that a passage within the allowed edits becomes a candidate, wherever its edits are.
RECALL = 0.9999
#: Benchmark items searched for in one pass over the documents; more take further passes.
ITEMS_PER_PASS = 20_000

_POWERS = np.cumprod(np.full(4096, 0x100000001B3, np.uint64))
_LETTER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LETTER[65:91] += np.uint64(32)
_LETTER[[ord(c) for c in " !\"'(),-.:;<>?[]_`{}*"]] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, ignoring case (A-Z) and punctuation, and the number of words of each text."""
    w = split_words(texts)
    if not len(w.doc):
        return np.zeros(0, np.uint64), w.counts
    buffer, starts, ends = joined_words(w)
    data = np.frombuffer(buffer, np.uint8)[: ends[-1]]
    letters = _LETTER[data]
    # Curly quotes, long dashes and dots are three bytes each, the first two always these.
    wide = np.flatnonzero(data[:-2] == 0xE2)
    wide = wide[data[wide + 1] == 0x80]
    for byte in range(3):
        letters[wide + byte] = 0
    # Places count letters only, so punctuation before or inside a word does not move them.
    place = np.cumsum(letters != 0)
    place -= np.repeat(place[starts], np.diff(starts, append=len(data))) - np.repeat(letters[starts] != 0, np.diff(starts, append=len(data)))
    return _mixed(np.add.reduceat(letters * _POWERS[place % len(_POWERS)], starts)), w.counts


def edits_allowed(size: int) -> int:
    """Most word edits of a passage that still counts as an item of ``size`` words."""
    return int(size * (1 - SIMILARITY) + 1e-9)


def shared_runs(size: int) -> tuple[int, int]:
    """Words in a run, and the fewest separate such runs that an item of ``size`` words shares with any passage of it.

    ``k`` edits leave ``size - k`` words in ``k + 1`` pieces at most, each with fewer than ``run`` words to spare.
    """
    edits = edits_allowed(size)
    run = -(-(size - edits) // (edits + 1))
    return run, -(-(size - edits - (edits + 1) * (run - 1)) // max(run, 1))


def sampled_places(run: int, repetition: int) -> list[int]:
    """Places that are compared of a walk's record: the first, and all but one of the ``run + 1`` after it."""
    rng = np.random.default_rng([run, repetition])
    return [0, *sorted((1 + rng.permutation(run + 1)[:run]).tolist())]


def telling_moves(run: int) -> range:
    """Moves of a walk that stays inside a run of ``run`` words but sees nearly all of it."""
    return range(min(run - 1, max(1, run - 2)), run)


@lru_cache(maxsize=None)
def chances(run: int) -> list[float]:
    """Chance in each repetition that the walk from the start of an untouched run is a telling one.

    There are as many repetitions as it takes to have such a walk at a chance of ``RECALL``.
    """
    out: list[float] = []
    while math.prod(1 - x for x in out) > 1 - RECALL:
        moves = sampled_places(run, len(out))[-1]
        out.append(sum(math.comb(moves, ahead) for ahead in telling_moves(run)) / 2**moves)
    return out


@lru_cache(maxsize=None)
def records_shared(size: int) -> int:
    """Telling records that an item of ``size`` words shares with any passage of it, at a chance of ``RECALL``."""
    run, runs = shared_runs(size)
    chance = np.ones(1)
    for telling in chances(run) * runs:
        chance = np.convolve(chance, [1 - telling, telling])
    return max(1, int(np.searchsorted(np.cumsum(chance), 1 - RECALL, side="right")))


def _move_bits(hashes: np.ndarray, repetition: int) -> np.ndarray:
    """For every word a number whose bit ``s`` decides whether a walk moves on from it at step ``s``."""
    return _mixed(hashes + np.uint64(repetition + 1)).astype(np.uint32)


def records(hashes: np.ndarray, run: int, repetition: int) -> np.ndarray:
    """The sampled places of a walk from every word, as one number each.  Walks stop at the last word.

    What a walk writes from some step on depends only on the step and the word
    it stands on, so all walks are worked out together from the last step back.
    """
    places = sampled_places(run, repetition)
    bits = _move_bits(hashes, repetition)[:-1]
    words = hashes.astype(np.uint32)
    record = np.full(len(hashes), run, np.uint32)
    for step in reversed(range(places[-1] + 1)):
        if step < places[-1]:
            moves_on = np.negative(bits >> np.uint32(step) & np.uint32(1))
            record[:-1] ^= (record[1:] ^ record[:-1]) & moves_on
        if step in places:
            record ^= words
            record *= np.uint32(0x9E3779B1)
            record ^= record >> np.uint32(15)
    return record


def walk_moves(hashes: np.ndarray, run: int, repetition: int) -> np.ndarray:
    """How many words on from its start the same walk from every word ends."""
    bits = _move_bits(hashes, repetition)
    start = np.arange(len(hashes))
    at = start
    for step in range(sampled_places(run, repetition)[-1]):
        at = np.minimum(at + (bits[at] >> np.uint32(step) & np.uint32(1)).astype(np.int64), len(hashes) - 1)
    return at - start


@dataclass
class Index:
    """Benchmark items by id with their word hashes, and per run length and repetition the sorted records of their walks.

    ``edits`` and ``shared`` are each item's allowed edits and least number of shared records.
    """

    ids: list[int]
    words: list[np.ndarray]
    different: list[set[int]]
    edits: np.ndarray
    shared: np.ndarray
    tables: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def build_index(ids: list[int], texts: pa.Array) -> Index:
    """Index benchmark items; those without letters or digits are never found."""
    hashes, counts = word_hashes(texts)
    words = np.split(hashes, np.cumsum(counts)[:-1]) if len(counts) else []
    by_run: dict[int, list[int]] = {}
    for item, own in enumerate(words):
        if own.any():
            by_run.setdefault(shared_runs(len(own))[0], []).append(item)
    tables: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for run, items in by_run.items():
        tables[run] = []
        for repetition in range(len(chances(run))):
            parts = []
            for item in items:
                start = np.flatnonzero(np.isin(walk_moves(words[item], run, repetition), [*telling_moves(run)]))
                parts.append((records(words[item], run, repetition)[start], np.full(len(start), item), start))
            record, item, start = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(record, kind="stable")
            tables[run].append((record[order], item[order], start[order]))
    edits = np.array([edits_allowed(len(own)) for own in words], np.int64)
    shared = np.array([records_shared(len(own)) if len(own) else 1 for own in words], np.int64)
    return Index(ids, words, [set(x.tolist()) for x in words], edits, shared, tables)


def edits_within(item: np.ndarray, place: np.ndarray) -> int:
    """Fewest word edits between ``item`` and any run of ``place``, by bit-parallel dynamic programming."""
    size = len(item)
    full = (1 << size) - 1
    where: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    up, down, edits = full, 0, size
    best = edits
    for word in place.tolist():
        match = where.get(word, 0)
        diagonal = match | down
        across = (((match & up) + up) ^ up) | match
        more = down | ~(across | up) & full
        less = up & across
        edits += (more >> (size - 1) & 1) - (less >> (size - 1) & 1)
        best = min(best, edits)
        more, less = more << 1 & full, less << 1 & full
        up = less | ~(diagonal | more) & full
        down = more & diagonal
    return best


def _close_together(doc: np.ndarray, item: np.ndarray, begin: np.ndarray, index: Index) -> np.ndarray:
    """Of shared records, those that start enough of them in one place: rows of text, item and where the item would begin."""
    order = np.lexsort((begin, item, doc))
    doc, item, begin = doc[order], item[order], begin[order]
    last = np.arange(len(doc)) + index.shared[item] - 1
    inside = np.flatnonzero(last < len(doc))
    last = last[inside]
    same = (doc[last] == doc[inside]) & (item[last] == item[inside])
    kept = inside[same & (begin[last] - begin[inside] <= index.edits[item[inside]])]
    return np.stack([doc[kept], item[kept], begin[kept]], axis=1)


def find_passages(texts: pa.Array, index: Index) -> list[list[dict]]:
    """Items found in each text, each once, with its word edits and about where it starts (in words)."""
    out: list[list[dict]] = []
    for part in slices(texts):
        hashes, counts = word_hashes(part)
        ends = np.cumsum(counts)
        candidates = []
        for run, repetitions in index.tables.items() if len(hashes) else ():
            hits = []
            for repetition, (known, item, start) in enumerate(repetitions):
                record = records(hashes, run, repetition)
                maybe = np.zeros(1 << 20, bool)
                maybe[known >> np.uint32(12)] = True
                at = np.flatnonzero(maybe[record >> np.uint32(12)])
                low, high = (np.searchsorted(known, record[at], side) for side in ("left", "right"))
                several = high - low
                at = np.repeat(at, several)
                entry = np.repeat(low - np.cumsum(several) + several, several) + np.arange(several.sum())
                hits.append(np.stack([np.searchsorted(ends, at, side="right"), item[entry], at - start[entry]]))
            candidates.append(_close_together(*np.concatenate(hits, axis=1), index))
        rows: list[list[dict]] = [[] for _ in range(len(part))]
        done: set[tuple[int, int]] = set()
        for doc, item, begin in np.unique(np.concatenate(candidates), axis=0).tolist() if candidates else ():
            if (doc, item) in done:
                continue
            own = index.words[item]
            slack = int(index.edits[item])
            first = ends[doc] - counts[doc]
            place = hashes[max(first, begin - slack) : min(ends[doc], begin + len(own) + slack)]
            # Every different word of the item that the place lacks costs an edit.
            if len(index.different[item].difference(place.tolist())) > slack:
                continue
            edits = edits_within(own, place)
            if edits <= slack:
                done.add((doc, item))
                rows[doc].append({"item_id": index.ids[item], "edits": edits, "first_word": max(0, int(begin - first))})
        out.extend(rows)
    return out


def passages(text: Column, index: Index) -> Column:
    """Benchmark items found in a text, as an array; a null or empty text holds none."""
    table = SparkSession.active().sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("first_word", pa.int32())]))

    @F.arrow_udf("array<struct<item_id bigint, edits int, first_word int>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(find_passages(texts, table.value), kind)

    return search(text)


def benchmark_indexes(benchmark: DataFrame) -> list[Index]:
    """Indexes over ``benchmark`` (``item_id``, ``text``), each of bounded size, that together hold every item."""
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    out = []
    for number in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        out.append(build_index([r[0] for r in rows], pa.array([r[1] for r in rows], pa.large_string())))
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``edits``, ``first_word``."""
    found = None
    for index in benchmark_indexes(benchmark):
        hits = docs.select("doc_id", F.inline(passages(F.col("text"), index)))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("edits"), F.lit(0).alias("first_word")).limit(0)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    for index in benchmark_indexes(benchmark):
        docs = docs.filter(F.size(passages(F.col("text"), index)) == 0)
    return docs


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return contaminated(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
