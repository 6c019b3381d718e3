"""Language of a text, by the nearest of several typical profiles per language.

A text's profile is its letter trigrams, weighted by how rare each is in the
corpus (TF-IDF) and scaled to unit length.  The profiles of each language's known
texts are clustered, as prose, lists and shouting differ within one language.  A
text gets the language of the cluster centre closest to it by cosine, unless it is
further away from it than the cluster's own texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.textarrow import slices

UNKNOWN = "und"
FEATURES = 4096
#: Texts of each language that its centres are fitted on, at most, and the number of centres.
SAMPLE = 400
CENTRES = 4
ROUNDS = 12
#: A text is rejected this many times further from a centre than the furthest of the centre's own texts.
REJECT_FACTOR = 1.25

#: Texts profiled at once.
ROWS = 256
#: ASCII letters and all other bytes of letters beyond ASCII count as they are, the rest as a space.
_LETTER = np.full(256, ord(" "), np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
#: A trigram's slot is the sum of one number for each of its bytes and their places.
_PLACES = np.random.default_rng(7).integers(0, FEATURES, (3, 256)).astype(np.int32)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each trigram slot occurs in each text (without nulls), in lower case."""
    edge = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(edge, pc.utf8_lower(texts), edge, pa.scalar("", texts.type))
    ends = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset : padded.offset + len(padded) + 1]
    data = _LETTER[np.frombuffer(padded.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
    slots = (_PLACES[0][data[:-2]] + _PLACES[1][data[1:-1]] + _PLACES[2][data[2:]]) % FEATURES
    # A trigram counts if its middle is a letter, which also keeps texts apart.
    used = data[1:-1] != ord(" ")
    owner = np.repeat(np.arange(len(texts)) * FEATURES, np.diff(ends))[1:-1]
    return np.bincount((owner + slots)[used], minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)


def counted(texts: pa.Array) -> Iterator[np.ndarray]:
    """:func:`trigram_counts` of a text column, some texts at a time; null is empty."""
    for part in slices(texts):
        for start in range(0, len(part), ROWS):
            yield trigram_counts(part.slice(start, ROWS))


def profiles(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; all zero for a text without letters."""
    weighted = counts.astype(np.float32) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def trigram_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every trigram slot over all texts of ``docs``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, texts = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for counts in counted(batch.column(0)):
                holding += (counts > 0).sum(axis=0)
                texts += len(counts)
        rows = np.append(holding, texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(rows)], names=["slot", "texts"])

    held = np.zeros(FEATURES + 1)
    for row in docs.select("text").mapInArrow(tally, "slot bigint, texts bigint").groupBy("slot").agg(F.sum("texts").alias("n")).collect():
        held[row["slot"]] = row["n"]
    return (1 + np.log((1 + held[-1]) / (1 + held[:-1]))).astype(np.float32)


def cluster(vectors: np.ndarray, centres: int = CENTRES) -> tuple[np.ndarray, np.ndarray]:
    """Unit centres of unit vectors by spherical k-means, and the distance of each centre's furthest vector.

    The first centre starts at the vector nearest to the mean and each further
    one at the vector furthest from those before.
    """
    nearest = vectors @ vectors.mean(axis=0)
    chosen = [int(nearest.argmax())]
    nearest = vectors @ vectors[chosen[0]]
    while len(chosen) < centres and nearest.min() < 0.999:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    middle = vectors[chosen]
    for _ in range(ROUNDS):
        own = (vectors @ middle.T).argmax(axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) if (own == k).any() else middle[k] for k in range(len(middle))])
        middle = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    near = vectors @ middle.T
    own = near.argmax(axis=1)
    reach = [1 - near[own == k, k].min() if (own == k).any() else 0.0 for k in range(len(middle))]
    return middle, np.array(reach)


@dataclass
class Languages:
    """The fitted model: trigram rarity, and each centre's language, vector and rejection distance."""

    rarity: np.ndarray
    names: list[str]
    centres: np.ndarray
    limits: np.ndarray


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> Languages:
    """Fit the model on ``docs`` (``doc_id``, ``text``, ``lang``), ignoring rows without text or language.

    Trigram rarity is counted over all rows.  The centres of each language are
    fitted on its ``sample`` rows with the smallest id hashes, each language in
    a task of its own.  Without any usable row, every text stays unknown.
    """
    known = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rarity = trigram_rarity(known)
    # Thrice the sample by hash, so that a language with very many texts sends no more rows than any other.
    share = known.groupBy("lang").agg((3.0 * sample / F.count(F.lit(1))).alias("share"))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    by_hash = Window.partitionBy("lang").orderBy(drawn, "doc_id")
    picked = known.select("doc_id", "lang").join(F.broadcast(share), "lang").filter(drawn <= F.col("share")).withColumn(
        "nth", F.row_number().over(by_hash)
    ).filter(F.col("nth") <= sample)
    table = known.sparkSession.sparkContext.broadcast(rarity)

    @F.arrow_udf("binary")
    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([v.tobytes() for c in counted(texts) for v in profiles(c, table.value)], pa.binary())

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("profile", "ascending")])
        vectors = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.float32).reshape(-1, FEATURES)
        centres, reach = cluster(vectors)
        return pa.table({
            "lang": [rows["lang"][0].as_py()] * len(centres), "centre": [c.astype(np.float32).tobytes() for c in centres],
            "reach": reach.astype(float),
        })

    # At most ``sample`` ids a language, so texts stay where they are.
    ids = F.broadcast(picked.select("doc_id", "lang").distinct())
    rows = known.join(ids, ["doc_id", "lang"], "left_semi").select("doc_id", "lang", profile("text").alias("profile"))
    found = rows.groupBy("lang").applyInArrow(fit, "lang string, centre binary, reach double").toArrow()
    found = found.sort_by([("lang", "ascending"), ("centre", "ascending")])
    centres = np.frombuffer(b"".join(found["centre"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return Languages(rarity, found["lang"].to_pylist(), centres, found["reach"].to_numpy() * REJECT_FACTOR)


def language_of(text: Column, model: Languages) -> Column:
    """``lang``, ``score`` (cosine to the nearest centre, 0 to 1) and ``rejected`` of a text.

    A null text, or one without a letter, has language ``und``, score zero and
    is rejected.  A rejected text further away than any known one still names
    the nearest language, so that the caller decides.  At equal distance the
    first language by name wins.
    """
    known = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        m = known.value
        names, scores, far = [], [np.zeros(0)], [np.zeros(0, bool)]
        for counts in counted(texts):
            if not m.names:
                names += [UNKNOWN] * len(counts)
                scores.append(np.zeros(len(counts)))
                far.append(np.ones(len(counts), bool))
                continue
            near = profiles(counts, m.rarity) @ m.centres.T
            best = near.argmax(axis=1)
            score = np.clip(near[np.arange(len(near)), best].astype(float), 0, 1)
            names += [m.names[k] for k in best]
            scores.append(score)
            far.append(1 - score > m.limits[best])
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(far))],
            names=["lang", "score", "rejected"],
        )

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose language is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every stored document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
