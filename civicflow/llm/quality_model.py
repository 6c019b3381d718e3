"""Quality classifier trained without hand labels.

Several rough labellers each look at one sign of junk (symbols, capitals,
repeated words, missing function words, ...) and vote junk, clean or nothing.
Their votes overlap and disagree.  Expectation-maximisation over the counts of
all vote patterns in the corpus estimates how each labeller votes on junk and on
clean text, and with that the probability that a pattern means clean text.
Those posteriors are the training labels of a linear scorer over hashed
features of a text's surface, which then judges every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.quality_rules import STOP_WORDS
from civicflow.llm.textarrow import joined_words, slices, split_words

#: Documents that the scorer is fitted on, at most.
SAMPLE = 5_000
KEEP_SCORE = 0.5
FEATURES = 1024
STEPS = 300
#: Bytes by which shares are damped, so that a short text's few characters say little.
SHORT_BYTES = 120
#: Weight of the starting accuracies, as a share of all texts.
PRIOR = 0.02
#: Texts with fewer words get no votes.
LEAST_WORDS = 8

#: Sign, value up to which it votes clean, value from which it votes junk.
LABELLERS = (
    ("symbols", 0.02, 0.2),
    ("exclamations", 0.05, 0.3),
    ("capitals", 0.2, 0.5),
    ("repeats", 0.05, 0.25),
    ("repeats_nearby", 0.1, 0.25),
    ("no_stop_words", 0.9, 0.98),
    ("long_words", 0.02, 0.2),
)

#: Classes of bytes whose sequences describe a text's surface.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", ".", ",", "!?", "|", "#*$%&", "<>{}[]=\\/_")
_KIND = np.full(256, len(_KINDS), np.int64)
for _number, _characters in enumerate(_KINDS):
    _KIND[[ord(c) for c in _characters]] = _number
_KIND[128:] = 0
_N_KINDS = len(_KINDS) + 1
_SLOT = (np.arange(_N_KINDS**3, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(54)).astype(np.int64) % (FEATURES - 2)


@dataclass
class Surface:
    """Shares of each labeller's sign and hashed features, by text; ``n_words`` tells which texts have any."""

    n_words: np.ndarray
    signs: np.ndarray
    features: np.ndarray


def surface(texts: pa.Array) -> Surface:
    """Describe texts (without nulls) by their words and bytes."""
    w = split_words(texts)
    n = len(texts)
    if not len(w.doc):
        return Surface(np.zeros(n), np.zeros((n, len(LABELLERS))), np.zeros((n, FEATURES)))
    buffer, starts, ends = joined_words(w)
    data = np.frombuffer(buffer, np.uint8)[: ends[-1]]
    filled = np.flatnonzero(w.counts)
    sizes = np.zeros(n, np.int64)
    opening = starts[w.first[filled]]
    sizes[filled] = np.diff(opening, append=len(data))
    kind = _KIND[data]
    owner = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(owner * _N_KINDS + kind, minlength=n * _N_KINDS).reshape(n, _N_KINDS)
    words = np.maximum(w.counts, 1)
    coded = w.words.dictionary_encode()
    word = coded.indices.to_numpy()
    stop = pc.is_in(pc.utf8_lower(coded.dictionary), pa.array(STOP_WORDS, coded.dictionary.type)).to_numpy(zero_copy_only=False)
    same, near = np.zeros((2, len(word)), bool)
    same[1:] = (word[1:] == word[:-1]) & (w.doc[1:] == w.doc[:-1])
    near[2:] = (word[2:] == word[:-2]) & (w.doc[2:] == w.doc[:-2])
    per_text = lambda marks: np.bincount(w.doc, weights=marks, minlength=n) / words
    signs = np.stack([
        (kinds[:, 7] + kinds[:, 8]) / words,
        kinds[:, 6] / words,
        kinds[:, 1] / np.maximum(kinds[:, 0] + kinds[:, 1], 1),
        per_text(same),
        per_text(near),
        1 - per_text(stop[word]),
        per_text(ends - starts > 40),
    ], axis=1)
    codes = _SLOT[(kind[:-2] * _N_KINDS + kind[1:-1]) * _N_KINDS + kind[2:]]
    features = np.bincount(owner[:-2] * FEATURES + codes, minlength=n * FEATURES).reshape(n, FEATURES).astype(float)
    features = np.sqrt(features / (sizes + SHORT_BYTES)[:, None])
    weight = w.counts / (w.counts + SHORT_BYTES / 6)
    features[:, -2], features[:, -1] = 4 * weight * signs[:, 3], weight * per_text(stop[word])
    return Surface(w.counts, signs, features)


def votes(found: Surface) -> np.ndarray:
    """Each labeller's vote on each text: 0 nothing, 1 junk, 2 clean."""
    bounds = np.array([x[1:] for x in LABELLERS])
    cast = np.where(found.signs >= bounds[:, 1], 1, np.where(found.signs <= bounds[:, 0], 2, 0))
    return np.where(found.n_words[:, None] >= LEAST_WORDS, cast, 0)


_PLACES = 3 ** np.arange(len(LABELLERS))


def vote_pattern(text: Column) -> Column:
    """The votes on a text as one number."""

    @F.arrow_udf("int")
    def pattern(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([votes(surface(x)) @ _PLACES for x in slices(texts)] or [[]]).astype(np.int32))

    return pattern(text)


def clean_posteriors(counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern means clean text, by expectation-maximisation.

    ``counts[p]`` is the number of texts with pattern ``p``.  A labeller that
    abstains says nothing.  The start, which also counts as ``PRIOR`` of the
    texts, has labellers that miss half the junk but rarely call clean text junk.
    """
    cast = np.arange(len(counts))[:, None] // _PLACES % 3
    is_junk, is_clean = (cast == 1).astype(float), (cast == 2).astype(float)
    start = np.array([[0.5], [0.001]])
    says_junk = np.repeat(start, len(LABELLERS), axis=1)
    share = np.array([0.2, 0.8])
    prior = PRIOR * counts.sum() + 1
    for _ in range(rounds):
        odds = np.log(share) + is_junk @ np.log(says_junk).T + is_clean @ np.log1p(-says_junk).T
        belief = np.exp(odds - odds.max(1, keepdims=True))
        belief /= belief.sum(1, keepdims=True)
        weight = (belief * counts[:, None]).T
        share = (weight.sum(1) + 1) / (counts.sum() + 2)
        says_junk = (weight @ is_junk + prior * start) / (weight @ (is_junk + is_clean) + prior)
    return belief[:, 1]


def fit_scorer(features: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Weights (the last is the bias) of a logistic scorer on soft labels, by accelerated gradient steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    if not len(x):
        return w
    ahead = w.copy()
    for step in range(STEPS):
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - clean) / len(x) + 1e-5 * ahead
        new = ahead - 2.0 * slope
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


def train_scorer(docs: DataFrame) -> np.ndarray:
    """The scorer for ``docs``: votes are counted over all of them, the weights fitted on ``SAMPLE``.

    The sample is the documents with the smallest id hashes.
    """
    counts = np.zeros(3 ** len(LABELLERS), np.int64)
    for row in docs.select(vote_pattern(F.col("text")).alias("p")).groupBy("p").count().collect():
        counts[row["p"]] = row["count"]
    posterior = clean_posteriors(counts)
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")

    @F.arrow_udf("pattern int, features binary")
    def describe(texts: pa.Array) -> pa.Array:
        found = [surface(x) for x in slices(texts)]
        pattern = np.concatenate([votes(x) @ _PLACES for x in found] or [[]]).astype(np.int32)
        rows = [row.astype(np.float16).tobytes() for x in found for row in x.features]
        return pa.StructArray.from_arrays([pa.array(pattern), pa.array(rows, pa.binary())], names=["pattern", "features"])

    sample = texts.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*").toArrow().sort_by("doc_id")
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float16).reshape(-1, FEATURES)
    return fit_scorer(features.astype(np.float32), posterior[sample["pattern"].to_numpy()])


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is clean.  A text without words, or null, scores zero."""
    model = SparkSession.active().sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w, out = model.value, [np.zeros(0)]
        for part in slices(texts):
            found = surface(part)
            out.append(np.where(found.n_words > 0, 1 / (1 + np.exp(-(found.features @ w[:-1] + w[-1]))), 0.0))
        return pa.array(np.concatenate(out))

    return score(text)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every stored document and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = docs.select("doc_id", quality_score(F.col("text"), train_scorer(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= KEEP_SCORE)
