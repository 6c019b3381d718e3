"""Toxic spans and scores from a linear-chain conditional random field.

Only whole documents carry labels, so word labels come first: a word or word
beginning counts as toxic when nearly all sampled documents that hold it are
labelled toxic, with enough of them to rule out chance.  A two-state chain is
then trained on runs of words labelled that way.  At scoring time its
forward-backward marginals give every word of a text a probability; the
highest is the document's score, and words above one half are returned with
their offsets.

Texts of a batch are laid end to end and swept as one chain that forgets at
each text's start, in blocks side by side, so long texts cost no more per word
than short ones.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.textarrow import slices, split_words

#: Labelled documents that the model is fitted on, at most, by label.
TOXIC_SAMPLE = 2_000
CLEAN_SAMPLE = 3_000
REJECT_SCORE = 0.7
#: Squared normal quantile of the lower confidence bound on a feature's share of toxic documents.
BOUND = 5.4
#: Words in a training run, and runs with and without toxic words that are trained on at most.
RUN = 24
RUNS = 3_000
STEPS = 100
#: Triples of least hashes that copies are looked for with; of texts that share half their words, 199 in 200 are found.
COPY_TESTS = 40

_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class Chain:
    """Log-odds of the toxic state by word feature, the bias, and log transition weights [from, to]."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -12.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))


def word_features(word: str) -> tuple[str, str, str]:
    """A word's letters in lower case, and its first five and four letters."""
    letters = _NOT_LETTERS.sub("", word).lower()
    return f"={letters}", f"5{letters[:5]}", f"4{letters[:4]}"


def _sweep(steps: np.ndarray) -> np.ndarray:
    """Normalised row vectors v[t] = v[t-1] @ steps[t] of a chain of 2x2 matrices, from even odds.

    Blocks of the chain are multiplied out side by side, then joined.
    """
    n = len(steps)
    size = max(1, int(n**0.5))
    blocks = -(-n // size)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(2), (blocks * size - n, 2, 2))])
    m = np.ascontiguousarray(padded.reshape(blocks, size, 2, 2).transpose(1, 2, 3, 0))

    def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = a[:, 0, None] * b[None, 0] + a[:, 1, None] * b[None, 1]
        return out / out.sum((0, 1))

    whole = np.repeat(np.eye(2)[:, :, None], blocks, axis=2)
    for t in range(size):
        whole = times(whole, m[t])
    start = np.empty((1, 2, blocks))
    v = np.array([0.5, 0.5])
    for b in range(blocks):
        start[0, :, b] = v
        v = v @ whole[:, :, b]
        v /= v.sum()
    out = np.empty((size, 2, blocks))
    for t in range(size):
        start = times(start, m[t])
        out[t] = start[0]
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def marginals(odds: np.ndarray, opens: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of the toxic state at each word.

    ``odds`` are the words' log-odds; ``opens`` marks the words that begin a text.
    """
    if not len(odds):
        return np.zeros(0)
    p = 1 / (1 + np.exp(-odds))
    emit = np.stack([1 - p, p], axis=1)
    move = np.where(opens[:, None, None], 1.0, np.exp(moves)[None])
    steps = move * emit[:, None, :]
    ahead = _sweep(steps)
    back = np.full((len(odds), 2), 0.5)
    if len(odds) > 1:
        back[:-1] = _sweep(steps[:0:-1].transpose(0, 2, 1))[::-1]
    both = ahead * back
    return both[:, 1] / both.sum(1)


def toxic_features(words: list[tuple[str, ...]], word: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> set[str]:
    """Features whose documents are toxic beyond chance: whole words first, then beginnings.

    A beginning is judged by the words that nothing longer has settled, so
    one toxic word doesn't taint others that begin like it.

    ``words`` has the features of each distinct word; ``word`` and ``doc``
    give the distinct word and the document of each occurrence, and
    ``toxic`` the label of each document.
    """
    found: set[str] = set()
    threshold = (1 + toxic.mean()) / 2
    for kind in range(3):
        coded = pa.array([w[kind] for w in words]).dictionary_encode()
        names, number = np.array(coded.dictionary.to_pylist(), dtype=object), coded.indices.to_numpy()
        pairs = np.unique(doc.astype(np.int64) * len(names) + number[word])
        owner, name = np.divmod(pairs, max(len(names), 1))
        total = np.maximum(np.bincount(name, minlength=len(names)), 1)
        share = np.bincount(name, weights=toxic[owner], minlength=len(names)) / total
        spread = np.sqrt(BOUND * share * (1 - share) / total + BOUND**2 / (4 * total**2))
        low = (share + BOUND / (2 * total) - spread) / (1 + BOUND / total)
        telling = (low > threshold) & np.array([len(x) > 3 for x in names], bool)
        found.update(names[telling])
        open_words = ~telling[number[word]]
        word, doc = word[open_words], doc[open_words]
    return found


def first_of_copies(word: np.ndarray, doc: np.ndarray, n_docs: int, seed: int = 7) -> np.ndarray:
    """Marks the documents that share few of their words with any earlier one.

    Copies of one toxic text would make each of its words look toxic.  They
    are found by triples of least word hashes, among words that few documents
    hold.
    """
    pairs = np.unique(doc.astype(np.int64) * (word.max() + 1) + word)
    owner, name = np.divmod(pairs, word.max() + 1)
    spread = np.bincount(name)
    rare = spread[name] <= max(2, n_docs // 10)
    owner, name = owner[rare], name[rare]
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    keep = np.ones(n_docs, bool)
    if not len(begins):
        return keep
    rng = np.random.default_rng(seed)
    for _ in range(COPY_TESTS):
        least = [np.minimum.reduceat(rng.permutation(len(spread))[name], begins) for _ in range(3)]
        first = np.unique((least[0] * len(spread) + least[1]) * len(spread) + least[2], return_index=True)[1]
        copy = np.ones(len(begins), bool)
        copy[first] = False
        keep[owner[begins[copy]]] = False
    return keep


def fit_chain(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> Chain:
    """Train the chain on labelled texts.  Without enough toxic texts to tell any word, nothing is toxic."""
    w = split_words(pc.fill_null(texts.cast(pa.large_string()), ""))
    if not len(w.doc) or not toxic.any() or toxic.all():
        return Chain()
    coded = w.words.dictionary_encode()
    word = coded.indices.to_numpy()
    features = [word_features(x) for x in coded.dictionary.to_pylist()]
    single = first_of_copies(word, w.doc, len(toxic))[w.doc]
    telling = toxic_features(features, word[single], w.doc[single], toxic.astype(float))
    positive = np.array([any(f in telling for f in x) for x in features])
    if not positive.any():
        return Chain()
    tagged = (positive[word] & toxic[w.doc].astype(bool)).astype(float)
    names = {f: i for i, f in enumerate(sorted(telling))}
    columns = np.array([[names.get(f, len(names)) for f in x] for x in features])

    rng = np.random.default_rng(seed)
    size = min(RUN, len(word))
    runs = np.arange(0, len(word) - size + 1, size)[:, None] + np.arange(size)
    hot = tagged[runs].any(1)
    runs = runs[np.concatenate([rng.permutation(np.flatnonzero(hot == x))[:RUNS] for x in (True, False)])]
    opens = np.ones(runs.shape, bool)
    opens[:, 1:] = w.doc[runs[:, 1:]] != w.doc[runs[:, :-1]]
    used = columns[word[runs.ravel()]]
    # Half the words with a toxic beginning are trained by that alone, as words not seen before will be scored.
    known = (used[:, 1:] < len(names)).any(1)
    used[known & (rng.random(len(used)) < 0.5), 0] = len(names)
    truth, opens = tagged[runs].ravel(), opens.ravel()
    theta, bias, moves = np.zeros(len(names) + 1), -2.0, np.zeros((2, 2))
    speed = [np.full(len(theta), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    inner = ~opens[1:]
    state = np.stack([1 - truth, truth], axis=1)
    seen_moves = state[:-1][inner].T @ state[1:][inner]
    for _ in range(STEPS):
        odds = theta[used].sum(1) + bias
        p = marginals(odds, opens, moves)
        miss = truth - p
        soft = np.stack([1 - p, p], axis=1)
        steps = [
            np.bincount(used.ravel(), weights=np.repeat(miss, 3), minlength=len(theta)) - 0.01 * theta,
            miss.sum(),
            seen_moves - soft[:-1][inner].T @ soft[1:][inner] - moves,
        ]
        steps[0][-1] = 0
        speed = [s + g * g for s, g in zip(speed, steps)]
        theta = theta + 0.5 * steps[0] / np.sqrt(speed[0])
        bias += 0.5 * steps[1] / np.sqrt(speed[1])
        moves = moves + 0.1 * steps[2] / np.sqrt(speed[2])
    return Chain({f: float(theta[i]) for f, i in names.items() if theta[i]}, float(bias), moves)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``.  Of each label the documents
    with the smallest id hashes are taken, so the same rows give the same model.
    """
    known = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = None
    for label, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE)):
        own = known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        picked = own if picked is None else picked.unionByName(own)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic")


def _tag(texts: pa.Array, chain: Chain) -> pa.Array:
    """Score and toxic spans of each text."""
    scores, spans = [], []
    for part in slices(texts):
        w = split_words(part)
        coded = w.words.dictionary_encode()
        get = chain.weights.get
        odds = np.array([sum(get(f, 0.0) for f in word_features(x)) for x in coded.dictionary.to_pylist()] or [0.0])
        opens = np.ones(len(w.doc), bool)
        opens[1:] = w.doc[1:] != w.doc[:-1]
        p = marginals(odds[coded.indices.to_numpy()] + chain.bias, opens, chain.moves)
        score = np.zeros(len(part))
        np.maximum.at(score, w.doc, p)
        scores.append(score)
        found: list[list[dict]] = [[] for _ in range(len(part))]
        hits = np.flatnonzero(p > 0.5)
        for row in np.unique(w.doc[hits]):
            at = [m.span() for m in re.finditer("[^\x20\x09-\x0d]+", part[int(row)].as_py())]
            for i in hits[w.doc[hits] == row]:
                a, b = at[i - w.first[row]]
                found[row].append({"start": a, "end": b, "probability": float(p[i])})
        spans.extend(found)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(scores) if scores else np.zeros(0)), pa.array(spans, kind)], names=["score", "spans"]
    )


def toxic_spans(text: Column, chain: Chain) -> Column:
    """``score`` (0 to 1) and ``spans`` (character offsets and probability of each toxic word) of a text.

    A text without words, or null, scores zero.
    """
    model = SparkSession.active().sparkContext.broadcast(chain)

    @F.arrow_udf("score double, spans array<struct<start int, end int, probability double>>")
    def tag(texts: pa.Array) -> pa.Array:
        return _tag(texts, model.value)

    return tag(text)


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def trained_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain fitted on the documents that are not held out.

    One task takes the bounded sample and trains; only the weights reach the driver.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            rows = pa.Table.from_batches(parts).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
            chain = fit_chain(rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(int))
            yield pa.record_batch({"chain": pa.array([pickle.dumps(chain)], pa.binary())})

    sample = labelled_sample(docs, labels.filter(~held_out(F.col("doc_id"))))
    fitted = sample.repartition(1).mapInArrow(fit, "chain binary").collect()
    return pickle.loads(fitted[0]["chain"]) if fitted else Chain()


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every stored document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    chain = trained_chain(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxic_spans(F.col("text"), chain)["score"].alias("score")
    ).withColumn("predicted", (F.col("score") >= REJECT_SCORE).cast("int"))
