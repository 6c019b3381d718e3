"""Language profiles: held-out accuracy on the stored documents, and odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicflow.llm import language


def test_held_out_documents_get_their_language(spark, sf001):
    known = spark.read.parquet(os.path.join(sf001, "documents.parquet")).filter("lang is not null").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).join(known, "doc_id").filter("held_out").toPandas()
    assert len(rows) > 200 and (rows.lang == rows.lang_pred).mean() > 0.98
    assert rows.score.between(0, 1).all() and rows.rejected.mean() < 0.05


#: Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["ße", "öx", "üd"], "cc": ["дом", "лес", "мир"]}


def made_up_text(lang, seed, n=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def known(spark):
    rows = [(i, made_up_text(lang, i), lang, "x") for i, lang in enumerate([*SYLLABLES] * 20)]
    odd = [(900, None, "aa", "x"), (901, "123 !!", "bb", "x"), (902, "no language", None, "x"), (0, made_up_text("aa", 0), "aa", "y")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")


def test_odd_texts_have_defined_languages(spark, known):
    texts = [None, "", " \n", "42 — 17 %!", "k", "KALOMI LOKA!", made_up_text("cc", 999, 20000), "qqq www zzz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language.learn_languages(known)
    assert set(model.names) == set(SYLLABLES)
    got = {r.doc_id: r.found for r in docs.select("doc_id", language.language_of(F.col("text"), model).alias("found")).collect()}
    assert [got[i].lang for i in range(4)] == ["und"] * 4
    assert all(got[i].lang in SYLLABLES for i in range(4, 8))
    assert (got[5].lang, got[6].lang) == ("aa", "cc") and not got[6].rejected
    assert got[7].rejected and got[7].score < 0.5


def test_nothing_to_learn_from_leaves_texts_unknown(spark, known):
    model = language.learn_languages(known.limit(0))
    got = known.select(language.language_of(F.col("text"), model).alias("found")).select("found.*").distinct().collect()
    assert [tuple(r) for r in got] == [("und", 0.0, True)]


def test_trigrams_match_a_plain_count():
    texts = ["Ab, ab!", "", "éé 7 x", "  a  "]
    got = language.trigram_counts(pa.array(texts, pa.large_string()))
    for text, row in zip(texts, got):
        data = [b if b >= 128 or chr(b).isalpha() else 32 for b in f" {text.lower()} ".encode()]
        want = np.zeros(language.FEATURES, int)
        for a, b, c in zip(data, data[1:], data[2:]):
            if b != 32:
                want[(language._PLACES[0][a] + language._PLACES[1][b] + language._PLACES[2][c]) % language.FEATURES] += 1
        assert (row == want).all()


def test_clusters_separate_directions():
    rng = np.random.default_rng(1)
    axes = np.eye(8)[:3]
    vectors = np.repeat(axes, 20, axis=0) + rng.normal(0, 0.05, (60, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centres, reach = language.cluster(vectors, 3)
    assert sorted((centres @ axes.T).argmax(axis=1)) == [0, 1, 2] and (reach < 0.1).all()
    assert len(language.cluster(np.repeat(axes[:1], 5, axis=0), 3)[0]) == 1
