"""English term index over report text, and term search through it."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions import porter

# A token is a run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_PY_TOKEN = re.compile(r"[^\W_]+", re.UNICODE)


def english_stop_words() -> list[str]:
    """Spark ML's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


@F.pandas_udf(T.StringType())
def stem_terms(words: pd.Series) -> pd.Series:
    """Porter stems of a batch of lower-case words (memoised per worker)."""
    return words.map(porter.stem)


def text_index(df: DataFrame, fields: Iterable[str] = ("description", "address"), id_col: str = "id") -> DataFrame:
    """Postings ``(id, field, term, positions)`` of each text field; NULL text is empty.

    Text is lower-cased and split into letter-and-digit runs; positions
    count every word from 1, stop words included, and stop words then
    leave the index.  Terms are Porter stems.  Stemming runs as an
    Arrow-batched pandas UDF on the tokens themselves, so no vocabulary
    join (and no shuffle on a hot word) is needed; grouping per document
    and term is bounded by the document's length.
    """
    fields = list(fields)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f), F.lit("")).alias("text"))
                      for f in fields])
    docs = df.select(F.col(id_col).alias("id"), F.explode(pairs).alias("_d")).select("id", "_d.field", "_d.text")
    words = F.regexp_extract_all(F.lower(F.col("text")), F.lit(TOKEN_PATTERN), 0)
    tokens = docs.select("id", "field", F.posexplode(words).alias("pos", "word"))
    stops = english_stop_words()
    tokens = tokens.filter(~F.col("word").isin(*stops)).withColumn("term", stem_terms(F.col("word")))
    return tokens.groupBy("id", "field", "term").agg(
        F.array_sort(F.collect_list((F.col("pos") + 1).cast("int"))).alias("positions")
    )


def query_terms(text: str) -> list[str]:
    """Index terms of a search string: tokens, minus stop words, stemmed, distinct."""
    stops = set(english_stop_words())
    out: list[str] = []
    for word in _PY_TOKEN.findall(text.lower()):
        if word not in stops:
            term = porter.stem(word)
            if term not in out:
                out.append(term)
    return out


def search(index: DataFrame, query: str, fields: Iterable[str] | None = None) -> DataFrame:
    """Ids whose text in one field contains every term of ``query``.

    Returns ``(id, fields)``: the fields that matched.  Postings are
    filtered to the query's terms, counted per document and field (a
    grouped count with partial aggregation), and kept when all terms occur.
    """
    terms = query_terms(query)
    if not terms:
        return index.sparkSession.createDataFrame([], "id string, fields array<string>")
    hits = index.filter(F.col("term").isin(*terms))
    if fields is not None:
        hits = hits.filter(F.col("field").isin(*list(fields)))
    full = hits.groupBy("id", "field").agg(F.count_distinct("term").alias("n")).filter(F.col("n") == len(terms))
    return full.groupBy("id").agg(F.array_sort(F.collect_set("field")).alias("fields"))
