"""Token counts of texts, computed where the texts are.

A tokenizer never merges across a single space, so a text's count is the sum
over its space-led pieces.  Piece lengths come from two tiers: a compact table
of frequent pieces, made from the tokenizer's own vocabulary (which lists the
words that text uses most) and broadcast, and a cache in each worker for
whatever the table misses.  Only pieces that neither knows are encoded, and no
piece is ever shuffled.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.textarrow import slices
from civicflow.llm.vocabularies import encode_pieces, read_definition, spaced_pieces, tokenizer_from, trim_cache

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

_caches: dict[str, dict[str, int]] = {}


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token count of each vocabulary entry that is a plain word with its leading space."""
    tok = tokenizer_from(definition)
    words = [" " + x[1:] for x in tok.get_vocab() if re.fullmatch("Ġ[A-Za-z]+", x)]
    return {w: len(e.ids) for w, e in zip(words, tok.encode_batch(words, add_special_tokens=False))}


def count_tokens(texts: pa.Array, definition: str, frequent: dict[str, int]) -> pa.Array:
    """Tokens of each text without begin or end tokens; a null text has none."""
    tok = tokenizer_from(definition)
    cache = _caches.setdefault(definition, {})
    out: list[int] = []
    for part in slices(texts):
        cut = [spaced_pieces(x) for x in part.to_pylist()]
        seen = set().union(*cut)
        fresh = [x for x in seen if x not in cache and x not in frequent]
        cache.update(zip(fresh, (len(ids) // 4 for ids in encode_pieces(tok, fresh))))
        lengths = {x: frequent[x] if x in frequent else cache[x] for x in seen}
        out.extend(sum(map(lengths.__getitem__, row)) for row in cut)
        trim_cache(cache, fresh)
    return pa.array(np.array(out, np.int64))


def token_count(text: Column, definition: str) -> Column:
    """Token count of a text column under the tokenizer with this JSON definition."""
    session = SparkSession.active()
    table = session.sparkContext.broadcast((definition, frequent_lengths(definition)))

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        return count_tokens(texts, *table.value)

    return tokens(text)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every stored document in bytes and tokens, and whether it exceeds the token limit."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text, read_definition(VOCABULARY)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
