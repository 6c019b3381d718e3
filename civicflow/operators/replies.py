"""Language-model replies kept by what was asked, so that the same prompt isn't sent again."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.timefn import as_utc, ts_lit
from civicflow.session import cut_lineage
from civicflow.sources.versions import Store

#: Days after which a reply is asked for anew.
KEEP_DAYS = 30
PARTS = 16

_REPLIES = T.StructType().add("prompt", "string").add("model", "string").add("source", "string").add("raw", "string").add(
    "replied_at", "timestamp"
).add("part", "integer")


def open_replies(spark: SparkSession, path: str) -> Store:
    """The store of replies at ``path``, which may be empty."""
    return Store(spark, path, {"replies": (_REPLIES, "part")}, keys={"replies": "prompt"})


def prompt_key(*parts: Column) -> Column:
    """A hash of everything that a prompt is made of; prompts are equal only when all parts are, to the character."""
    return F.sha2(F.to_json(F.array(*parts)), 256)


def keep_replies(store: Store, replies: DataFrame, model: str, replied_at: str | datetime) -> None:
    """Store ``replies`` (``prompt`` key, ``source``, ``raw``) of a model version; those stored already are left out."""
    rows = replies.select("prompt", "source", "raw").withColumns({
        "model": F.lit(model), "replied_at": ts_lit(replied_at), "part": F.pmod(F.xxhash64("prompt"), F.lit(PARTS)).cast("int"),
    }).transform(cut_lineage)
    same = ["prompt", "model", "source", "replied_at"]
    store.change().append("replies", rows.join(store.holding("replies", rows).select(*same), same, "left_anti")).publish()


def find_replies(
    store: Store, prompts: DataFrame, model: str, as_of: str | datetime, keep_days: int = KEEP_DAYS
) -> DataFrame:
    """``(prompt, source, raw)`` for each key of ``prompts`` that a model version answered in the last ``keep_days``.

    Of several replies to a prompt the one with the smallest ``source`` counts.
    Only stored changes that may hold the prompts are read.
    """
    end = as_utc(as_of)
    fresh = F.col("replied_at").between(ts_lit(end - timedelta(days=keep_days)), ts_lit(end))
    held = store.holding("replies", prompts).filter((F.col("model") == model) & fresh)
    return held.join(prompts.select("prompt").distinct(), "prompt", "left_semi").groupBy("prompt").agg(
        F.min_by(F.struct("source", "raw"), "source").alias("_r")
    ).select("prompt", "_r.source", "_r.raw")
