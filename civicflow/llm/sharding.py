"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table whose size
is prime.  Shards take turns, each claiming its most preferred slot still
free, until the table is full.  All shards then own nearly the same number of
slots, and adding or removing a shard moves little besides the slots it gains
or loses.  Placing a document is one hash and one lookup in the broadcast
table, so no document is shuffled to find its shard.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime; with up to a few hundred shards their shares differ by under one percent.
TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: list[str] | tuple[str, ...], size: int = TABLE_SIZE) -> list[int]:
    """Slot to index in ``shards``.  The order in which shards are listed does not matter.

    Raises on an empty or repeating list, a size below the number of shards,
    or a size that is not prime (a preference order would miss slots).
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be named once each, and there must be one at least")
    if size < len(shards) or size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime no smaller than the number of shards")
    order = sorted(range(len(shards)), key=lambda i: shards[i])
    offset = {i: xxhash.xxh64_intdigest(shards[i], 1) % size for i in order}
    step = {i: xxhash.xxh64_intdigest(shards[i], 2) % (size - 1) + 1 for i in order}
    owner = [-1] * size
    taken = 0
    while True:
        for i in order:
            slot = offset[i]
            while owner[slot] >= 0:
                slot = (slot + step[i]) % size
            owner[slot] = i
            offset[i] = (slot + step[i]) % size
            taken += 1
            if taken == size:
                return owner


def assign_shards(
    docs: DataFrame, key: Column, shards: list[str] | tuple[str, ...] = SHARDS, size: int = TABLE_SIZE
) -> DataFrame:
    """``docs`` with ``shard``, the name of the shard that the key's hash falls to.

    Equal keys share a shard; null keys are spread over none and go to the
    shard of the null hash.  An existing column ``shard`` is replaced.  The
    broadcast table has ``size`` rows whatever the data's size.
    """
    session = docs.sparkSession
    rows = [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, size))]
    table = session.createDataFrame(rows, "_slot int, shard string")
    slotted = docs.drop("shard").withColumn("_slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    return slotted.join(F.broadcast(table), "_slot").drop("_slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every stored document, keyed by document id so that no source overfills one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return assign_shards(docs.select("doc_id", "source", F.octet_length("text").alias("n_bytes")), F.col("doc_id"))
