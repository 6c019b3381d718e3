"""A stored term index over report text that is kept current report by report.

Postings lie in files by term: a hash of the term picks the partition, and within
its files rows are sorted by term, so a search reads the parts of the files that
hold its own terms.  New and changed reports add postings in a change of their own.
The old postings of a changed report stay in their files and are passed over, until
the partition is rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.operators import text
from civicflow.session import cut_lineage
from civicflow.sources.versions import Store

FIELDS = ("description", "address")
#: Partitions of the postings, by term, and of the indexed reports, by id.
TERM_PARTS, REPORT_PARTS = 64, 16
#: Changes to a partition after which it is rewritten without outdated postings.
COMPACT_AFTER = 16

_POSTINGS = T.StructType().add("id", "string").add("field", "string").add("term", "string").add(
    "positions", T.ArrayType(T.IntegerType())
).add("change", "long").add("part", "integer")
_REPORTS = T.StructType().add("id", "string").add("content", "long").add("change", "long").add("part", "integer")


def open_index(spark: SparkSession, path: str) -> Store:
    """The index at ``path``, which may be empty."""
    return Store(
        spark, path, {"postings": (_POSTINGS, "part"), "reports": (_REPORTS, "part"), "changed": (_REPORTS, "part")},
        keys={"reports": "id"}, order={"postings": ["term", "id"]},
    )


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def update_index(index: Store, reports: DataFrame) -> int:
    """Bring the index up to date with ``reports`` (``id``, ``description``, ``address``); returns how many were new or changed.

    Reports whose text is indexed already cost no more than a comparison of
    hashes.  Reports that aren't given stay as they are.  Of repeated rows with
    one id, the one with the largest text hash counts.  A null text is empty and
    a row without an id left out.
    """
    number = index.version() + 1
    content = F.xxhash64(*[F.coalesce(F.col(f), F.lit("")) for f in FIELDS])
    given = reports.filter(F.col("id").isNotNull()).select("id", *FIELDS, content.alias("content"))
    given = given.groupBy("id").agg(F.max_by(F.struct(*FIELDS, "content"), "content").alias("r")).select("id", "r.*")
    known = index.holding("reports", given).groupBy("id").agg(F.max_by("content", "change").alias("old"))
    fresh = given.join(known, "id", "left").filter(~F.col("old").eqNullSafe(F.col("content"))).transform(cut_lineage)
    count = fresh.count()
    if count:
        rows = fresh.withColumns({"change": F.lit(number).cast("long"), "part": _part(F.col("id"), REPORT_PARTS)})
        postings = text.text_index(fresh, FIELDS).withColumns(
            {"change": F.lit(number).cast("long"), "part": _part(F.col("term"), TERM_PARTS)}
        )
        index.change().append("postings", postings).append("reports", rows).append(
            "changed", rows.filter(F.col("old").isNotNull())
        ).publish()
    return count


def postings(index: Store, terms: Iterable[str] | None = None) -> DataFrame:
    """Current postings ``(id, field, term, positions)``, of all terms or of the given ones only."""
    rows = index.read("postings")
    if terms is not None:
        terms = list(terms)
        wanted = index.spark.range(1).select(F.explode(F.array(*map(F.lit, terms))).alias("t")).select(_part(F.col("t"), TERM_PARTS))
        rows = rows.filter(F.col("part").isin([r[0] for r in wanted.collect()]) & F.col("term").isin(terms))
    return _current(index, rows).select("id", "field", "term", "positions")


def _current(index: Store, rows: DataFrame) -> DataFrame:
    """``rows`` of the postings without those that a later change of their report has outdated."""
    last = index.read("changed").groupBy("id").agg(F.max("change").alias("_last"))
    return rows.join(last, "id", "left").filter(F.col("_last").isNull() | (F.col("change") >= F.col("_last"))).drop("_last")


def search(index: Store, query: str) -> DataFrame:
    """Ids of the reports that hold every term of ``query`` in one field, with those fields."""
    terms = text.query_terms(query)
    return text.search(postings(index, terms or [""]), query)


def compact_index(index: Store, most: int = COMPACT_AFTER) -> int:
    """Rewrite the partitions that over ``most`` changes have added to, without outdated postings; returns their number."""
    change = index.change()
    parts = [int(p.removeprefix("part=")) for p, own in change.layout.get("postings", {}).items() if len(own) > most]
    if parts:
        rows = change.read("postings").filter(F.col("part").isin(parts))
        change.replace("postings", _current(index, rows), parts).publish()
    return len(parts)
