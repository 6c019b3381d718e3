"""Retention and snapshot jobs over stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.timefn import as_utc
from civicflow.sources.versions import Store


def cutoff_month(as_of: str | datetime, keep_months: int = 24) -> str:
    """``yyyy_MM`` of ``as_of`` minus ``keep_months`` months; older months are archived."""
    t = as_utc(as_of)
    months = t.year * 12 + (t.month - 1) - keep_months
    return f"{months // 12:04d}_{months % 12 + 1:02d}"


def rotation_plan(reports: DataFrame, as_of: str | datetime, keep_months: int = 24) -> DataFrame:
    """Rows per ``report_month`` and whether the month goes to the archive or stays live."""
    cut = cutoff_month(as_of, keep_months)
    return reports.groupBy("report_month").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "destination", F.when(F.col("report_month") < F.lit(cut), F.lit("archive")).otherwise(F.lit("live"))
    )


MANIFEST_SCHEMA = "table_name string, snapshot_at timestamp, rows long"
#: Parts of a table, by hash of its first column, that are compared and written on their own.
SNAPSHOT_PARTS = 16


def _snapshot_store(spark: SparkSession, root: str, schemas: dict[str, T.StructType]) -> Store:
    parted = {name: (T.StructType([*s.fields, T.StructField("part", T.IntegerType())]), "part") for name, s in schemas.items()}
    return Store(spark, root, parted)


def _stamp(as_of: str | datetime) -> str:
    return as_utc(as_of).isoformat()


def export_snapshot(
    tables: dict[str, DataFrame], root: str, as_of: str | datetime, keep_days: int = 30
) -> tuple[DataFrame, DataFrame]:
    """Keep a dated copy of each table in the store at ``root``; read it with :func:`read_snapshot`.

    Each part of a table has a row count and a sum of its rows' hashes.  Only
    parts in which these differ from the last copy are written; the others
    are the same files as before.  A rerun for the same ``as_of`` replaces that
    copy.  Returns ``(written, expired)``: a row per table of this copy, and of
    copies older than ``keep_days`` before ``as_of``.  Expired copies are
    reported, not removed: their files were written by earlier runs, and
    removing them is left to the storage's lifecycle rules.
    """
    spark = next(iter(tables.values())).sparkSession
    store = _snapshot_store(spark, root, {name: df.schema for name, df in tables.items()})
    change = store.change()
    copies, contents = store.note("copies") or {}, store.note("contents") or {}
    rows = {}
    for name, df in tables.items():
        parted = df.withColumn("part", F.pmod(F.xxhash64(df.columns[0]), F.lit(SNAPSHOT_PARTS)).cast("int"))
        total = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).cast("string")
        found = parted.groupBy("part").agg(F.count(F.lit(1)).alias("n"), total.alias("total")).collect()
        now, before = {str(r["part"]): [r["n"], r["total"]] for r in found}, contents.get(name, {})
        changed = [int(p) for p in now.keys() | before.keys() if now.get(p) != before.get(p)]
        if changed:
            change.replace(name, parted.filter(F.col("part").isin(changed)), changed)
        contents[name], rows[name] = now, sum(r["n"] for r in found)
    copies[_stamp(as_of)] = {"version": change.base + 1, "rows": rows}
    change.note("copies", copies).note("contents", contents).publish()

    def manifest(stamps: list[str]) -> DataFrame:
        held = [(name, datetime.fromisoformat(t), n) for t in stamps for name, n in copies[t]["rows"].items()]
        return spark.createDataFrame(held, MANIFEST_SCHEMA)

    limit = as_utc(as_of) - timedelta(days=keep_days)
    return manifest([_stamp(as_of)]), manifest([t for t in copies if datetime.fromisoformat(t) < limit])


def read_snapshot(spark: SparkSession, root: str, name: str, schema: T.StructType, as_of: str | datetime) -> DataFrame:
    """Table ``name``, which has ``schema``, as :func:`export_snapshot` kept it for ``as_of``."""
    store = _snapshot_store(spark, root, {name: schema})
    return store.read(name, store.note("copies")[_stamp(as_of)]["version"]).drop("part")
