"""Writers of stored tables: report snapshots, histories and exports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.schemas import REPORTS, VERIFICATIONS
from civicflow.session import cut_lineage


def clustered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with rows of one ``column`` value together, in partitions of the size that adaptive execution aims at.

    Small values share a task and a large one takes several.
    """
    return df.hint("rebalance", F.col(column))


def write_reports(df: DataFrame, path: str) -> None:
    """Store a report snapshot partitioned by ``report_month``.

    Rows are clustered by month before the write so each task writes few
    files, and a large month is split over several tasks.
    """
    rows = df.select(*REPORTS.fieldNames()).transform(clustered, "report_month")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("report_month").parquet(path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """A report snapshot written by :func:`write_reports`, with its declared types."""
    return spark.read.schema(REPORTS).parquet(path).select(*REPORTS.fieldNames())


def _stored_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_reports(new: DataFrame, path: str) -> DataFrame:
    """Append reports whose ids are not stored yet, partitioned by ``report_month``.

    Report ids are derived from submission ids, so a rerun or a replayed
    submission appends nothing.  Returns the rows that were new.
    """
    stored = _stored_or_none(new.sparkSession, path, REPORTS)
    fresh = new if stored is None else new.join(stored.select("id"), "id", "left_anti")
    fresh = fresh.select(*REPORTS.fieldNames()).transform(cut_lineage)
    fresh.transform(clustered, "report_month").write.mode("append").partitionBy("report_month").parquet(path)
    return fresh


def append_history(rows: DataFrame, path: str) -> DataFrame:
    """Append verification-history rows whose ids are not stored yet.

    The history is partitioned by the date of ``created_at``.  Ids are
    content-derived, so replaying a batch appends nothing.  Returns the
    rows that were new.
    """
    spark = rows.sparkSession
    try:
        stored = spark.read.schema(VERIFICATIONS).parquet(path).select("id")
        new = rows.join(stored, "id", "left_anti")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        new = rows
    new = new.transform(cut_lineage)
    new.withColumn("created_date", F.to_date("created_at")).write.mode("append").partitionBy(
        "created_date"
    ).parquet(path)
    return new
