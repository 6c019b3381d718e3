"""Typed scans of the stored tables (one Parquet file or folder each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.schemas import TABLES


def table_path(source: str, name: str) -> str:
    """Where table ``name`` lives under ``source``: ``<name>.parquet`` or ``<name>/``."""
    source = source.rstrip("/")
    single = f"{source}/{name}.parquet"
    local = single.removeprefix("file:")
    if "://" in single and not single.startswith("file:"):
        return single
    if os.path.exists(local):
        return single
    return f"{source}/{name}"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema.

    A missing column, or one stored with another type, raises a TypeError
    rather than reading as NULL or being converted.  Filters and projections that
    follow reach the Parquet reader (pushed filters, pruned read schema).
    """
    path, declared = table_path(source, name), TABLES[name]
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    wrong = [
        f"{f.name} {f.dataType.simpleString()} (stored: {stored[f.name].simpleString() if f.name in stored else 'missing'})"
        for f in declared if stored.get(f.name) != f.dataType
    ]
    if wrong:
        raise TypeError(f"{path} does not have the declared columns {', '.join(wrong)}")
    return spark.read.schema(declared).parquet(path)


def read_reports_months(
    spark: SparkSession, source: str, first_month: str, last_month: str
) -> DataFrame:
    """Reports whose ``report_month`` lies in ``[first_month, last_month]``.

    Months are compared as ``yyyy_MM`` text.  Over a table stored with
    ``partitionBy("report_month")`` only the folders in range are listed;
    over a flat file the bound becomes a pushed Parquet filter that skips
    row groups by their statistics.
    """
    reports = read_table(spark, source, "reports")
    month = F.col("report_month")
    return reports.filter((month >= F.lit(first_month)) & (month <= F.lit(last_month)))


def read_table_jdbc(
    spark: SparkSession, url: str, name: str, lower: str, upper: str, partitions: int,
    properties: dict[str, str] | None = None, column: str = "created_at",
) -> DataFrame:
    """Scan a table of the operational database over JDBC, split on ``column``.

    ``lower`` and ``upper`` bound ``column`` (timestamps as text) and the
    range is cut into ``partitions`` parallel queries, each reading one
    slice; rows outside the bounds go to the first and last slices.  The
    declared schema is applied on top of what the driver returns, so a
    column of another type fails the cast instead of flowing through.
    """
    df = spark.read.jdbc(
        url, name, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties or {},
    )
    schema = TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
