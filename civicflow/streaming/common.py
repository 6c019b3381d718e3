"""Stream sources and idempotent micro-batch writers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.schemas import TABLES

# Hash buckets used to partition keyed state tables, so a micro-batch
# rewrites only the buckets its keys fall in.
BUCKETS = 64


def bucket_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def table_stream(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over stored table ``name`` under ``source``, in file order.

    The table is a file ``<source>/<name>.parquet`` (streamed from ``source``
    with a file-name filter), or a folder of Parquet files with that name or
    ``<source>/<name>/``, which may grow while the stream runs.  ``source``
    may be in any store that Spark reads.
    """
    reader = spark.readStream.schema(TABLES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stored = f"{source.rstrip('/')}/{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(stored)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return reader.parquet(f"{source.rstrip('/')}/{name}")
    if files.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)
    return reader.parquet(stored)


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch's rows under ``batch_id=<id>``; a replay replaces them."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions of ``path`` present in ``df``."""
    (
        df.repartition(partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def anti_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal on ``cols``, NULLs equal to NULLs."""
    a, b = left.alias("_l"), right.select(*cols).alias("_r")
    cond = None
    for c in cols:
        part = F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
        cond = part if cond is None else cond & part
    return a.join(b, cond, "left_anti")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
