"""Ranks and neighbouring rows that need no window over a whole table or a whole hot key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from civicflow.session import cut_lineage


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order``, which must be a total order.

    ``row_number()`` over an unpartitioned window would pull the whole
    table into one task.  Instead the table is range-partitioned and sorted,
    each row takes its position inside its partition, and a table of
    per-partition counts (one row per partition, so its size is bounded by
    the partition count) gives each partition its starting offset.  The
    sorted, tagged table is checkpointed so that both uses read the same
    rows.
    """
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = tagged.transform(cut_lineage)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    within = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + within + 1).cast("long")
    )
    return ranked.drop("_part", "_mid", "_off")


def with_neighbour(
    df: DataFrame, key: str, order: list[str], value: str, name: str, later: bool = False
) -> DataFrame:
    """Add ``value`` of the previous (or, with ``later``, next) row of the same ``key`` as ``name``.

    ``order`` is a total order of a key's rows that starts with a timestamp;
    ``value`` is never NULL.  Rows are compared within one key and day; one
    row per key and day carries the value from day to day.
    """
    step, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    day = F.coalesce(F.to_date(order[0]), F.lit("0001-01-01").cast("date"))
    dated = df.withColumn("_day", day)
    days = dated.groupBy(key, "_day").agg(edge(F.col(value), F.struct(*order)).alias("_edge"))
    across = days.select(key, "_day", step("_edge").over(Window.partitionBy(key).orderBy("_day")).alias("_across"))
    within = dated.withColumn("_within", step(value).over(Window.partitionBy(key, "_day").orderBy(*order)))
    return within.join(across, [key, "_day"], "left").withColumn(name, F.coalesce("_within", "_across")).drop(
        "_day", "_within", "_across"
    )
