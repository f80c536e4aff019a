"""Sorting, ranking and top-k helpers that stay distributed.

Global orderings never go through a window without partition keys (which
would move every row into one task). Top-k uses Spark's TakeOrderedAndProject;
a dense global index is built from per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def busiest_entities(raw: DataFrame, n: int, entity: str = "location") -> DataFrame:
    """The ``n`` entities with the most rows; ties to the smaller name in byte order."""
    counts = raw.groupBy(entity).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), F.col(entity).asc()).limit(n).select(entity)


def dense_index(df: DataFrame, order: Sequence[Column], name: str = "index") -> DataFrame:
    """Attach a 0-based position in the global ``order`` without a single-task window.

    The frame is range-sorted; each row gets a partition-local id, and the
    number of rows of each earlier partition (one row per partition) is added
    as an offset through a broadcast join.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition of the sorted frame: bounded by the partition count.
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def mean_ranks(df: DataFrame, group: str, value: str, name: str, pieces: int = 200) -> DataFrame:
    """(group, value, ``name``): rank of every distinct value in its group, ties sharing their mean rank.

    Values are counted first. Each group's distinct values are then cut into ``pieces`` at their
    approximate quantiles; a rank is the count of all earlier pieces plus a window over its own, so no
    task sees a whole group.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    shares = [i / pieces for i in range(1, pieces)]
    bounds = counts.groupBy(group).agg(F.percentile_approx(value, shares).alias("_bounds"))
    cut = counts.join(bounds, group).withColumn("_piece", F.size(F.filter("_bounds", lambda b: b < F.col(value))))
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(group, "_piece").agg(F.sum("_n").alias("_size")).select(
        group, "_piece", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy(group, "_piece").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum("_n").over(inside), F.lit(0))
    return cut.join(starts, [group, "_piece"]).select(group, value, (before + (F.col("_n") + 1) / 2).alias(name))
