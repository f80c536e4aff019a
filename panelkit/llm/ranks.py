"""Running totals over groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import checkpoint_root

#: A group is cut into so many slices by the top bits of the key's hash.
SLICE_BITS = 10


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that several readers don't compute it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_running_total(df: DataFrame, group: str, key: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    The order inside a group is that of the key's hash, which is as good as random and
    the same in every run. Each of the group's slices is summed first; a row's total is
    that of the slices before its own, plus a window over its slice alone. With a value
    of 1 the total is the row's rank from 0. ``group`` must hold no null. ``df`` is read
    twice.
    """
    at, part, weight, base = (f"_{name}_{x}" for x in ("hash", "slice", "value", "base"))
    cut = df.withColumns({at: F.xxhash64(key), weight: value.cast("long")}).withColumn(
        part, F.shiftright(at, 64 - SLICE_BITS)
    )
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        cut.groupBy(group, part)
        .agg(F.sum(weight).alias(weight))
        .select(group, part, F.coalesce(F.sum(weight).over(before), F.lit(0)).alias(base))
    )
    inside = Window.partitionBy(group, part).orderBy(at, key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumn(name, F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .join(bases, [group, part])
        .withColumn(name, F.col(name) + F.col(base))
        .drop(at, part, weight, base)
    )
