"""Projections and row filters of the panel, as named building blocks.

All are plain ``select``/``where`` calls: Catalyst merges them with the scan,
and conditions on raw columns (dates, locations) are pushed into Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPE_NAMES = {
    "double": T.DoubleType,
    "float": T.FloatType,
    "int": T.IntegerType,
    "bigint": T.LongType,
    "string": T.StringType,
    "date": T.DateType,
}


def filter_period(df: DataFrame, start: str, end: str, time: str = "date") -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included."""
    return df.where(F.col(time).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filter_snapshot(df: DataFrame, day: str, time: str = "date") -> DataFrame:
    """All rows of one day."""
    return df.where(F.col(time) == F.lit(day).cast("date"))


def filter_entity(df: DataFrame, name: str, entity: str = "location") -> DataFrame:
    """Rows of one entity, matched exactly (case and spaces count)."""
    return df.where(F.col(entity) == F.lit(name))


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` differs from ``value`` (NULL rows are dropped too)."""
    return df.where(F.col(col) != F.lit(value))


def filter_nonzero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column differs from 0 (0 stands for missing)."""
    cond: Column | None = None
    for c in cols:
        cond = (F.col(c) != 0) if cond is None else (cond & (F.col(c) != 0))
    return df if cond is None else df.where(cond)


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose listed columns are all present."""
    cond: Column | None = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else (cond & F.col(c).isNotNull())
    return df if cond is None else df.where(cond)
