"""Duplicate handling: exact repeats, key conflicts and the keyed panel.

The keyed panel is the input of every window, feature and model query.
Exact copies are collapsed first with a DISTINCT, whose partial aggregation
runs before the shuffle, so even a group of copies holding a large share of
all rows reaches the exchange as one row per map task. The distinct rows are
then hash-partitioned by location once: that distribution serves the per-key
window that finds conflicting versions and every later per-location window
(lags, moving averages, gaps) without another exchange. A location's distinct
rows are a bounded group: the panel grows by adding places over a fixed span
of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.cleaning import clean_panel


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all column values.

    Spark's grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return df.dropDuplicates()


def undisputed_rows(df: DataFrame, entity: str = "location", time: str = "date") -> DataFrame:
    """Rows as stored, repeats once, of keys without a second version; partitioned by the entity."""
    versions = F.count(F.lit(1)).over(Window.partitionBy(entity, time))
    return exact_dedup(df).repartition(entity).withColumn("_versions", versions).where(F.col("_versions") == 1).drop("_versions")


def _versions(df: DataFrame) -> DataFrame:
    """Distinct rows with their repeat count (copies collapse before the shuffle)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n_copies"))


def key_conflicts(df: DataFrame, entity: str = "location", time: str = "date") -> DataFrame:
    """Keys holding more than one distinct row: n_versions and n_rows (repeats included)."""
    return (
        _versions(df)
        .groupBy(entity, time)
        .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("_n_copies").alias("n_rows"))
        .where(F.col("n_versions") > 1)
    )


def clean_versions(raw: DataFrame, entity: str = "location", time: str = "date", layout: str = "series") -> DataFrame:
    """Clean rows, exact repeats once, with the number of different rows of their key as ``_n_versions``.

    ``layout`` says how they are partitioned: ``"series"`` by entity, for windows over its series;
    ``"key"`` by (entity, time), for joins on the key; ``"days"`` by ranges of (time, entity), for
    tables stored by month.
    """
    rows = clean_panel(raw).dropDuplicates()
    if layout == "series":
        rows = rows.repartition(entity)
    elif layout == "days":
        rows = rows.repartitionByRange(time, entity)
    return rows.withColumn("_n_versions", F.count(F.lit(1)).over(Window.partitionBy(entity, time)))


def split_versions(versions: DataFrame, entity: str = "location", time: str = "date"):
    """``(keyed, quarantine)`` of ``clean_versions``; persist those first if both parts are used."""
    keyed = versions.where(F.col("_n_versions") == 1).drop("_n_versions")
    quarantine = (
        versions.where(F.col("_n_versions") > 1)
        .groupBy(entity, time)
        .agg(F.max("_n_versions").alias("n_versions"))
    )
    return keyed, quarantine


def keyed_with_quarantine(raw: DataFrame, entity: str = "location", time: str = "date", layout: str = "series"):
    """Clean, drop exact repeats, and split off keys that still hold several versions.

    Returns ``(keyed, quarantine)``: ``keyed`` is unique on (entity, time);
    ``quarantine`` lists the conflicting keys with their number of versions.
    Both take their rows from ``clean_versions`` of the same arguments, if that is persisted.
    """
    return split_versions(clean_versions(raw, entity, time, layout), entity, time)


def keyed_panel(raw: DataFrame, entity: str = "location", time: str = "date") -> DataFrame:
    """The clean panel made unique on (entity, time); conflicting keys left out."""
    return keyed_with_quarantine(raw, entity, time)[0]
