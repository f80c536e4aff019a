"""Table sinks: partitioned writes that are safe to rerun, and tables of keyed batches.

Whole tables are Parquet folders partitioned by calendar year and month, written
with dynamic partition overwrite: a rerun replaces the partitions it writes.
Tables that change row by row keep every batch of new versions in a partition of
its own, and readers take the newest version of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def with_year_month(df: DataFrame, time: str = "date", names: tuple[str, str] = ("year", "month")) -> DataFrame:
    return df.withColumns({names[0]: F.year(time).cast("int"), names[1]: F.month(time).cast("int")})


def write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ("year", "month"), order: Sequence[str] = ()
) -> None:
    """Replace the partitions present in ``df`` under ``path``; keep all others.

    With ``order`` (key columns), rows are first range-partitioned by the
    partition columns and those keys: each task then covers a narrow slice of
    months and writes one file per month it touches, instead of every task
    writing a small file into every month. Range boundaries come from a sample,
    so tasks stay balanced however large one month is.
    """
    if order:
        df = df.repartitionByRange(*partition_cols, *order)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if there is none; any other failure is raised."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as missing:
        # No folder, or one in which no write has been committed yet.
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add new versions of rows to a table as one batch; nothing written before is touched.

    The batch is a partition of its own, put in place by one rename, so a stop at any point loses
    no earlier row. Writing the same batch again replaces it.
    """
    write_partitioned(rows.withColumn("batch_id", F.lit(batch_id).cast("int")), path, ["batch_id"])


def read_newest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key in a table of batches, without the batch number.

    To compact a table, write this to a new path.
    """
    table = spark.read.parquet(path)
    values = [c for c in table.columns if c not in (*keys, "batch_id")]
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.select(*keys, "newest.*")


def write_version(rows: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write a whole table as the next version under ``path``.

    The version appears by one rename, so readers see the old table or the new one, and a run that
    stopped part way leaves the old one. Earlier versions stay.
    """
    written = read_if_exists(rows.sparkSession, path)
    last = None if written is None else written.agg(F.max("version")).first()[0]
    number = 0 if last is None else last + 1
    write_partitioned(rows.withColumn("version", F.lit(number).cast("int")), path, ["version"], order)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by ``write_version``."""
    table = spark.read.parquet(path)
    newest = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == newest).drop("version")
