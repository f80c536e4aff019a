"""Repeatable splits and samples keyed on the row's own identity.

``DataFrame.randomSplit`` and ``sample`` depend on partitioning and row order:
the same seed keeps different rows on 1, 2 or 4 partitions. Here each row's
draw is a hash of the seed and its key, so a split is the same on a laptop and
on a thousand executors, and needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.expressions import hash_uniform, iso_date_text
from panelkit.schema import DEFAULT_SPEC, PanelSpec


def split_draw(seed: int = 42, spec: PanelSpec = DEFAULT_SPEC, salt: str | None = None):
    """u in [0, 1) from MD5('[salt|]seed|entity|yyyy-MM-dd')."""
    parts = ([F.lit(salt)] if salt else []) + [F.lit(str(seed)), F.col(spec.entity), iso_date_text(spec.time)]
    return hash_uniform(*parts)


def with_split(df: DataFrame, fraction: float = 0.7, seed: int = 42, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``u`` and ``split`` ('train' when u < fraction, else 'test')."""
    u = split_draw(seed, spec)
    return df.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") < F.lit(fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def train_test_split(df: DataFrame, fraction: float = 0.7, seed: int = 42, spec: PanelSpec = DEFAULT_SPEC):
    """Return ``(train, test)`` frames of a repeatable key-hash split."""
    s = with_split(df, fraction, seed, spec)
    return s.where(F.col("split") == "train"), s.where(F.col("split") == "test")


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Repeatable Bernoulli sample: rows whose salted draw is below ``fraction``.

    The draw is salted with 'sample' so that a sample of one split's rows is
    independent of the split itself.
    """
    return df.withColumn("u", split_draw(seed, spec, salt="sample")).where(F.col("u") < F.lit(fraction))
