"""Feature engineering and correlation statistics for the panel models.

Correlations with one target use Spark's co-moment aggregates (``covar_pop``,
``stddev_pop``) over rows unpivoted by blocks of features; the all-pairs matrix is a
standardized cross-product matrix summed from per-partition NumPy products.
Both are one pass over the rows and centre values before multiplying, so large
cumulative counts lose no precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.expressions import safe_corr_from_moments
from panelkit.operators.ranking import busiest_entities, dense_index
from panelkit.operators.sampling import with_split
from panelkit.operators.timeseries import days_since_start, double_columns
from panelkit.schema import DEFAULT_SPEC, DOUBLE_COLUMNS, PanelSpec

# Columns whose correlations share a row: their statistics still fit one compiled aggregate.
_TOGETHER = 10


def category_encoding(df: DataFrame, col: str = "location") -> DataFrame:
    """Index a category by falling frequency (ties by name) and give its one-hot slot.

    One row per value: n_rows, location_index (0-based, double) and
    one_hot_slot, the index as an int except for the last value, whose one-hot
    vector is all zeros (k - 1 slots for k values).
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    indexed = dense_index(counts, [F.col("n_rows").desc(), F.col(col).asc()], "_idx")
    k = counts.agg(F.count(F.lit(1)).alias("_k"))
    return indexed.crossJoin(F.broadcast(k)).select(
        col,
        "n_rows",
        F.col("_idx").cast("double").alias(f"{col}_index"),
        F.when(F.col("_idx") < F.col("_k") - 1, F.col("_idx").cast("int")).alias("one_hot_slot"),
    )


def _standardized_gram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(i, j, s, n) for i <= j: the sum over rows of z_i * z_j with z the
    column standardised by its global mean and population deviation.

    One aggregate gives the means and deviations; then every partition forms
    its k x k cross-product matrix with NumPy (one BLAS call per Arrow batch)
    and emits k(k+1)/2 partial sums, which a small aggregate adds up. The work
    is one pass over the rows whatever the number of pairs, and centring
    before multiplying keeps large cumulative counts from losing precision.
    """
    cols = list(cols)
    k = len(cols)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    n = int(stats["n"])
    means = [float(stats[f"m{i}"]) if stats[f"m{i}"] is not None else 0.0 for i in range(k)]
    sds = [float(stats[f"s{i}"]) if stats[f"s{i}"] else 0.0 for i in range(k)]
    names = [f"_c{i}" for i in range(k)]
    schema = T.StructType(
        [T.StructField("i", T.IntegerType(), False), T.StructField("j", T.IntegerType(), False), T.StructField("s", T.DoubleType(), False)]
    )

    # Uses only NumPy and pandas, so Python workers need nothing of this package.
    def partial_gram(batches):
        import numpy as np
        import pandas as pd

        mu = np.asarray(means)
        sd = np.asarray(sds)
        scale = np.where(sd > 0, sd, 1.0)
        g = np.zeros((k, k))
        for pdf in batches:
            z = (pdf[names].to_numpy(dtype=float) - mu) / scale
            g += z.T @ z
        iu, ju = np.triu_indices(k)
        yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"), "s": g[iu, ju]})

    sel = df.select(*[F.col(c).cast("double").alias(a) for c, a in zip(cols, names)])
    gram = sel.mapInPandas(partial_gram, schema).groupBy("i", "j").agg(F.sum("s").alias("s"))
    sd_arr = F.array(*[F.lit(v) for v in sds])
    return gram.withColumns(
        {
            "n": F.lit(n),
            "sd_i": F.element_at(sd_arr, F.col("i") + 1),
            "sd_j": F.element_at(sd_arr, F.col("j") + 1),
        }
    )


def _gram_corr():
    r = F.try_divide(F.col("s"), F.col("n").cast("double"))
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    ok = (F.col("sd_i") > 0) & (F.col("sd_j") > 0)
    return F.when(ok & (F.col("i") == F.col("j")), F.lit(1.0)).when(ok, clipped)


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal included.

    NULL where either column is constant; symmetric by construction.
    """
    cols = list(cols) if cols is not None else double_columns(df)
    gram = _standardized_gram(df, cols).withColumn("corr", _gram_corr())
    name = F.array(*[F.lit(c) for c in cols])
    pairs = gram.select(
        F.explode(
            F.array(
                F.struct(F.col("i").alias("a"), F.col("j").alias("b"), "corr"),
                F.struct(F.col("j").alias("a"), F.col("i").alias("b"), "corr"),
            )
        ).alias("p")
    ).select("p.*")
    pairs = pairs.dropDuplicates(["a", "b"])
    return pairs.select(
        F.element_at(name, F.col("a") + 1).alias("feature_a"),
        F.element_at(name, F.col("b") + 1).alias("feature_b"),
        F.col("corr").cast("double").alias("corr"),
    )


def target_correlations(
    df: DataFrame, target: str, cols: Sequence[str] | None = None, positions: dict | None = None
) -> DataFrame:
    """Correlation of each column with ``target``: (feature, position, corr).

    Each row becomes one row for every ``_TOGETHER`` columns, and their statistics
    are grouped by block: one pass with a small aggregate, however many candidate
    columns there are. ``position`` is the column's 1-based position in ``df``
    unless a mapping is given.
    """
    if cols is None:
        cols = [c for c in double_columns(df) if c != target]
    cols = list(cols)
    if positions is None:
        positions = {c: i + 1 for i, c in enumerate(df.columns)}
    blocks = [cols[i : i + _TOGETHER] for i in range(0, len(cols), _TOGETHER)]
    slots = range(max(map(len, blocks), default=0))

    def values(block: list[str]) -> list[Column]:
        return [(F.col(block[i]) if i < len(block) else F.lit(None)).cast("double").alias(f"x{i}") for i in slots]

    parts = [F.struct(F.lit(k).alias("block"), F.col(target).cast("double").alias("y"), *values(b)) for k, b in enumerate(blocks)]
    stats = df.select(F.inline(F.array(*parts))).groupBy("block").agg(
        F.stddev_pop("y").alias("_sy"),
        *[F.covar_pop(f"x{i}", "y").alias(f"_cv{i}") for i in slots],
        *[F.stddev_pop(f"x{i}").alias(f"_sx{i}") for i in slots],
    )
    at = F.col("block") * _TOGETHER + F.col("slot")
    cells = [F.struct(F.lit(i).alias("slot"), F.col(f"_cv{i}").alias("_cv"), F.col(f"_sx{i}").alias("_sx")) for i in slots]
    return stats.select("block", "_sy", F.inline(F.array(*cells))).where(at < len(cols)).select(
        F.get(F.array(*[F.lit(c) for c in cols]), at).alias("feature"),
        F.get(F.array(*[F.lit(positions[c]).cast("int") for c in cols]), at).alias("position"),
        safe_corr_from_moments(F.col("_cv"), F.col("_sx"), F.col("_sy")).cast("double").alias("corr"),
    )


def with_location_encoded(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, name: str = "location_encoded") -> DataFrame:
    """Add the first one-hot slot of the entity: 1.0 for the most frequent one, else 0.0."""
    first = busiest_entities(df, 1, spec.entity).withColumn("_first", F.lit(1.0))
    return (
        df.join(F.broadcast(first), spec.entity, "left")
        .withColumn(name, F.coalesce(F.col("_first"), F.lit(0.0)))
        .drop("_first")
    )


def correlated_candidates(df: DataFrame, label: str) -> list[str]:
    """Candidate features in order: double columns except the label, then
    days_since_start and location_encoded."""
    panel = [c for c in DOUBLE_COLUMNS if c in df.columns]
    return [c for c in panel if c != label] + [
        "days_since_start",
        "location_encoded",
    ]


def correlation_frame(keyed: DataFrame, fraction: float = 0.7, seed: int = 42, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keyed panel with days_since_start, location_encoded and the split columns."""
    framed = with_location_encoded(days_since_start(keyed, spec), spec)
    framed = framed.withColumn("days_since_start", F.col("days_since_start").cast("double"))
    return with_split(framed, fraction, seed, spec)


def select_correlated(
    frame: DataFrame, label: str = "total_deaths", threshold: float = 0.4, candidates: Sequence[str] | None = None
) -> DataFrame:
    """Features whose |corr| with the label over training rows exceeds ``threshold``.

    ``frame`` is a ``correlation_frame``; only its 'train' rows are used, and
    the label itself is never a candidate. One row per kept feature with its
    1-based position among the candidates.
    """
    candidates = list(candidates) if candidates is not None else correlated_candidates(frame, label)
    candidates = [c for c in candidates if c != label]
    train = frame.where(F.col("split") == "train")
    positions = {c: i + 1 for i, c in enumerate(candidates)}
    corr = target_correlations(train, label, candidates, positions)
    return corr.where(F.col("corr").isNotNull() & (F.abs(F.col("corr")) > F.lit(threshold)))
