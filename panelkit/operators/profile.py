"""Table profiling: shape, column profile, summary statistics, NULL audit,
category domains, histograms and scatter-matrix bins.

Every profile is one scan and one aggregate with all statistics side by side
(never one job per column); results are turned into long form with ``inline``
over an array of structs, which stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.schema import SCATTER_COLUMNS


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (repeats included) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def _long(agg_row: DataFrame, structs: list) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, type and non-NULL count."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(_type_name(f.dataType)).alias("data_type"),
            F.col(f"c{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _long(counts, structs)


def type_census(df: DataFrame) -> DataFrame:
    """Number of columns per data type: a roll-up of ``column_profile``."""
    return column_profile(df).groupBy("data_type").agg(F.count(F.lit(1)).alias("n_columns"))


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of every double column, typed.

    Rows are unpivoted into (column_name, value) pairs and grouped by column:
    five small aggregates whatever the width of the table. NaN counts as a
    value and sorts above every number, so a column holding NaN has NaN mean,
    stddev and max.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    values = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]))
    )
    return values.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column; NaN and empty text are values, not NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("n_null"))
        for i, c in enumerate(df.columns)
    ]
    return _long(counts, structs)


def distinct_values(df: DataFrame, cols: Sequence[str] = ("continent", "tests_units")) -> DataFrame:
    """Domain of each category column, NULL included, with row counts.

    One scan: each row is unpivoted into one (column, value) pair per column
    and the pairs are counted with map-side partial aggregation.
    """
    pairs = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
            )
        )
    )
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def _present(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def column_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: min and max of each column over its non-NULL, non-NaN values."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(_present(c), F.col(c))
        aggs += [F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
    return df.agg(*aggs)


def _bin(c: str, i: int, bins: int):
    """1-based equal-width bin of column c; the maximum in the last bin; a
    constant column puts every value in bin 1; NULL and NaN give NULL."""
    lo, hi = F.col(f"_min{i}"), F.col(f"_max{i}")
    raw = F.floor(F.try_divide(F.col(c) - lo, hi - lo) * F.lit(float(bins))) + F.lit(1)
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    return F.when(_present(c), b.cast("int"))


def histogram(df: DataFrame, cols: Sequence[str] = SCATTER_COLUMNS, bins: int = 10) -> DataFrame:
    """Equal-width histograms of several columns: (column_name, bin, lo, hi, n).

    Ranges come from one global aggregate (a single row, broadcast); each row is
    then unpivoted into one (column, bin) pair per column and counted.
    """
    cols = list(cols)
    ranges = column_ranges(df, cols)
    binned = df.select(*cols).crossJoin(F.broadcast(ranges))
    pairs = binned.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _bin(c, i, bins).alias("bin")) for i, c in enumerate(cols)]))
    ).where(F.col("bin").isNotNull())
    counts = pairs.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    # Long form of the ranges: one row per column, broadcast for the bounds.
    bounds = ranges.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_min{i}").alias("_lo"), F.col(f"_max{i}").alias("_hi"))
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    const = F.col("_hi") == F.col("_lo")
    return counts.join(F.broadcast(bounds), "column_name").select(
        "column_name",
        "bin",
        F.when(const, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(const, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w).alias("hi"),
        "n",
    )


def pair_density(df: DataFrame, cols: Sequence[str] = SCATTER_COLUMNS, bins: int = 10) -> DataFrame:
    """Two-dimensional bin counts for every column pair (x before y).

    The data of a scatter matrix, computed over every row instead of a driver
    sample. The column ranges come from one aggregate; then every partition
    bins its rows and counts the cells of all pairs with NumPy, emitting at
    most pairs * bins^2 partial counts, which a small aggregate adds up. Work
    is one pass over the rows; nothing is exploded per row.
    """
    cols = list(cols)
    k = len(cols)
    r = column_ranges(df, cols).first()
    lows = [r[f"_min{i}"] for i in range(k)]
    highs = [r[f"_max{i}"] for i in range(k)]
    names = [f"_c{i}" for i in range(k)]
    schema = T.StructType(
        [
            T.StructField("p", T.IntegerType(), False),
            T.StructField("cell", T.IntegerType(), False),
            T.StructField("n", T.LongType(), False),
        ]
    )

    # Uses only NumPy and pandas, so Python workers need nothing of this package.
    def count_cells(batches):
        import numpy as np
        import pandas as pd

        square = bins * bins
        pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
        totals = np.zeros((len(pairs), square), dtype=np.int64)
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            b = np.zeros(x.shape, dtype=np.int64)
            ok = ~np.isnan(x)
            for c in range(k):
                lo, hi = lows[c], highs[c]
                if lo is None:
                    ok[:, c] = False
                    continue
                if hi == lo:
                    b[:, c] = 1
                else:
                    with np.errstate(invalid="ignore"):
                        raw = np.floor((x[:, c] - lo) / (hi - lo) * bins) + 1
                    b[:, c] = np.where(ok[:, c], np.minimum(raw, bins), 0).astype(np.int64)
            for p, (i, j) in enumerate(pairs):
                both = ok[:, i] & ok[:, j]
                code = (b[both, i] - 1) * bins + (b[both, j] - 1)
                totals[p] += np.bincount(code, minlength=square)
        pp, cc = np.nonzero(totals)
        yield pd.DataFrame({"p": pp.astype("int32"), "cell": cc.astype("int32"), "n": totals[pp, cc]})

    sel = df.select(*[F.col(c).cast("double").alias(a) for c, a in zip(cols, names)])
    counts = sel.mapInPandas(count_cells, schema).groupBy("p", "cell").agg(F.sum("n").alias("n"))
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    xs = F.array(*[F.lit(cols[i]) for i, _ in pairs])
    ys = F.array(*[F.lit(cols[j]) for _, j in pairs])
    return counts.select(
        F.element_at(xs, F.col("p") + 1).alias("col_x"),
        F.element_at(ys, F.col("p") + 1).alias("col_y"),
        ((F.col("cell") / bins).cast("int") + 1).alias("bin_x"),
        (F.col("cell") % bins + 1).cast("int").alias("bin_y"),
        F.col("n").cast("bigint").alias("n"),
    )
