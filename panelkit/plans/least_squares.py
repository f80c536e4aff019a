"""Exact ordinary least squares by distributed tall-skinny QR.

MLlib's ``LinearRegression`` solves the normal equations and, when they are
singular (duplicated or collinear features, such as a copied label or a
per-place constant next to the place's one-hot slots), falls back to an
iterative solver whose fit is only approximate. This module fits the
least-squares solution exactly, with the minimum-norm coefficients when the
features are collinear, so predictions are the unique least-squares ones.
A model with an intercept per group is fitted on deviations from the groups'
means, so no column per group is ever built.

Work split:

1. One aggregate gives the count, mean and deviation of every numeric feature.
2. ``mapInPandas`` reduces each partition's rows to the R factor of its
   centred, scaled design matrix ``[1, X, y]``, using NumPy's QR in the task;
   a second pass merges groups of R factors. Each R is (k+2) x (k+2), independent of the row count.
3. The driver stacks the few remaining R factors, takes a final QR and solves
   the triangular system with a rank-revealing least-squares call.

QR works on the design matrix itself, so unlike the normal equations the
condition number is not squared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_R_SCHEMA = T.StructType([T.StructField("r", T.ArrayType(T.DoubleType(), False), False)])
# Singular values below this share of the largest are treated as zero.
_RCOND = 1e-10
# R factors merged per task in the second reduction pass.
_MERGE_TASKS = 32


def _r_factor(blocks: list[np.ndarray], width: int) -> np.ndarray:
    """R factor of the stacked blocks (driver side)."""
    stacked = np.vstack(blocks) if blocks else np.zeros((0, width))
    if stacked.shape[0] == 0:
        return np.zeros((0, width))
    return np.linalg.qr(stacked, mode="r")


@dataclass
class LeastSquaresModel:
    """Coefficients of a least-squares fit in the original units."""

    features: list[str]
    coefficients: list[float]
    intercept: float
    rank: int = 0
    n: int = 0

    def prediction(self) -> Column:
        """The prediction as a Spark column expression (stays in codegen)."""
        return _weighted(self.intercept, self.features, self.coefficients)

    def score(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return df.withColumn(name, self.prediction())

    def terms(self) -> list[tuple[str, float]]:
        return [*zip(self.features, self.coefficients), ("intercept", self.intercept)]


@dataclass
class GroupedLeastSquaresModel:
    """Common coefficients and an intercept for every value of ``group``, kept as a table (group, intercept)."""

    features: list[str]
    coefficients: list[float]
    group: str
    intercepts: DataFrame
    other: float  # intercept of groups without training rows

    def score(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        own = self.intercepts.withColumnRenamed("intercept", "_intercept")
        slopes = _weighted(0.0, self.features, self.coefficients)
        return df.join(own, self.group, "left").withColumn(name, F.coalesce("_intercept", F.lit(self.other)) + slopes).drop("_intercept")


def _weighted(start: float, features: Sequence[str], coefficients: Sequence[float]) -> Column:
    expr = F.lit(float(start))
    for name, b in zip(features, coefficients):
        if b != 0.0:
            expr = expr + F.col(name) * F.lit(float(b))
    return expr


def fit_grouped(train: DataFrame, features: Sequence[str], label: str, group: str, reference: str) -> GroupedLeastSquaresModel:
    """Fit ``label ~ features`` with an intercept per ``group``, as one-hot slots for all groups but one would.

    The slopes are those of the deviations from each group's means. Groups without training rows get
    the intercept of ``reference``, the group that would have no slot.
    """
    own = Window.partitionBy(group)
    names = [f"_d{i}" for i in range(len(features) + 1)]

    def deviation(c: str) -> Column:
        # exactly 0 where a group's values are equal: rounding must not look like variation
        return F.when(F.min(c).over(own) < F.max(c).over(own), F.col(c) - F.avg(c).over(own)).otherwise(0.0)

    deviations = train.select([deviation(c).alias(n) for c, n in zip([*features, label], names)])
    slopes = fit_least_squares(deviations, names[:-1], names[-1]).coefficients
    rest = F.col(label) - _weighted(0.0, features, slopes)
    intercepts = train.groupBy(group).agg(F.avg(rest).alias("intercept"))
    other = intercepts.where(F.col(group) == reference).first()
    return GroupedLeastSquaresModel(list(features), slopes, group, intercepts, other["intercept"] if other else 0.0)


def fit_least_squares(train: DataFrame, features: Sequence[str], label: str) -> LeastSquaresModel:
    """Fit ``label ~ 1 + features`` by least squares."""
    features = list(features)
    cols = features + [label]
    stats = train.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    n = int(stats["n"])
    if n == 0:
        raise ValueError("cannot fit on an empty training set")
    means = np.array([float(stats[f"m{i}"]) for i in range(len(cols))])
    scales = np.array([float(stats[f"s{i}"]) or 1.0 for i in range(len(cols))])
    scales[scales == 0] = 1.0
    width = 1 + len(features) + 1
    # Positional names: the label may also be listed among the features.
    names = [f"_x{i}" for i in range(len(cols))]
    select = [F.col(c).alias(a) for c, a in zip(cols, names)]

    # The task functions below only use NumPy and pandas, so Python workers
    # need nothing of this package to run them.
    def r_factor(blocks):
        import numpy as np

        stacked = np.vstack(blocks) if blocks else np.zeros((0, width))
        if stacked.shape[0] == 0:
            return stacked
        return np.linalg.qr(stacked, mode="r")

    def per_partition(batches):
        import numpy as np
        import pandas as pd

        blocks, rows = [], 0
        for pdf in batches:
            x = (pdf[names].to_numpy(dtype=float) - means) / scales
            blocks.append(np.hstack([np.ones((len(pdf), 1)), x]))
            rows += len(pdf)
            if rows > 4 * width + 4096:
                blocks = [r_factor(blocks)]
                rows = blocks[0].shape[0]
        r = r_factor(blocks)
        if r.shape[0]:
            yield pd.DataFrame({"r": [r.ravel().tolist() + [float(r.shape[0])]]})

    def merge(batches):
        import numpy as np
        import pandas as pd

        blocks = []
        for pdf in batches:
            for flat in pdf["r"]:
                arr = np.asarray(flat, dtype=float)
                k = int(arr[-1])
                blocks.append(arr[:-1].reshape(k, width))
        r = r_factor(blocks)
        if r.shape[0]:
            yield pd.DataFrame({"r": [r.ravel().tolist() + [float(r.shape[0])]]})

    partials = train.select(*select).mapInPandas(per_partition, _R_SCHEMA)
    # Only the small factors move; the scan and the factorization keep the input's partitions.
    merged = partials.repartition(_MERGE_TASKS).mapInPandas(merge, _R_SCHEMA)
    blocks = []
    for row in merged.collect():
        arr = np.asarray(row.r, dtype=float)
        k = int(arr[-1])
        blocks.append(arr[:-1].reshape(k, width))
    r = _r_factor(blocks, width)
    r11, r12 = r[:, :-1], r[:, -1]
    beta, _, rank, _ = np.linalg.lstsq(r11, r12, rcond=_RCOND)
    # Back to original units: y = my + sy * (b0 + sum b_i (x_i - m_i) / s_i).
    my, sy = means[-1], scales[-1]
    b0 = beta[0]
    b = beta[1 : 1 + len(features)]
    coefs = [float(sy * bi / si) for bi, si in zip(b, scales[:-1])]
    intercept = float(my + sy * b0 - sum(c * m for c, m in zip(coefs, means[:-1])))
    return LeastSquaresModel(
        features=features,
        coefficients=coefs,
        intercept=intercept,
        rank=int(rank),
        n=n,
    )
