"""Regression models, scoring and evaluation on Spark MLlib.

Estimators come from ``pyspark.ml.regression`` and are fitted inside a
``Pipeline`` with a ``VectorAssembler``: fitting is distributed (normal
equations by tree aggregation for least squares, level-wise split histograms
for trees), and scoring is a plain ``transform``. Metrics of every split come
from one aggregate over the scored rows, grouped by split.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.plans.least_squares import GroupedLeastSquaresModel, LeastSquaresModel, fit_grouped, fit_least_squares

SEED = 42
# Histogram memory per tree-growing pass: more nodes are split per pass over
# the data, which changes the schedule but not the fitted trees.
TREE_MEMORY_MB = 1024

TREES = (DecisionTreeRegressor, RandomForestRegressor, GBTRegressor)


class ExactLeastSquares:
    """Marker estimator: ordinary least squares fitted by distributed QR.

    Used instead of MLlib's solver so that collinear features still give the
    exact least-squares predictions (see ``panelkit.plans.least_squares``).
    """


def linear(reg: float = 0.0):
    """Least squares with intercept; ``reg > 0`` gives ridge (pure L2 penalty).

    Plain least squares uses the exact QR fit. Ridge uses MLlib, which
    standardises features and solves ``(C + (reg / sd(y)) * diag(C)) b = cov(X, y)``
    with population moments; the penalty makes that system non-singular.
    """
    if reg == 0.0:
        return ExactLeastSquares()
    return LinearRegression(regParam=reg, elasticNetParam=0.0, maxIter=100)


def tree(max_depth: int = 5, max_bins: int = 32, seed: int = SEED) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(maxDepth=max_depth, maxBins=max_bins, seed=seed, maxMemoryInMB=TREE_MEMORY_MB)


def forest(trees: int = 20, max_depth: int = 5, max_bins: int = 32, seed: int = SEED) -> RandomForestRegressor:
    """Bootstrap rows, a third of the features per split, mean of the trees."""
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        featureSubsetStrategy="onethird",
        bootstrap=True,
        maxMemoryInMB=TREE_MEMORY_MB,
    )


def boosted(iterations: int = 20, max_depth: int = 5, max_bins: int = 255, seed: int = SEED) -> GBTRegressor:
    return GBTRegressor(
        maxIter=iterations,
        maxDepth=max_depth,
        maxBins=max_bins,
        stepSize=0.1,
        lossType="squared",
        seed=seed,
        maxMemoryInMB=TREE_MEMORY_MB,
    )


@dataclass
class FittedModel:
    """A fitted model with its feature names and label.

    ``pipeline`` is an MLlib ``PipelineModel`` or, for exact least squares, a
    ``LeastSquaresModel``.
    """

    pipeline: object
    features: list[str]
    label: str

    @property
    def model(self):
        if isinstance(self.pipeline, (LeastSquaresModel, GroupedLeastSquaresModel)):
            return self.pipeline
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame) -> DataFrame:
        if isinstance(self.pipeline, (LeastSquaresModel, GroupedLeastSquaresModel)):
            return self.pipeline.score(df)
        return self.pipeline.transform(df)


def fit(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    estimator,
    group: str | None = None,
    sizes: DataFrame | None = None,
) -> FittedModel:
    """Fit ``estimator`` on ``train``.

    MLlib estimators get a ``VectorAssembler`` stage in a ``Pipeline``.
    ``group`` adds a one-hot slot for every value of a column but the rarest:
    exact least squares gets an intercept for each value (see ``fit_grouped``),
    a single tree only the slots it splits on (see ``fit_tree_with_slots``).
    ``sizes`` (group, count) tells how frequent each value is.
    """
    features = list(features)
    if not features:
        raise ValueError("no features to fit on")
    reference = sizes.orderBy("count", F.desc(group)).first()[group] if group else None
    if isinstance(estimator, ExactLeastSquares):
        if group:
            return FittedModel(fit_grouped(train, features, label, group, reference), features, label)
        return FittedModel(fit_least_squares(train, features, label), features, label)
    if isinstance(estimator, TREES):
        train = _in_few_parts(train)
    if group:
        return fit_tree_with_slots(train, features, label, estimator, group, sizes, reference)
    return _fit_pipeline(train, features, label, estimator)


def _in_few_parts(train: DataFrame) -> DataFrame:
    """``train`` in about two parts for each core.

    For every level of a tree, each part sends its histograms of all nodes, features and bins
    through a shuffle, however few rows it has. So parts must not grow in number with the rows.
    """
    parts = 2 * train.sparkSession.sparkContext.defaultParallelism
    return train.coalesce(parts) if train.rdd.getNumPartitions() > parts else train


def _fit_pipeline(train: DataFrame, features: list[str], label: str, estimator, first: Sequence = ()) -> FittedModel:
    """Fit the stages ``first``, an assembler of the features and the estimator."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    estimator = estimator.setFeaturesCol("features").setLabelCol(label).setPredictionCol("prediction")
    pipe = Pipeline(stages=[*first, assembler, estimator])
    return FittedModel(pipe.fit(train), features, label)


def fit_tree_with_slots(
    train: DataFrame, features: list[str], label: str, estimator: DecisionTreeRegressor, group: str, sizes: DataFrame, reference: str
) -> FittedModel:
    """The regression tree over ``features`` and a one-hot slot for every value of ``group`` but ``reference``.

    A tree splits on a few slots at most, so only those become columns. A tree is fitted without slots;
    one aggregate by leaf and value then gives the gain of every slot in every node. Slots that beat
    a node's own split are added and the tree is fitted again, until none does: then each node has
    the split it would have among all slots. A level at least is settled each time. Of equal slots
    the more frequent value's comes first.
    """
    slots: list[str] = []
    order: dict[str, tuple] = {}
    ranked = sizes.where(F.col(group) != reference).select(F.col(group).alias("value"), "count")
    mean = train.agg(F.avg(label)).first()[0]
    while True:
        first, columns = [], features
        if slots:
            # all other values share the last index, which has no slot
            index = StringIndexerModel.from_labels(slots, inputCol=group, outputCol=f"{group}_index", handleInvalid="keep")
            first = [index, OneHotEncoder(inputCol=f"{group}_index", outputCol=f"{group}_encoded", dropLast=True)]
            columns = [*features, f"{group}_encoded"]
        fitted = _fit_pipeline(train, columns, label, estimator, first)
        unused = ranked.where(~F.col("value").isin(slots))
        better = _better_slots(fitted, train, mean, group, unused, estimator.getMaxDepth())
        if not better:
            return FittedModel(fitted.pipeline, [*features, f"{group}_encoded"], label)
        order |= {value: (-count, value) for value, count in better.items()}
        slots = sorted(order, key=order.get)


def _better_slots(fitted: FittedModel, train: DataFrame, mean: float, group: str, unused: DataFrame, max_depth: int) -> dict[str, int]:
    """The best value of ``group`` for each node of the tree where splitting it off beats the node's own split.

    ``unused`` (value, count) holds the values to try; the result gives their counts. ``mean`` is that of the label; sums of distances from it lose no precision.
    """
    tree_model = fitted.model
    tree_model.setLeafCol("_leaf")
    scored = fitted.score(train).select(F.col("_leaf").cast("int").alias("leaf"), F.col(group).alias("value"), F.col(fitted.label).alias("y"))
    tree_model.setLeafCol("")
    # Node k of depth d covers the k-th of 2^d equal parts of the tree's width; leaves follow each other from the left.
    nodes, start = [], 0
    for leaf, depth in enumerate(leaf_depths(tree_model)):
        nodes += [(leaf, d, start >> (max_depth - d)) for d in range(depth + 1)]
        start += 1 << (max_depth - depth)
    nodes = _spark().createDataFrame(nodes, "leaf int, depth int, number int")
    by_leaf = scored.groupBy("leaf", "value").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("y") - F.lit(mean)).alias("s")).persist()
    by_node = by_leaf.join(F.broadcast(nodes), "leaf").groupBy("depth", "number", "value").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    whole = by_node.groupBy("depth", "number").agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    weight = lambda s, n: F.try_divide(s * s, n)
    rest = weight(F.col("all_s") - F.col("s"), F.col("all_n") - F.col("n"))
    gain = F.when(F.col("count").isNotNull(), weight(F.col("s"), F.col("n")) + rest - weight(F.col("all_s"), F.col("all_n")))
    # gains that differ by rounding only are equal as floats
    first = F.struct(-F.coalesce(gain, F.lit(-1.0)).cast("float"), -F.col("count"), F.col("value"))
    best = by_node.join(whole, ["depth", "number"]).join(unused, "value", "left").groupBy("depth", "number", "all_n", "all_s").agg(
        F.min_by(F.struct(gain.alias("gain"), "value", "count"), first).alias("best")
    )
    try:
        found = {(r.depth, r.number): r for r in best.collect()}
    finally:
        by_leaf.unpersist()
    square = {at: r.all_s**2 / r.all_n for at, r in found.items()}
    better = {}
    for (depth, number), r in found.items():
        below = [square.get((depth + 1, 2 * number + side)) for side in (0, 1)]
        own = sum(below) - square[depth, number] if None not in below else 0.0
        # sums are rounded, which must not look like a gain
        if depth < max_depth and r.best.gain is not None and r.best.gain - own > 1e-9 * own + 1e-12 * square[depth, number]:
            better[r.best.value] = r.best["count"]
    return better


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction", by: str = "split") -> DataFrame:
    """Per group: n, mse, rmse, mae and r2 against the group's own label mean.

    r2 is 1 - SSE / SST with SST = n * var_pop(label); NULL for a constant label.
    One partial + final aggregate over the scored rows.
    """
    err = F.col(prediction) - F.col(label)
    g = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(label).alias("_var"),
    )
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var")))
    return g.select(by, "n", F.sqrt("mse").alias("rmse"), "mse", "mae", r2.alias("r2"))


def metrics_long(
    scored: DataFrame,
    label: str,
    metrics: Sequence[str] = ("rmse", "r2"),
    splits: Sequence[str] | None = None,
    prediction: str = "prediction",
) -> DataFrame:
    """(split, metric, value) rows for the chosen metrics and splits."""
    m = regression_metrics(scored, label, prediction)
    if splits is not None:
        m = m.where(F.col("split").isin(list(splits)))
    cells = [F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value")) for name in metrics]
    return m.select("split", F.inline(F.array(*cells)))


def coefficients(fitted: FittedModel) -> DataFrame:
    """(term, value): one row per feature plus 'intercept' of a linear model."""
    spark = _spark()
    lm = fitted.model
    if isinstance(lm, LeastSquaresModel):
        rows = [(name, float(v)) for name, v in lm.terms()]
    else:
        rows = [(name, float(v)) for name, v in zip(fitted.features, lm.coefficients.toArray())]
        rows.append(("intercept", float(lm.intercept)))
    schema = T.StructType([T.StructField("term", T.StringType(), False), T.StructField("value", T.DoubleType(), True)])
    return spark.createDataFrame(rows, schema)


def feature_importances(fitted: FittedModel) -> DataFrame:
    """(feature, importance) of a tree ensemble; adds up to 1 unless no tree splits."""
    spark = _spark()
    imp = fitted.model.featureImportances.toArray()
    rows = [(name, float(imp[i]) if i < len(imp) else 0.0) for i, name in enumerate(fitted.features)]
    schema = T.StructType(
        [T.StructField("feature", T.StringType(), False), T.StructField("importance", T.DoubleType(), False)]
    )
    return spark.createDataFrame(rows, schema)


_LEAF = re.compile(r"^(\s*)Predict: ")


def leaf_depths(tree_model) -> list[int]:
    """Depth of each leaf, in the left-to-right order of the tree's leaf index.

    Read from the model's printed form: leaves appear in pre-order, the root
    line is indented two spaces and each level below it one more.
    """
    depths = []
    for line in tree_model.toDebugString.splitlines()[1:]:
        m = _LEAF.match(line)
        if m:
            depths.append(len(m.group(1)) - 2)
    return depths


def tree_leaves(fitted: FittedModel, train: DataFrame) -> DataFrame:
    """Profile of the training rows reaching each leaf of a fitted tree.

    (leaf, depth, n_train, prediction, mean_label); one aggregate over the
    scored training rows, with leaf depths joined from the model (one row per
    leaf, at most 2^maxDepth rows).
    """
    spark = _spark()
    tm = fitted.model
    tm.setLeafCol("_leaf")
    scored = fitted.score(train)
    prof = scored.groupBy(F.col("_leaf").cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.first("prediction").alias("prediction"),
        F.avg(fitted.label).alias("mean_label"),
    )
    depths = leaf_depths(tm)
    schema = T.StructType([T.StructField("leaf", T.IntegerType(), False), T.StructField("depth", T.IntegerType(), False)])
    depth_df = spark.createDataFrame([(i, d) for i, d in enumerate(depths)], schema)
    return prof.join(F.broadcast(depth_df), "leaf", "left").select("leaf", "depth", "n_train", "prediction", "mean_label")


def _spark():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def parameter_sweep(frame: DataFrame, features, label: str, make_estimator, values, split: str = "split") -> DataFrame:
    """Fit one model per parameter value on the 'train' rows and score the 'test' rows.

    ``make_estimator(value)`` builds the estimator for a value. Returns
    (value, r2, is_best): the best test r2 wins, the first value on a tie. The
    frame should be persisted by the caller, as every fit passes over it.
    """
    train = frame.where(F.col(split) == "train")
    test = frame.where(F.col(split) == "test")
    results = []
    for value in values:
        fitted = fit(train, features, label, make_estimator(value))
        r2 = regression_metrics(fitted.score(test).withColumn(split, F.lit("test")), label).first().r2
        results.append((value, r2))
    scored = [r for _, r in results if r is not None]
    best = max(scored) if scored else None
    best_value = next((v for v, r in results if r is not None and r == best), None)
    schema = T.StructType(
        [
            T.StructField("value", T.DoubleType(), False),
            T.StructField("r2", T.DoubleType(), True),
            T.StructField("is_best", T.BooleanType(), False),
        ]
    )
    return _spark().createDataFrame([(float(v), r, v == best_value) for v, r in results], schema)
