"""Model fits against NumPy and against known structure in generated data.

All frames here are generated in the test from a fixed seed.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from panelkit.operators.features import target_correlations
from panelkit.plans import models as M
from panelkit.plans.least_squares import fit_grouped, fit_least_squares

N = 400


@pytest.fixture(scope="module")
def linear_frame(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(0, 1, N)
    b = rng.normal(0, 10, N)
    c = rng.normal(0, 100, N)
    y = 5 + 2 * a + 0.3 * b + 0.01 * c + rng.normal(0, 0.5, N)
    cats = np.array(["p", "q", "r"])[rng.integers(0, 3, N)]
    rows = [(i, float(a[i]), float(b[i]), float(c[i]), 3.0, float(y[i]), str(cats[i])) for i in range(N)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c double, constant double, label double, cat string")
    return df, np.column_stack([a, b, c]), y, cats


def test_least_squares_matches_numpy(linear_frame):
    df, x, y, _ = linear_frame
    model = fit_least_squares(df.repartition(3), ["a", "b", "c"], "label")
    design = np.column_stack([np.ones(N), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert model.intercept == pytest.approx(want[0], rel=1e-9)
    assert model.coefficients == pytest.approx(list(want[1:]), rel=1e-9)


def test_collinear_features_give_the_least_squares_predictions(linear_frame):
    df, x, y, _ = linear_frame
    dup = df.withColumn("a_copy", F.col("a")).withColumn("label_copy", F.col("label"))
    model = fit_least_squares(dup, ["a", "a_copy", "b", "c", "constant"], "label")
    design = np.column_stack([np.ones(N), x])
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    got = [r.prediction for r in model.score(dup).orderBy("id").collect()]
    assert got == pytest.approx(list(want), rel=1e-9, abs=1e-9)
    leak = fit_least_squares(dup, ["a", "b", "label", "label_copy"], "label")
    exact = [r.prediction - r.label for r in leak.score(dup).collect()]
    assert max(abs(e) for e in exact) < 1e-8


def test_an_intercept_per_group_equals_slots(linear_frame):
    df, x, y, cats = linear_frame
    model = fit_grouped(df, ["a", "b", "c", "constant"], "label", "cat", "r")
    design = np.column_stack([np.ones(N), x, cats == "p", cats == "q"]).astype(float)
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    got = [r.prediction for r in model.score(df).orderBy("id").collect()]
    assert got == pytest.approx(list(want), rel=1e-9)
    unseen = model.score(df.limit(1).withColumn("cat", F.lit("new"))).first().prediction
    assert unseen == pytest.approx(model.score(df.limit(1).withColumn("cat", F.lit("r"))).first().prediction)


def test_ridge_follows_the_scaled_penalty(linear_frame):
    df, x, y, _ = linear_frame
    fitted = M.fit(df, ["a", "b", "c"], "label", M.linear(0.1))
    lm = fitted.model
    xc = x - x.mean(axis=0)
    cov = xc.T @ xc / N
    cy = xc.T @ (y - y.mean()) / N
    b = np.linalg.solve(cov + (0.1 / y.std()) * np.diag(np.diag(cov)), cy)
    assert list(lm.coefficients.toArray()) == pytest.approx(list(b), rel=1e-4)
    assert lm.intercept == pytest.approx(y.mean() - b @ x.mean(axis=0), rel=1e-4)


def test_empty_training_set_is_an_error(linear_frame):
    df, *_ = linear_frame
    with pytest.raises(ValueError):
        fit_least_squares(df.where("false"), ["a"], "label")


@pytest.fixture(scope="module")
def step_frame(spark):
    rng = np.random.default_rng(11)
    a = rng.choice([-1.0, 1.0], N)
    b = rng.normal(0, 1, N)
    rows = [(i, float(a[i]), float(b[i]), 10.0 if a[i] > 0 else 0.0, "train" if i % 4 else "test") for i in range(N)]
    return spark.createDataFrame(rows, "id bigint, a double, b double, label double, split string")


# Largest allowed rmse; the mean predictor's rmse is 5.
ESTIMATORS = {
    "tree": (lambda: M.tree(), 1e-9),
    # A third of two features per split: some trees only see the noise column.
    "forest": (lambda: M.forest(5, 3), 2.5),
    # Five rounds of step 0.1 close 1 - 0.9^5 of the gap.
    "boosted": (lambda: M.boosted(5, 3, 32), 10 * 0.9**5 + 1e-6),
}


@pytest.mark.parametrize("kind", sorted(ESTIMATORS))
def test_trees_find_the_step(step_frame, kind):
    make, limit = ESTIMATORS[kind]
    fitted = M.fit(step_frame.where("split = 'train'"), ["a", "b"], "label", make())
    scored = fitted.score(step_frame)
    rmse = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    assert rmse < limit


@pytest.mark.parametrize("kind", sorted(ESTIMATORS))
def test_trees_are_fitted_on_few_parts(step_frame, monkeypatch, kind):
    parts = []
    monkeypatch.setattr(M, "_fit_pipeline", lambda train, *rest: parts.append(train.rdd.getNumPartitions()))
    M.fit(step_frame.repartition(50), ["a", "b"], "label", ESTIMATORS[kind][0]())
    assert parts == [2 * step_frame.sparkSession.sparkContext.defaultParallelism]


def test_tree_with_slots_equals_one_over_all_slots(spark):
    rng = np.random.default_rng(5)
    place = rng.integers(0, 60, 3000)
    a, noise = rng.normal(0, 1, 3000), rng.normal(0, 1, 3000)
    label = 3.0 * (a > 0.5) + 20.0 * (place == 7) - 9.0 * (place == 31) * (a < 0) + 2.0 * (place == 12) + noise
    rows = [(float(x), f"p{k:02d}", float(y)) for x, k, y in zip(a, place, label)]
    df = spark.createDataFrame(rows, "a double, place string, label double").coalesce(1).cache()
    got = M.fit(df, ["a"], "label", M.tree(), "place", df.groupBy("place").count())
    assert got.features == ["a", "place_encoded"] and got.model.numFeatures < 40
    stages = [
        StringIndexer(inputCol="place", outputCol="i", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCol="i", outputCol="slots"),
        VectorAssembler(inputCols=["a", "slots"], outputCol="features"),
        M.tree().setLabelCol("label"),
    ]
    want = Pipeline(stages=stages).fit(df).transform(df).select("prediction").toPandas()
    assert np.allclose(got.score(df).select("prediction").toPandas(), want)
    assert want["prediction"].nunique() > 5
    df.unpersist()


def test_importances_and_leaves(step_frame):
    train = step_frame.where("split = 'train'")
    forest = M.fit(train, ["a", "b"], "label", M.forest(5, 3))
    imp = {r.feature: r.importance for r in M.feature_importances(forest).collect()}
    assert sum(imp.values()) == pytest.approx(1.0)
    assert imp["a"] > imp["b"] and min(imp.values()) >= 0
    tree = M.fit(train, ["a", "b"], "label", M.tree())
    leaves = M.tree_leaves(tree, train).collect()
    assert len(leaves) == 2
    assert sum(r.n_train for r in leaves) == train.count()
    for r in leaves:
        assert r.depth == 1 and r.n_train >= 1 and r.prediction == pytest.approx(r.mean_label)


def test_metrics_agree_with_the_evaluator(linear_frame):
    df, *_ = linear_frame
    scored = df.withColumn("split", F.lit("all")).withColumn("prediction", F.col("label") + F.sin("a"))
    m = M.regression_metrics(scored, "label").first()
    ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    assert m.rmse == pytest.approx(ev.evaluate(scored, {ev.metricName: "rmse"}), rel=1e-9)
    assert m.r2 == pytest.approx(ev.evaluate(scored, {ev.metricName: "r2"}), rel=1e-9)
    assert m.mae == pytest.approx(ev.evaluate(scored, {ev.metricName: "mae"}), rel=1e-9)
    assert m.rmse**2 == pytest.approx(m.mse)
    constant = scored.withColumn("label", F.lit(1.0))
    assert M.regression_metrics(constant, "label").first().r2 is None


def test_boosting_prefix_equals_a_shorter_fit(step_frame):
    train = step_frame.where("split = 'train'")
    test = step_frame.where("split = 'test'")
    long = M.fit(train, ["a", "b"], "label", M.boosted(8, 3, 32))
    short = M.fit(train, ["a", "b"], "label", M.boosted(3, 3, 32))
    errors = long.model.evaluateEachIteration(long.pipeline.stages[0].transform(test), "squared")
    mse = short.score(test).agg(F.avg((F.col("prediction") - F.col("label")) ** 2)).first()[0]
    assert errors[2] == pytest.approx(mse, rel=1e-9, abs=1e-12)


def test_parameter_sweep_marks_one_best(step_frame):
    frame = step_frame.cache()
    out = M.parameter_sweep(frame, ["a", "b"], "label", lambda d: M.tree(max_depth=int(d)), [1, 2])
    rows = {r.value: r for r in out.collect()}
    assert sum(r.is_best for r in rows.values()) == 1
    assert rows[1.0].is_best  # both fit the step exactly; the first wins the tie
    frame.unpersist()


def test_correlations_unpivot_rows_by_blocks(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 1, (500, 23))
    x[:, 4] = 2.0  # constant: no correlation
    y = x[:, 0] - x[:, 11] + 0.5 * x[:, 22] + rng.normal(0, 1, 500)
    names = [f"c{i}" for i in range(23)]
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], ", ".join(f"{c} double" for c in [*names, "y"]))
    result = target_correlations(df, "y", names)
    got = {r.feature: (r.position, r.corr) for r in result.collect()}
    assert got.keys() == set(names) and got["c4"] == (5, None)
    for i in set(range(23)) - {4}:
        assert got[f"c{i}"] == (i + 1, pytest.approx(np.corrcoef(x[:, i], y)[0, 1], abs=1e-12))
    # one row for ten columns, not one for each
    assert result._jdf.queryExecution().optimizedPlan().toString().count("block, ") == 3
